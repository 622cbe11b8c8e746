"""Text representations, selected by name, that convert ``(id, text)`` rows to ``(id, vector)`` rows."""

from __future__ import annotations

import hashlib
import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.text import clean_text
from shelfkin.models.encoder import Encoder
from shelfkin.operators.pooling import UNKNOWN_WORD, WordVectors
from shelfkin.operators.terms import (
    count_terms,
    count_vector,
    build_vocabulary,
    vectorize_terms,
)
from shelfkin.runtime import SizedFrame, materialize, measure
from shelfkin.sources.stop_words import DEFAULT_STOP_WORDS, StopList, tokenized
from shelfkin.sources.storage import Folder

SETTINGS_FILE = "representation.json"


class Representation(ABC):
    """Base class for text representations.

    Texts must not be null. Columns named in ``keep`` are passed through alongside ``id`` and ``vector``.
    """

    @abstractmethod
    def embed(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Embed texts without fitting on them."""

    def fit_embed(
        self, texts: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[Representation, DataFrame]:
        """Fit on a corpus if needed, and return the fitted representation and the corpus vectors."""
        return self, self.embed(texts, keep)

    @property
    def learns(self) -> bool:
        """Whether a text's vector depends on the corpus used for fitting."""
        return False

    @abstractmethod
    def settings(self) -> dict[str, Any]:
        """Return the name and JSON-serializable parameters to save."""

    def _parts(self) -> dict[str, Any]:
        """Return, by name, artifacts that may be too large for the settings file. Tables are saved next to it."""
        return {}

    def save(self, spark: SparkSession, location: str) -> None:
        """Save everything that :func:`load_representation` needs to a new folder."""
        folder = Folder(spark, location)
        for name, artifact in self._parts().items():
            if isinstance(artifact, SizedFrame):
                artifact.frame.write.parquet(folder / name)
        folder.write_text(SETTINGS_FILE, json.dumps(self.settings()))


def _describe_stop_words(stop_words: StopList) -> list[str] | int:
    """Return the sorted stop words, or their checksum if they are in a table."""
    if isinstance(stop_words, SizedFrame):
        return stop_words.frame.agg(F.bit_xor(F.xxhash64("stopword"))).first()[0]
    return sorted(stop_words)


@dataclass(frozen=True)
class TermWeights(Representation):
    """Sparse vectors of n-gram counts or, with ``use_idf``, L2-normalized TF-IDF weights."""

    use_idf: bool
    stop_words: StopList
    ngram_range: tuple[int, int] = (1, 1)
    min_doc_freq: int = 1
    known: SizedFrame | None = None
    """The fitted vocabulary. Out-of-vocabulary terms are dropped before normalization."""

    @property
    def learns(self) -> bool:
        return self.use_idf or self.min_doc_freq > 1

    def _corpus(self, texts: DataFrame, keep: Sequence[str]) -> DataFrame:
        tokens = tokenized(texts, "_tokens", "text", self.stop_words)
        return tokens.select(
            "id", *keep, count_terms("_tokens", self.ngram_range).alias("terms")
        )

    def embed(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        if not self.learns:
            return self._corpus(texts, keep).select(
                "id", *keep, count_vector("terms").alias("vector")
            )
        if self.known is None:
            raise ValueError("This representation has to be fitted to a corpus first")
        return vectorize_terms(
            self._corpus(texts, keep), "id", self.known, self.use_idf
        )

    def fit_embed(
        self, texts: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[Representation, DataFrame]:
        if not self.learns:
            return self, self.embed(texts, keep)
        corpus = materialize(self._corpus(texts, keep))
        vocabulary = materialize(build_vocabulary(corpus, self.min_doc_freq))
        return replace(self, known=vocabulary), vectorize_terms(
            corpus.frame, "id", vocabulary, self.use_idf
        )

    def settings(self) -> dict[str, Any]:
        return {
            "name": "tfidf" if self.use_idf else "bow",
            "stop_words": _describe_stop_words(self.stop_words),
            "ngram_range": list(self.ngram_range),
            "min_doc_freq": self.min_doc_freq,
        }

    def _parts(self) -> dict[str, Any]:
        return {"table": self.known, "stop_words": self.stop_words}


@dataclass(frozen=True)
class MeanWordVectors(Representation):
    """The mean vector of a text's in-vocabulary tokens, falling back to the ``unk`` vector if there are none."""

    word_vectors: WordVectors
    stop_words: StopList

    def embed(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        tokens = tokenized(texts, "_tokens", "text", self.stop_words).select(
            "id", *keep, "_tokens"
        )
        return self.word_vectors.embed(
            tokens, "_tokens", fallback_word=UNKNOWN_WORD
        ).select("id", *keep, "vector")

    def settings(self) -> dict[str, Any]:
        stop_words = _describe_stop_words(self.stop_words)
        return {
            "name": "word_vectors",
            "stop_words": stop_words,
            "dimension": self.word_vectors.dimension,
        }

    def _parts(self) -> dict[str, Any]:
        return {"table": self.word_vectors.table, "stop_words": self.stop_words}


@dataclass(frozen=True)
class EncoderStates(Representation):
    """A transformer's pooled hidden states for the cleaned text. Stop words are kept for grammatical context."""

    encoder: Encoder

    def embed(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return self.encoder.embed(texts, clean_text("text")).select(
            "id", *keep, "vector"
        )

    def settings(self) -> dict[str, Any]:
        checksum = hashlib.sha256(
            self.encoder.model + self.encoder.tokenizer
        ).hexdigest()
        options = {
            "pooling": self.encoder.pooling,
            "max_tokens": self.encoder.max_tokens,
        }
        return {"name": "encoder", "files": checksum, "options": options}

    def save(self, spark: SparkSession, location: str) -> None:
        self.encoder.write(Folder(spark, location))
        super().save(spark, location)


def representation(
    name: str,
    *,
    stop_words: StopList = DEFAULT_STOP_WORDS,
    ngram_range: Sequence[int] = (1, 1),
    min_doc_freq: int = 1,
    word_vectors: WordVectors | None = None,
    encoder: Encoder | None = None,
) -> Representation:
    """Create a representation: ``bow``, ``tfidf``, ``word_vectors`` (word2vec, GloVe or fastText) or ``encoder``."""
    stop_words = (
        stop_words if isinstance(stop_words, SizedFrame) else frozenset(stop_words)
    )
    if name in ("bow", "tfidf"):
        return TermWeights(
            name == "tfidf", stop_words, tuple(ngram_range), min_doc_freq
        )
    if name == "word_vectors" and word_vectors is not None:
        return MeanWordVectors(word_vectors, stop_words)
    if name == "encoder" and encoder is not None:
        return EncoderStates(encoder)
    if name in ("word_vectors", "encoder"):
        raise ValueError(f"The representation {name!r} needs the argument of that name")
    raise ValueError(
        f"Unknown representation {name!r}; choose 'bow', 'tfidf', 'word_vectors' or 'encoder'"
    )


def load_representation(spark: SparkSession, location: str) -> Representation:
    folder = Folder(spark, location)
    settings = json.loads(folder.read_text(SETTINGS_FILE))
    if settings["name"] == "encoder":
        return EncoderStates(Encoder.from_folder(folder, **settings["options"]))
    tables = {
        name: measure(spark.read.parquet(folder / name))
        for name in folder.names()
        if name != SETTINGS_FILE
    }
    settings["stop_words"] = tables.get("stop_words", settings["stop_words"])
    if settings["name"] == "word_vectors":
        word_vectors = WordVectors(tables["table"], settings.pop("dimension"))
        return representation(**settings, word_vectors=word_vectors)
    return replace(representation(**settings), known=tables.get("table"))
