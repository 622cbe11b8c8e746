"""Distributed text encoding with a pre-trained transformer exported to ONNX.

Texts are split into token windows and exploded to one row per window. Windows are sorted by length within each
partition so that inference runs on full batches with little padding. Hidden states are then aggregated per text.
Executors require the optional ``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import flatten, run_starts, to_list_array, to_vectors
from shelfkin.functions.vectors import divide, vector_sum
from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.rows import hash128
from shelfkin.runtime import arrow_batch_udf, materialize, pickle_module_by_value
from shelfkin.sources.storage import Folder

pickle_module_by_value(__name__)

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
# Approximate number of tokens per inference batch.
BATCH_TOKENS = 4096


@dataclass(frozen=True)
class Encoder:
    """A serialised ONNX model and tokenizer, whose sizes are independent of the input data.

    The model's first output must be the last hidden state. Texts longer than ``max_tokens`` are split into
    consecutive windows, each with its own special tokens, so nothing is truncated. ``pooling`` is ``first`` to
    average the first hidden state of each window, or ``mean`` to average all hidden states.
    """

    model: bytes = field(repr=False)
    tokenizer: bytes = field(repr=False)
    pooling: str = "first"
    max_tokens: int = 512

    def __post_init__(self) -> None:
        if self.pooling not in ("first", "mean"):
            raise ValueError(
                f"Unknown pooling {self.pooling!r}; choose 'first' or 'mean'"
            )

    @classmethod
    def from_folder(cls, folder: Folder, **options) -> Self:
        return cls(
            folder.read_bytes(MODEL_FILE), folder.read_bytes(TOKENIZER_FILE), **options
        )

    @classmethod
    def from_table(cls, files_df: DataFrame, **options) -> Self:
        """Load the model and tokenizer from a DataFrame of ``(file_name, content)`` rows."""
        artifacts_df = files_df.where(
            F.col("file_name").isin(MODEL_FILE, TOKENIZER_FILE)
        )
        content_by_name = dict(artifacts_df.select("file_name", "content").take(2))
        return cls(
            bytes(content_by_name[MODEL_FILE]),
            bytes(content_by_name[TOKENIZER_FILE]),
            **options,
        )

    def write(self, folder: Folder) -> None:
        folder.write_bytes(MODEL_FILE, self.model)
        folder.write_bytes(TOKENIZER_FILE, self.tokenizer)

    def token_states(self, rows: DataFrame, key_col: str, text: Column) -> DataFrame:
        """Return one ``(key_col, token_pos, token, hidden_state)`` row per token of each non-null text."""
        windows_df = self._encoded_windows(rows.select(key_col, text.alias("text")))
        tokens_df = windows_df.select(
            key_col, "window", F.posexplode(F.arrays_zip("tokens", "states"))
        )
        token_pos = F.col("window") * self.max_tokens + F.col("pos")
        return tokens_df.select(key_col, token_pos, "col.*").toDF(
            key_col, "token_pos", "token", "hidden_state"
        )

    def embed(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the pooled embedding as ``vector`` (null for null text). Texts are deduplicated before encoding."""
        texts_df = materialize(rows.select(text.alias("text")).distinct()).spread()
        windows_df = self._encoded_windows(
            texts_df.withColumn("_text", hash128("text"))
        )
        states = F.slice("states", 1, 1) if self.pooling == "first" else F.col("states")
        mean_vector = divide(
            vector_sum(F.collect_list(vector_sum(states))), F.sum(F.size(states))
        )
        vectors_df = windows_df.groupBy("_text").agg(mean_vector.alias("vector"))
        return skew_aware_join(
            rows.withColumn("_text", hash128(text)), vectors_df, ["_text"], "left"
        ).drop("_text")

    def _encoded_windows(self, df: DataFrame) -> DataFrame:
        """Return one row per ``window`` of each ``text``, with its ``tokens`` and their hidden ``states``."""
        model_bc, tokenizer_bc = map(
            df.sparkSession.sparkContext.broadcast, (self.model, self.tokenizer)
        )
        max_tokens = self.max_tokens

        @arrow_batch_udf("array<struct<ids: array<bigint>, tokens: array<string>>>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _tokenize_windows(batches, tokenizer_bc.value, max_tokens)

        @arrow_batch_udf("array<array<float>>")
        def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _compute_hidden_states(batches, model_bc.value)

        tokens_df = df.where(F.isnotnull("text")).withColumn("text", tokenize("text"))
        windows_df = (
            tokens_df.select("*", F.posexplode("text").alias("window", "cut"))
            .select("*", "cut.*")
            .drop("text", "cut")
        )
        return windows_df.sortWithinPartitions(F.size("ids")).withColumn(
            "states", run_inference("ids")
        )


def _tokenize_windows(
    batches: Iterator[pa.Array], tokenizer_bytes: bytes, max_tokens: int
) -> Iterator[pa.Array]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def split_into_windows(text: str) -> list[tuple]:
        tokens = tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(max_tokens - tokenizer.num_special_tokens_to_add(False))
        return [
            (window.ids, window.tokens)
            for window in map(tokenizer.post_process, (tokens, *tokens.overflowing))
        ]

    arrow_type = pa.list_(
        pa.struct({"ids": pa.list_(pa.int64()), "tokens": pa.list_(pa.string())})
    )
    return (
        pa.array(map(split_into_windows, texts.to_pylist()), arrow_type)
        for texts in batches
    )


def _compute_hidden_states(
    batches: Iterator[pa.Array], model_bytes: bytes
) -> Iterator[pa.Array]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
    for windows in batches:
        lengths = windows.value_lengths().to_numpy()
        # Also split batches at power-of-two lengths to avoid padding many short windows to match one long window.
        batch_starts = run_starts(
            np.cumsum(lengths) // BATCH_TOKENS + np.frexp(lengths)[1]
        )
        for start, end in pairwise([*batch_starts, len(windows)]):
            token_mask = np.arange(lengths[start:end].max()) < lengths[start:end, None]
            ids = np.zeros(token_mask.shape, np.int64)
            ids[token_mask] = flatten(windows[start:end])[1]
            inputs = {
                "input_ids": ids,
                "attention_mask": token_mask.astype(np.int64),
                "token_type_ids": 0 * ids,
            }
            states = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            yield to_list_array(
                to_vectors(states[token_mask].astype(np.float32)), lengths[start:end]
            )
