"""Exact deduplication by content-defined chunking, using only DataFrame operations.

Each text is split at content-defined boundaries, and each chunk is identified by its digest. Hash collisions are
detected by grouping the distinct chunks by digest, and resolved with a variant number. A text's fingerprint (the
``recipe`` column) is the ordered list of its chunk identifiers, so two texts are equal if and only if their
fingerprints are. Only the fingerprints, about 1% of the text size, are then grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.binding import let
from shelfkin.llm.documents import (
    document_key,
    restore_columns,
    with_working_columns,
    materialize_shared,
)
from shelfkin.operators.joins import skew_aware_join, measured_join
from shelfkin.runtime import SizedFrame

# Chunks consist of sentences. A sentence ends after a period or a line feed, or after 1,024 characters without either.
SENTENCE_PATTERN = r"[^.\n]{1,1024}+[.\n]?|[.\n]"


def split_into_chunks(text: Column | str, sentences_per_chunk: int = 16) -> Column:
    """Split a text after each sentence whose hash is a multiple of ``sentences_per_chunk``. Null text has no chunks.

    An edit changes only the chunks around it, so documents that share a passage share its chunks.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def mark_boundary(sentence: Column, index: Column) -> Column:
            return F.when(
                (F.xxhash64(sentence) % sentences_per_chunk == 0)
                | (index == F.size(sentences) - 1),
                index,
            )

        def build_chunks(boundaries: Column) -> Column:
            def build_chunk(end: Column, chunk_index: Column) -> Column:
                start = F.coalesce(F.get(boundaries, chunk_index - 1) + 1, F.lit(0))
                return F.array_join(
                    F.transform(F.sequence(start, end), lambda index: sentences[index]),
                    "",
                )

            return F.transform(boundaries, build_chunk)

        return let(F.array_compact(F.transform(sentences, mark_boundary)), build_chunks)

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE_PATTERN), 0),
        chunk_sentences,
    )


def flag_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    sentences_per_chunk: int = 16,
    digest_bits: int = 64,
) -> DataFrame:
    """Add ``keep_id`` (the largest id among rows with the same text), ``group_size`` and ``kept`` to every row.

    Texts are compared in full without normalization, and null equals the empty string. Neither ``sentences_per_chunk``
    nor ``digest_bits`` affects the result. A row with a null id is kept only if its group has no non-null id.
    Repeated rows each count towards ``group_size`` and get the same result. Input columns with the same names as the
    output columns are replaced. Empty input produces empty output.
    """
    chunked = docs.select(
        document_key(key, text), split_into_chunks(text, sentences_per_chunk)
    ).toDF("document", "chunks")
    fingerprints = _build_chunk_fingerprints(chunked, digest_bits)
    groups = fingerprints.frame.groupBy("recipe").agg(
        F.max("document.id").alias("keep_id"), F.count("*").alias("size")
    )
    duplicates = (
        skew_aware_join(
            fingerprints, materialize_shared(groups.where("size > 1")), ["recipe"]
        )
        .drop("recipe")
        .distinct()
    )

    joined = measured_join(
        with_working_columns(docs, document=document_key(key, text)),
        materialize_shared(duplicates),
        ["document"],
        "left",
    )
    keep_id = F.coalesce("keep_id", "document.id")
    group_size = F.coalesce("size", F.lit(1))
    return restore_columns(
        joined,
        docs,
        keep_id=keep_id,
        group_size=group_size,
        kept=keep_id.eqNullSafe(F.col("document.id")),
    )


def _build_chunk_fingerprints(chunked: DataFrame, digest_bits: int) -> SizedFrame:
    """Return ``(document, recipe)``: the ordered chunk digests, plus variant numbers for colliding chunks."""

    def hash_chunk(chunk: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    occurrences = chunked.select(
        "document", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    occurrences = occurrences.withColumn("digest", hash_chunk("chunk"))
    chunks_by_digest = occurrences.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("contents")
    )
    collisions = materialize_shared(chunks_by_digest.where(F.size("contents") > 1))

    hashed = chunked.select(
        "document", F.transform("chunks", hash_chunk).alias("digests")
    )
    if collisions.rows:
        variant = F.struct(
            "place", F.array_position("contents", F.col("chunk")).alias("variant")
        )
        affected_docs = skew_aware_join(
            occurrences.where("chunk IS NOT NULL"), collisions, ["digest"]
        ).groupBy("document")
        variants = affected_docs.agg(
            F.sort_array(F.collect_set(variant)).alias("variants")
        )
        hashed = measured_join(hashed, variants, ["document"], "left")
    return materialize_shared(
        hashed.select("document", F.struct(*hashed.columns[1:]).alias("recipe"))
    )
