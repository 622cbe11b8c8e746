"""Near-duplicate detection using circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_list_array
from shelfkin.llm.batches import (
    GOLDEN_RATIO,
    hash_words,
    random_uint64,
    row_spans,
    splitmix64,
    sliced_arrow_udf,
)
from shelfkin.llm.documents import (
    document_key,
    restore_columns,
    with_working_columns,
    materialize_shared,
    deduplicate_rows,
)
from shelfkin.llm.linking import PairVerifier, Matcher, find_duplicate_roots
from shelfkin.operators.joins import measured_join, selective_join
from shelfkin.runtime import SizedFrame, pickle_module_by_value

pickle_module_by_value(__name__)

# Shingles are permuted in batches of this size so that the matrix of shifted values fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NearDuplicateRule(PairVerifier):
    """Similarity criteria and LSH banding parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity to link two shingle sets. Tested with integer arithmetic, so exact ties match."""
    band_rows: int = 5
    miss_chance: float = 1e-6
    """Probability that a pair exactly at the threshold shares no band. Determines the number of bands."""
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"Counts must be positive, and the threshold and the chance between 0 and 1: {self}"
            )

    @property
    def bands(self) -> int:
        band_match_prob = self.threshold**self.band_rows
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))
        )

    def prepare(self, contents: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        row_indices, hashes = hash_words(contents)
        return [
            _hash_shingles(hashes[span], self.shingle_words)
            for span in row_spans(row_indices, len(contents))
        ]

    def matcher(self, tile: Sequence[np.ndarray]) -> Matcher:
        """Build a Jaccard matcher using bitmaps of the shingles that occur more than once in the tile."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        sizes = np.array([len(shingles) for shingles in tile])
        _, shingle_ids, counts = np.unique(
            np.concatenate(tile), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        doc_indices = np.repeat(np.arange(len(tile)), sizes)[is_shared]
        bits = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
        bitmaps = np.zeros((len(tile), bits.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            bitmaps.ravel(),
            doc_indices * bitmaps.shape[1] + (bits >> 6),
            np.uint64(1) << (bits & 63).view(np.uint64),
        )

        def find_matches(member: int, candidates: list[int]) -> list[int]:
            candidates = np.array(candidates)
            intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[member]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[candidates] + sizes[member] - intersection
            return candidates[
                threshold.denominator * intersection >= threshold.numerator * union
            ].tolist()

        return find_matches


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * GOLDEN_RATIO + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _permute(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Apply a permutation of the uint32 range in place. Odd multipliers and the xorshift are each invertible."""
    values *= multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values


def circulant_signatures(
    sets: Sequence[np.ndarray], length: int, seed: int
) -> np.ndarray:
    """Compute one MinHash signature per shingle set, using only two permutations of the uint32 range.

    The first randomizes the shingles. Coordinate ``k`` is their minimum under the second, circularly shifted by ``k``.
    """
    first_perm, second_perm = (random_uint64(seed, 4).astype(np.uint32) | 1).reshape(
        2, 2
    )
    shifts = np.arange(1, length + 1, dtype=np.uint32)[:, None]
    signatures = np.full((len(sets), length), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        permuted = _permute((shingles >> 32).astype(np.uint32), first_perm)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            shifted = _permute(
                permuted[start : start + _SHINGLE_BATCH_SIZE] - shifts, second_perm
            )
            np.minimum(signature, shifted.min(axis=1), out=signature)
    return signatures


def flag_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, kept)`` for every row.

    Each document is represented by its distinct word shingles, with ASCII letters lowercased; a text shorter than a
    shingle counts as one shingle. Documents that share a band are linked if their full sets meet the threshold.
    ``component_id`` is the lowest id in the connected component, and ``kept`` marks whether the row is that document.

    A null, empty or blank text has no shingles, is never linked and is kept. Null ids sort last.
    Repeated rows get the same result, and other columns are ignored. Empty input produces empty output.
    """
    sketches, duplicates = _sketch_and_link(docs, rule, key, text)
    return measured_join(
        sketches.frame, materialize_shared(duplicates), ["node"], "left"
    ).select(
        F.col("node.id").alias(key),
        "n_shingles",
        F.coalesce("root", "node")["id"].alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document kept by :func:`flag_near_duplicates`, preserving all columns regardless of name."""
    _, duplicates = _sketch_and_link(docs, rule, key, text)
    duplicate_nodes = materialize_shared(duplicates.select("node"))
    retained_docs = selective_join(
        with_working_columns(docs, node=document_key(key, text)),
        duplicate_nodes,
        ["node"],
        "left_anti",
    )
    return deduplicate_rows(restore_columns(retained_docs, docs), key, text)


def _sketch_and_link(
    docs: DataFrame, rule: NearDuplicateRule, key: str, text: str
) -> tuple[SizedFrame, DataFrame]:
    """Return a sketch of every row, and ``(node, root)`` for documents that are not the lowest in their component."""

    @sliced_arrow_udf("struct<n_shingles: bigint, digest: binary, keys: array<bigint>>")
    def minhash_bands(texts: pa.Array) -> pa.Array:
        sets = rule.prepare(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            pa.binary(),
        )
        signatures = circulant_signatures(sets, rule.bands * rule.band_rows, rule.seed)[
            sizes > 0
        ]
        keys = np.zeros(len(signatures) * rule.bands, np.uint64)
        for coordinates in signatures.reshape(-1, rule.band_rows).T:
            keys = splitmix64(keys + coordinates)
        bands = to_list_array(keys.view(np.int64), (sizes > 0) * rule.bands)
        return pa.StructArray.from_arrays(
            [sizes, digests, bands], ["n_shingles", "digest", "keys"]
        )

    contents = docs.select(document_key(key, text), text).toDF("node", "content")
    with_sketches = contents.select(
        "node",
        F.octet_length("content").alias("size"),
        minhash_bands("content").alias("sketch"),
    )
    sketches = materialize_shared(with_sketches.select("node", "size", "sketch.*"))
    read_contents = partial(selective_join, contents, keys=["node"], how="left_semi")
    return sketches, find_duplicate_roots(
        sketches, read_contents, rule, partial(_find_unmatchable_documents, rule=rule)
    )


def _find_unmatchable_documents(
    contents: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find documents that cannot reach the threshold because too many of their shingles occur in no other document.

    A single count thus resolves oversized pools caused by a shared passage, regardless of their size.
    """

    @sliced_arrow_udf("array<bigint>")
    def shingle_sets(texts: pa.Array) -> pa.Array:
        sets = rule.prepare(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    shingled = contents.select(
        "node",
        F.xxhash64("node").alias("label"),
        shingle_sets("content").alias("shingles"),
    )
    shingled = materialize_shared(shingled).frame
    by_shingle = shingled.select(
        "label", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = (
        by_shingle.agg(F.min("label").alias("label"), F.count("*").alias("uses"))
        .where("uses = 1")
        .groupBy("label")
    )
    # Documents with colliding labels are aggregated together here, so neither is pruned.
    docs_by_label = shingled.groupBy("label").agg(
        F.min(F.struct("node", F.size("shingles").alias("size"))), F.count("*")
    )
    unshared_counts = measured_join(
        docs_by_label.toDF("label", "owner", "owners").where("owners = 1"),
        unshared.count(),
        ["label"],
    )
    return unshared_counts.where(
        F.col("count") > (1 - rule.threshold + 1e-6) * F.col("owner.size")
    ).select("owner.node")
