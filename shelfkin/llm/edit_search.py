"""Edit-distance similarity search between groups of texts. Pruning uses only exact bounds, so no match is missed.

1. Texts are packed into *blocks* of similar length. Two blocks are paired if their lengths are close enough to match.
2. All text pairs from two blocks are screened in bulk (:mod:`shelfkin.llm.chunk_screen`).
3. Candidate pairs are filtered by a tighter bound based on 64-character *segments*, then verified exactly.

Memory is bounded by the block size, but screening is quadratic in the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_contiguous_array, dense_ranks, run_starts
from shelfkin.llm.batches import random_uint64, release_memory, slice_by_size
from shelfkin.llm.chunk_screen import Texts, screen
from shelfkin.llm.documents import materialize_shared
from shelfkin.operators.packing import serialize_table, split_by, unpack
from shelfkin.runtime import Setting, pickle_module_by_value, small_batches

pickle_module_by_value(__name__)

# Approximate number of short texts per block. Blocks of long texts hold fewer.
BLOCK_TEXTS = Setting("spark.shelfkin.blockTexts", 131_072)
# A long text takes one slot in its block per this many characters.
CHARACTERS_PER_TEXT = 96
# Text lengths within a block differ by less than this factor.
BAND_RATIO = 1.06
# Approximate bytes a task serializes per batch, and the estimated size of each text's group key.
_BATCH_BYTES = 8 << 20
_GROUP_BYTES = 32
_SEGMENT_LENGTH = 64
_SEGMENT_BATCH_SIZE = 1 << 13


class EditDistanceRule(Protocol):
    """A rule that links two texts only if their distance is within the edits allowed for the longer one."""

    threshold: float

    def prepare(self, contents: pa.Array) -> list[str]: ...

    def allowed_edits(self, length: int) -> int: ...

    def links(self, left: str, right: str) -> bool: ...


class _LengthLayout(NamedTuple):
    """The first slot and the number of slots for each text length, in ascending order of length."""

    lengths: np.ndarray
    starts: np.ndarray
    loads: np.ndarray


def _build_length_layout(
    lengths: np.ndarray, counts: np.ndarray, block_size: int
) -> _LengthLayout:
    """Assign slot ranges by text length in blocks of ``block_size`` slots. Each length band starts a new block."""
    loads = np.maximum(counts, counts * lengths // CHARACTERS_PER_TEXT)
    starts = np.empty_like(counts)
    end = 0
    for band_start, band_end in pairwise(
        [*run_starts(np.log(lengths) // math.log(BAND_RATIO)), len(lengths)]
    ):
        band_loads = loads[band_start:band_end]
        starts[band_start:band_end] = end + np.cumsum(band_loads) - band_loads
        end += math.ceil(band_loads.sum() / block_size) * block_size
    return _LengthLayout(lengths, starts, loads)


def _placed(
    members: pa.RecordBatch,
    layout: _LengthLayout,
    block_size: int,
    rule: EditDistanceRule,
) -> pa.Table:
    """Assign non-empty texts to blocks ordered by text length, and return ``(block, group, text)``."""
    texts = rule.prepare(members["content"])
    lengths = np.array(list(map(len, texts)))
    length_indices = np.searchsorted(layout.lengths, lengths)
    hashes = np.array([xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text in texts])
    block_ids = (
        layout.starts[length_indices] + hashes % layout.loads[length_indices]
    ) // block_size
    return pa.table(
        {"block": block_ids, "group": members["group"], "text": texts}
    ).filter(lengths > 0)


def _deduplicate_texts(rows: pa.Table) -> pa.Table:
    return rows.take(
        np.unique(
            to_contiguous_array(rows["text"]).dictionary_encode().indices,
            return_index=True,
        )[1]
    )


def _iter_deduplicated_batches(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Combine the tables into batches of bounded size, deduplicating texts within each batch."""
    buffer: list[pa.Table] = []
    buffered_bytes = 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield _deduplicate_texts(pa.concat_tables(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _deduplicate_texts(pa.concat_tables(buffer))


def _blocks(
    members: DataFrame, lengths: np.ndarray, counts: np.ndarray, rule: EditDistanceRule
) -> DataFrame:
    """Build one row per block. Texts are shuffled once, in compressed payloads keyed by partition id (``lane``)."""
    spark = members.sparkSession
    block_size = BLOCK_TEXTS.of(spark)
    layout = _build_length_layout(lengths, counts, block_size)
    layout_bc = spark.sparkContext.broadcast(tuple(layout))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_blocks = (layout.starts[-1] + layout.loads[-1]) / block_size
    num_partitions = max(
        num_tasks,
        math.ceil(min(counts @ (lengths + _GROUP_BYTES) / _BATCH_BYTES, num_blocks)),
    )
    # One task reads adjacent partitions. Permute the ids so adjacent blocks don't skew the work onto a few tasks.
    partition_ids = np.argsort(random_uint64(0, num_partitions))

    def serialize_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[part]
            for batch in batches
            for part in slice_by_size(pc.binary_length(batch["content"]))
        )
        for table in _iter_deduplicated_batches(
            _placed(part, _LengthLayout(*layout_bc.value), block_size, rule)
            for part in parts
        ):
            for partition_id, rows in split_by(
                table.append_column(
                    "lane", [partition_ids[table["block"].to_numpy() % num_partitions]]
                ),
                "lane",
            ):
                yield pa.record_batch(
                    {
                        "lane": pa.array([partition_id], pa.int32()),
                        "parcel": pa.array([serialize_table(rows, "zstd")]),
                    }
                )
        release_memory()

    def assemble_blocks(payloads: pa.Table) -> pa.Table:
        by_block = split_by(
            _deduplicate_texts(
                pa.concat_tables(
                    _iter_deduplicated_batches(map(unpack, payloads["parcel"]))
                )
            ),
            "block",
        )
        rows = [
            _build_block_row(block_id, block_rows, rule)
            for block_id, block_rows in by_block
        ]
        release_memory()
        return pa.Table.from_pylist(rows)

    by_partition = (
        members.mapInArrow(serialize_partitions, "lane int, parcel binary")
        .repartitionById(num_partitions, "lane")
        .groupBy("lane")
    )
    return by_partition.applyInArrow(
        assemble_blocks, "block bigint, reach bigint, longest bigint, packed binary"
    )


def _build_block_row(
    block_id: int, rows: pa.Table, rule: EditDistanceRule
) -> dict[str, int | bytes]:
    lengths = pc.utf8_length(rows["text"]).to_pylist()
    length_bounds = {
        "reach": min(lengths) - rule.allowed_edits(min(lengths)),
        "longest": max(lengths),
    }
    return {
        "block": block_id,
        **length_bounds,
        "packed": serialize_table(rows.take(np.argsort(lengths)), "zstd"),
    }


def link_similar_groups(
    members: DataFrame, length_counts: DataFrame, rule: EditDistanceRule
) -> DataFrame:
    """Return ``(one, other)`` edges connecting all groups with similar members, given ``(group, content)`` rows.

    Contents that are equal after ``rule.prepare`` must share a group, and those that become empty are never linked.
    ``length_counts`` holds ``(length, count)``: the number of distinct non-empty prepared texts of each length.
    """

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *payloads, is_same_block in zip(*batch.columns):
                yield _build_spanning_forest(
                    *map(unpack, payloads), is_same_block.as_py(), rule
                )
                release_memory()

    histogram = length_counts.toArrow().sort_by("length")
    if not len(histogram):
        return members.selectExpr("group AS one", "group AS other").limit(0)
    blocks = materialize_shared(
        _blocks(
            members, histogram["length"].to_numpy(), histogram["count"].to_numpy(), rule
        )
    ).frame
    # A Cartesian product rereads the stored blocks for each pair, whereas an equi-join would write a copy per pair.
    other_blocks = blocks.toDF(*(f"other_{name}" for name in blocks.columns)).hint(
        "shuffle_replicate_nl"
    )
    block_pairs = blocks.join(
        other_blocks, F.expr("other_block <= block AND other_longest >= reach")
    )
    group_type = members.schema["group"].dataType.simpleString()
    tiles = block_pairs.selectExpr(
        "packed", "other_packed", "block = other_block AS is_same"
    )
    with small_batches(members.sparkSession):
        return materialize_shared(
            tiles.mapInArrow(
                search_block_pairs, f"one {group_type}, other {group_type}"
            )
        ).frame


def _build_spanning_forest(
    longer: pa.Table, shorter: pa.Table, is_same_block: bool, rule: EditDistanceRule
) -> pa.RecordBatch:
    """Build a spanning forest over the groups of two blocks, skipping pairs that are already connected."""
    left_texts = to_contiguous_array(longer["text"])
    right_texts = to_contiguous_array(shorter["text"])
    labels, groups = dense_ranks(
        pa.concat_arrays(
            [to_contiguous_array(block["group"]) for block in (longer, shorter)]
        )
    )
    left_labels, right_labels = np.split(labels, [len(left_texts)])
    lengths, counts = np.unique(pc.utf8_length(left_texts), return_counts=True)
    max_edits = np.repeat(
        [rule.allowed_edits(length) for length in lengths.tolist()], counts
    )
    left = _encode_texts(
        left_texts, left_labels, lengths[-1] + max_edits[-1] + _SEGMENT_LENGTH
    )
    right = (
        left
        if is_same_block
        else _encode_texts(right_texts, right_labels, left.letters.shape[1])
    )

    edges = []
    batch_size = max(_SEGMENT_BATCH_SIZE // math.ceil(lengths[-1] / _SEGMENT_LENGTH), 1)
    for rows, columns in _rebatch_pairs(
        screen(left, right, max_edits, rule.threshold, is_same_block), batch_size
    ):
        pairs = np.array(
            [rows, columns, left.lengths[rows], right.lengths[columns], max_edits[rows]]
        )
        for i, j in _filter_by_segment_bound(left.letters, right.letters, pairs)[
            :2
        ].T.tolist():
            if left_labels[i] != right_labels[j] and rule.links(
                left_texts[i].as_py(), right_texts[j].as_py()
            ):
                edges.append((left_labels[i], right_labels[j]))
                labels[labels == left_labels[i]] = right_labels[j]
    return pa.record_batch(
        [
            groups.take(endpoints)
            for endpoints in np.array(edges, np.int64).reshape(-1, 2).T
        ],
        ["one", "other"],
    )


def _encode_texts(texts: pa.Array, labels: np.ndarray, width: int) -> Texts:
    """Encode each text as a zero-padded row containing the low byte of each code point."""
    codes = np.empty((len(texts), width), np.uint8)
    for part in slice_by_size(pc.binary_length(texts)):
        codes[part] = (
            np.array(texts[part].to_pylist(), f"<U{width}")
            .view("<u4")
            .reshape(-1, width)
        )
    return Texts(codes, pc.utf8_length(texts).to_numpy().astype(np.int64), labels)


def _rebatch_pairs(
    batches: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Regroup two-row arrays of pairs into batches of ``batch_size`` columns, followed by the remainder."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, batch])
        while buffer.shape[1] >= batch_size:
            yield buffer[:, :batch_size]
            buffer = buffer[:, batch_size:]
    yield buffer


def _filter_by_segment_bound(
    left_codes: np.ndarray, right_codes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Keep the pairs whose edit-distance lower bound is within their allowed edits.

    Each column of ``pairs`` is ``(left index, right index, left length, right length, max edits)``. Each segment of
    the left text costs at least its distance to the closest substring of the right text it can align with. For
    unrelated texts, the first 40% of the segments already exceed the limit.
    """
    starts = np.arange(0, pairs[2].max(initial=0), _SEGMENT_LENGTH)
    for offsets in np.split(starts, [math.ceil(0.4 * len(starts))]):
        if len(offsets) and pairs.size:
            rows, columns, left_lengths, right_lengths, max_edits = pairs[:5, :, None]
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            segments = left_codes[
                unique_rows, offsets[0] : offsets[-1] + _SEGMENT_LENGTH
            ].reshape(-1, _SEGMENT_LENGTH)
            window_starts = columns * right_codes.shape[1] + np.maximum(
                offsets - (max_edits + left_lengths - right_lengths) // 2, 0
            )
            segment_ids = inverse.reshape(-1, 1) * len(offsets) + np.arange(
                len(offsets)
            )
            costs = _min_substring_distances(
                segments,
                segment_ids,
                right_codes.ravel(),
                window_starts,
                _SEGMENT_LENGTH + max_edits.max(),
            )
            pairs = np.vstack([pairs, costs.sum(axis=1, dtype=np.int64)])
            pairs = pairs[:, pairs[5:].sum(axis=0) <= pairs[4]]
    return pairs


def _min_substring_distances(
    segments: np.ndarray,
    segment_ids: np.ndarray,
    text: np.ndarray,
    window_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each selected segment's minimum edit distance to any substring of its ``width``-character window.

    Uses the bit-parallel algorithm of Myers (1999). Zero padding in a segment matches any character.
    """
    masks = np.zeros((len(segments), 256), np.uint64)
    bits = np.uint64(1) << np.arange(_SEGMENT_LENGTH, dtype=np.uint64)
    np.add.at(
        masks.ravel(),
        (np.arange(len(segments))[:, None] * 256 + segments).ravel(),
        np.tile(bits, len(segments)),
    )
    masks = (masks | masks[:, :1]).ravel()
    offsets = segment_ids * 256
    vert_neg = np.zeros(segment_ids.shape, np.uint64)
    score = np.full(segment_ids.shape, _SEGMENT_LENGTH, np.uint64)
    vert_pos, min_score = ~vert_neg, score.copy()
    for step in range(width):
        matches = masks.take(offsets + text[step:].take(window_starts)) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        score += horiz_pos >> 63
        score -= horiz_neg >> 63
        np.minimum(min_score, score, out=min_score)
        horiz_pos <<= 1
        vert_pos = horiz_neg << 1 | ~(diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
    return min_score
