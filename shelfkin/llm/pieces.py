"""Sampled SentencePiece segmentations (Kudo, 2018) that are reproducible and decode to exactly the original text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import index_in, run_starts, to_list_array
from shelfkin.llm.batches import get_string_buffers, splitmix64, sliced_arrow_udf
from shelfkin.llm.documents import restore_columns, with_working_columns
from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# The symbol that represents a space in SentencePiece model files.
SPACE_MARK = "\u2581"
# Byte length of a UTF-8 character, indexed by the high four bits of its first byte.
_UTF8_LENGTHS = np.array([1] * 12 + [2, 2, 3, 4], np.int8)


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by ID. It is about the size of the model file, so it is serialised with each task."""

    surfaces: pa.Array
    """The surface form of each piece as bytes; empty for control pieces."""
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    """IDs of the 256 byte-fallback pieces, used for out-of-vocabulary characters."""
    trie: list[tuple[pa.Array, np.ndarray]]
    """One level per prefix length: transition keys (``256 * parent index + last byte``) and their piece IDs or -1."""


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback and no pieces that cross word boundaries.

    Unigram models store log probabilities. BPE models store only integer ranks, so their probabilities are derived
    from the piece order using Zipf's law. The model's text normalisation is not applied because it is not
    reversible.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    surface_to_id = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
        for piece_id in normal_ids
    }
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)) or any(
        b" " in surface.lstrip(b" ") for surface in surface_to_id
    ):
        raise ValueError(
            f"{model_file} must have byte fallback, and pieces that stay within one word"
        )

    id_to_surface = {piece_id: surface for surface, piece_id in surface_to_id.items()}
    id_to_surface.update(
        (piece_id, bytes([byte])) for byte, piece_id in enumerate(byte_pieces)
    )
    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(zipf / zipf.sum())
    log_probabilities = np.full(len(model), scores.min())
    log_probabilities[normal_ids] = scores
    surfaces = pa.array(
        [id_to_surface.get(piece_id, b"") for piece_id in range(len(model))]
    )
    return Vocabulary(
        surfaces,
        log_probabilities,
        np.array(byte_pieces, np.int32),
        _build_trie(surface_to_id),
    )


def _build_trie(surface_to_id: dict[bytes, int]) -> list[tuple[pa.Array, np.ndarray]]:
    levels, parent_index = [], {b"": 0}
    for length in range(1, max(map(len, surface_to_id)) + 1):
        prefixes = sorted(
            {surface[:length] for surface in surface_to_id if len(surface) >= length}
        )
        transitions = pa.array(
            [256 * parent_index[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        levels.append(
            (
                transitions,
                np.array(
                    [surface_to_id.get(prefix, -1) for prefix in prefixes], np.int32
                ),
            )
        )
        parent_index = {prefix: index for index, prefix in enumerate(prefixes)}
    return levels


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: Column | str = "doc_id",
    text: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full text, and ``lossless``, whether it decodes to that text.

    Segmentations are sampled in proportion to their probability raised to ``alpha``, using forward filtering and
    backward sampling over the lattice of matching pieces. The sample depends only on the seed, the row's key and its
    text, so it is stable across retries, duplicate rows and partitionings. Use a different seed for each epoch. No
    shuffle is required.

    Null text yields null IDs and empty text yields an empty array. Null keys are hashed like any other key. Existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """

    @sliced_arrow_udf("struct<piece_ids: array<int>, lossless: boolean>")
    def sample_pieces(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
        ids = sample_segmentations(
            vocabulary, texts, row_seeds.to_numpy().view(np.uint64), alpha
        )
        lossless = pc.equal(
            _decode_pieces(vocabulary, ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    encoded_df = with_working_columns(
        docs, drawn=sample_pieces(text, F.xxhash64(F.lit(seed), key))
    )
    return restore_columns(
        encoded_df,
        docs,
        piece_ids=F.col("drawn.piece_ids"),
        lossless=F.col("drawn.lossless"),
    )


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece IDs to text, returning null for a null array.

    Null IDs, control pieces and out-of-vocabulary IDs are skipped. Invalid UTF-8, which :func:`encode` never
    produces, is replaced with U+FFFD.
    """

    @sliced_arrow_udf("string", sizes=pc.list_value_length)
    def decode_pieces(ids: pa.Array) -> pa.Array:
        raw_texts = _decode_pieces(vocabulary, ids).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )

    return decode_pieces(piece_ids)


def _decode_pieces(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.surfaces))
    surfaces = vocabulary.surfaces.take(pa.array(flat_ids, mask=is_unknown)).fill_null(
        b""
    )
    joined = pc.binary_join(
        to_list_array(surfaces, pc.list_value_length(ids).fill_null(0).to_numpy()), b""
    )
    unprefixed = pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )
    return pc.if_else(ids.is_valid(), unprefixed, None)


def sample_segmentations(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    """Sample piece IDs per text. Each distinct word gets one forward pass; occurrences are sampled independently."""
    filled = texts.cast(pa.string()).fill_null("")
    # Prepend a space, as in model training, so that the first word is tokenised like any other.
    data, offsets = get_string_buffers(
        pc.if_else(
            pc.equal(filled, ""), "", pc.binary_join_element_wise("", filled, " ")
        )
    )
    sampled = np.full(len(data), -1, np.int32)
    if len(data):
        is_space = data == ord(" ")
        is_word_start = np.r_[True, is_space[1:] & ~is_space[:-1], True]
        is_word_start[offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
        )
        dictionary_data, dictionary_bounds = get_string_buffers(words.dictionary)
        lattice = _Lattice(vocabulary, dictionary_data, dictionary_bounds, alpha)

        nodes = np.repeat(
            dictionary_bounds[words.indices.to_numpy()] - word_bounds[:-1],
            np.diff(word_bounds),
        )
        nodes += np.arange(len(data))
        positions = np.flatnonzero(lattice.is_cut[1:][nodes])
        stream_seeds = np.repeat(
            seeds - offsets[:-1].view(np.uint64),
            np.diff(np.searchsorted(positions, offsets)),
        )
        lattice.sample_backward(nodes[positions], positions, stream_seeds, sampled)
    piece_ends = np.flatnonzero(sampled >= 0)
    list_offsets = pa.array(np.searchsorted(piece_ends, offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, sampled[piece_ends], mask=texts.is_null()
    )


class _Lattice:
    """Lattice of all word segmentations. Each node is a byte, and its edges are the pieces that end at that byte.

    A cut is a byte boundary that no piece spans. The segments between cuts are independent, so the forward and
    backward passes are vectorised across all of them.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        word_bounds: np.ndarray,
        alpha: float,
    ):
        edges = []
        span_deltas = np.zeros(len(data), np.int16)
        for starts, length, piece_ids in _find_matching_pieces(
            vocabulary, data, word_bounds
        ):
            span_deltas[starts] += 1
            span_deltas[starts + length - 1] -= 1
            edges.append((starts + length - 1) << 32 | (255 - length) << 24 | piece_ids)
        self.is_cut = np.r_[True, np.cumsum(span_deltas) == 0]
        cuts = np.flatnonzero(self.is_cut)
        depths = np.arange(len(data)) - np.repeat(cuts[:-1], np.diff(cuts))

        # Node, length and piece ID are bit-packed, so a single sort groups the edges by node, longest first.
        edges = np.concatenate(edges)
        edges.sort()
        self.first_edge = np.r_[0, np.cumsum(np.bincount(edges >> 32))]
        self.lengths = 255 - (edges >> 24).astype(np.uint8)
        self.pieces = edges.astype(np.int32) & 0xFFFFFF
        self.thresholds = np.empty(len(edges))
        self._filter_forward(depths, alpha * vocabulary.log_probabilities)

    def _filter_forward(self, depths: np.ndarray, log_weights: np.ndarray) -> None:
        """Run the forward pass, storing the CDF over each node's incoming edges in ``thresholds``."""
        reachable = np.flatnonzero(np.diff(self.first_edge))
        forward_scores = np.zeros(len(depths))
        order = np.sort(depths[reachable] << 32 | reachable)
        for nodes in np.split(order & 0xFFFFFFFF, run_starts(order >> 32)[1:]):
            sizes = self.first_edge[nodes + 1] - self.first_edge[nodes]
            starts = np.cumsum(sizes) - sizes
            edges = np.repeat(self.first_edge[nodes] - starts, sizes) + np.arange(
                sizes.sum()
            )
            # The last node of a segment keeps a log score of 0, so scores do not carry into the next segment.
            scores = (
                log_weights[self.pieces[edges]]
                + forward_scores[np.repeat(nodes, sizes) - self.lengths[edges]]
            )
            log_totals = np.logaddexp.reduceat(scores, starts)
            forward_scores[nodes] = np.where(self.is_cut[nodes + 1], 0, log_totals)
            self.thresholds[edges] = _segmented_cdf(
                np.exp(scores - np.repeat(log_totals, sizes)), starts, sizes
            )

    def sample_backward(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        """Sample each segment from end to start, writing each piece ID to ``sampled`` at its end position."""
        while len(nodes):
            draws = (splitmix64(seeds + positions.view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self.thresholds[edges] <= draws)
            while len(pending):
                edges[pending] += 1
                pending = pending[self.thresholds[edges[pending]] <= draws[pending]]
            sampled[positions] = self.pieces[edges]
            lengths = self.lengths[edges]
            active = np.flatnonzero(~self.is_cut[nodes - lengths + 1])
            nodes = (nodes - lengths)[active]
            positions = (positions - lengths)[active]
            seeds = seeds[active]


def _find_matching_pieces(
    vocabulary: Vocabulary, data: np.ndarray, word_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield ``(starts, length, piece_ids)`` for in-word matches, then byte fallbacks for characters with no piece."""
    continues_word = np.ones(len(data) + 1, bool)
    continues_word[word_bounds] = False
    is_char_start = np.r_[data & 0xC0 != 0x80, True]
    char_bounds = np.flatnonzero(is_char_start)
    has_piece = np.zeros(len(data), bool)

    starts = char_bounds[:-1]
    prefixes = np.zeros(len(char_bounds) - 1, np.int64)
    for length, (transitions, level_ids) in enumerate(vocabulary.trie, 1):
        prefixes = index_in(
            pa.array(256 * prefixes + data[starts + length - 1]), transitions
        )
        piece_ids = np.append(level_ids, np.int32(-1))[prefixes]
        matched = np.flatnonzero(piece_ids >= 0)
        match_starts = starts[matched]
        yield match_starts, length, piece_ids[matched]
        if length <= 4:
            has_piece[
                match_starts[_UTF8_LENGTHS[data[match_starts] >> 4] == length]
            ] = True
        active = np.flatnonzero((prefixes >= 0) & continues_word[starts + length])
        starts = starts[active]
        prefixes = prefixes[active]

    fallback_positions = np.flatnonzero(
        ~np.repeat(has_piece[char_bounds[:-1]], np.diff(char_bounds))
    )
    yield fallback_positions, 1, vocabulary.byte_pieces[data[fallback_positions]]


def _segmented_cdf(
    probabilities: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each run's CDF in place, ending at exactly 1. Sums restart per run so that rounding errors stay local."""
    last_indices = starts + sizes - 1
    for offset in range(1, sizes.max()):
        indices = starts[sizes > offset] + offset
        probabilities[indices] += probabilities[indices - 1]
    probabilities[last_indices] = 1
    return probabilities
