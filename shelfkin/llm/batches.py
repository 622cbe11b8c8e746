"""Helpers for the NumPy code that runs inside tasks, on slices of a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from shelfkin.arrays import flatten, run_starts
from shelfkin.runtime import arrow_batch_udf, pickle_module_by_value

pickle_module_by_value(__name__)

# Working arrays are many times larger than the text they describe, so a task takes about this much text at a time.
SLICE_BYTES = 1 << 20
# The golden ratio in 64 bits: an odd multiplier that makes a hash depend on the order of its parts.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def slice_by_size(sizes: pa.Array) -> Iterator[slice]:
    """Stretches of bounded size that cover rows of these sizes in bytes."""
    numbers = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    return (slice(*ends) for ends in pairwise([*run_starts(numbers), len(numbers)]))


def sliced_arrow_udf(
    result_type: str, sizes: Callable[[pa.Array], pa.Array] = pc.binary_length
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Turn a function of Arrow arrays into a column function that gives it slices of bounded size.

    ``sizes`` measures the rows of the first argument. Slices end between rows, so every text arrives whole.
    """

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def over_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for part in slice_by_size(sizes(columns[0])):
                    yield function(*(column[part] for column in columns))
            release_memory()

        over_slices.__name__ = function.__name__
        return arrow_batch_udf(result_type)(over_slices)

    return decorate


def release_memory() -> None:
    """Give back what Arrow and NumPy have freed. A worker outlives its task, and would otherwise stay at its peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser (Steele et al., 2014): a permutation of 64-bit numbers that looks random."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Random 64-bit numbers that depend on the seed alone, and not on the version of NumPy."""
    return splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word of every text its row and its hash. Words end at ASCII white space, and A to Z count as a to z."""
    rows, words = flatten(pc.ascii_split_whitespace(texts))
    encoded = pc.dictionary_encode(words)
    places = encoded.indices.to_numpy()
    lexicon = pc.ascii_lower(encoded.dictionary).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lexicon.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(lexicon),
    )
    is_word = (pc.binary_length(lexicon).to_numpy() > 0)[places]
    return rows[is_word], hashes[places[is_word]]


def row_spans(rows: np.ndarray, row_count: int) -> Iterator[slice]:
    """For each row, the stretch of an ascending array of row numbers that belongs to it."""
    return (
        slice(*ends)
        for ends in pairwise(np.searchsorted(rows, np.arange(row_count + 1)).tolist())
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets that bound each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
