"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's parent row index and the flattened values."""
    lists = to_contiguous_array(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Copy a column of equal-length vectors into a matrix with one row per vector."""
    vectors = to_contiguous_array(vectors)
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"Vectors must be present and equally long; found lengths {lengths[:5]}"
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), lengths[0] if lengths else 0)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def index_in(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=to_contiguous_array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def dense_ranks(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's zero-based dense rank and the distinct values in ascending order. Supports flat structs."""
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    field_ranks = np.array([pc.rank(field, tiebreaker="dense") for field in fields])
    order = np.lexsort(field_ranks[::-1])
    is_run_start = np.diff(field_ranks[:, order], prepend=0).any(axis=0)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return ranks, values.take(order[is_run_start])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.r_[len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1]]
    )


def sum_rows_by_key(
    keys: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the rows for each key."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    counts = np.diff(starts, append=len(keys))
    sums = matrix[order[starts]]
    # reduceat has a high per-group overhead, so skip it for keys that occur only once.
    dup_counts = counts[counts > 1]
    sums[counts > 1] = np.add.reduceat(
        matrix[order[np.repeat(counts > 1, counts)]], np.cumsum(dup_counts) - dup_counts
    )
    return keys[order[starts]], sums
