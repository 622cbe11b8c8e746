"""Double-precision vector arithmetic.

A dense vector is an array of numbers. A sparse vector is an array of ``(term, weight)`` with distinct terms.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfkin.functions.binding import let


def is_sparse(vector_type: ArrayType) -> bool:
    return isinstance(vector_type.elementType, StructType)


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal of any length, passing all values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. Return false for null, NaN and infinite values."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector, lambda value: value != 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def vector_sum(vectors: Column | str) -> Column:
    """Return the element-wise sum of a non-empty array of equal-length vectors."""

    def sum_elementwise(vector_array: Column) -> Column:
        zeros = F.array_repeat(F.lit(0.0), F.size(vector_array[0]))
        return F.aggregate(
            vector_array,
            zeros,
            lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
        )

    return let(vectors, sum_elementwise)


def divide(vector: Column | str, divisor: Column | str) -> Column:
    return let(
        divisor, lambda scalar: F.transform(vector, lambda value: value / scalar)
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length. An all-zero vector is unchanged."""
    return divide(
        vector,
        let(norm(vector), lambda l2_norm: F.when(l2_norm > 0, l2_norm).otherwise(1.0)),
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity: 0 if either vector is all zeros, null if either is null."""
    norm_product = norm(left) * norm(right)
    return let(
        norm_product,
        lambda product: F.when(product == 0, 0.0).otherwise(dot(left, right) / product),
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    differences = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.aggregate(differences, F.lit(0.0), lambda acc, value: acc + value * value)


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(squared_distance(left, right))


def align_sparse(left: Column | str, right: Column | str) -> Column:
    """Align two sparse vectors as an array of ``(left, right)`` weights over the union of their terms."""

    def pair_weights(_term: Column, a: Column, b: Column) -> Column:
        return F.struct(
            F.coalesce(a, F.lit(0.0)).alias("left"),
            F.coalesce(b, F.lit(0.0)).alias("right"),
        )

    return F.map_values(
        F.map_zip_with(
            F.map_from_entries(left), F.map_from_entries(right), pair_weights
        )
    )
