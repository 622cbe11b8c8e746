"""Helpers that control where a column expression is evaluated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Without this, an expression inside a higher-order function's lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column | str) -> Column:
    """Return ``value`` as a separate column that the optimizer will not inline into downstream expressions.

    This works around a Spark 4.1 failure on Python UDFs whose arguments contain nested higher-order functions.
    """
    return F.explode(F.array(value))
