"""Match criteria and the result schema for nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# ``unit_dot`` is the inner product of vectors that are already L2-normalized or are all zeros.
SIMILARITIES = ("cosine", "unit_dot")
DISTANCES = ("euclidean", "squared_euclidean")

Scores = TypeVar("Scores", Column, np.ndarray)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for selecting a query's matches, which are ordered by score, best first, and then by ascending id."""

    metric: str = "cosine"
    limit: int | None = 3
    """The maximum number of matches per query, or ``None`` for no limit."""
    threshold: float | None = 0.8
    """The minimum similarity or maximum distance, or ``None`` for no threshold."""
    strict: bool = False
    """Whether a score equal to the threshold is dropped."""
    exclude_self: bool = False
    """Whether a row with the query's own id is skipped. Duplicate vectors with other ids still match."""
    decimals: int | None = 6
    """Scores are rounded to this precision before any comparison, so floating-point error does not break ties."""

    def __post_init__(self) -> None:
        if self.metric not in SIMILARITIES + DISTANCES:
            raise ValueError(
                f"Unknown metric {self.metric!r}; choose from {SIMILARITIES + DISTANCES}"
            )
        if self.limit is not None and self.limit < 1:
            raise ValueError(f"The limit must be at least 1, not {self.limit}")

    @property
    def is_similarity(self) -> bool:
        return self.metric in SIMILARITIES

    @property
    def sign(self) -> int:
        """The score multiplier that makes higher always better: 1 for similarities, -1 for distances."""
        return 1 if self.is_similarity else -1

    @property
    def resolution(self) -> float:
        """The maximum difference between two exact scores that can compare as equal after rounding."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    @property
    def needed(self) -> int | None:
        """The number of matches to fetch so that ``limit`` remain after any self-match is excluded."""
        return None if self.limit is None else self.limit + self.exclude_self

    @property
    def floor(self) -> float:
        """The threshold expressed as a lower bound on ``score * sign``."""
        return -np.inf if self.threshold is None else float(self.sign * self.threshold)

    def accepts(self, score: Scores) -> Scores:
        """Return whether each score in a column or array passes the threshold."""
        return (
            score * self.sign > self.floor
            if self.strict
            else score * self.sign >= self.floor
        )

    def order(self) -> list[Column]:
        return [
            F.desc("score") if self.is_similarity else F.asc("score"),
            F.asc("match_id"),
        ]


def match_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    """Return the schema of a search result."""
    query_type, match_type = (df.schema["id"].dataType for df in (queries, corpus))
    types = {
        "query_id": query_type,
        "match_rank": IntegerType(),
        "match_id": match_type,
        "score": DoubleType(),
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
