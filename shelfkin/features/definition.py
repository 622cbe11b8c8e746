"""The definition of a feature set, as used by feature jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.features.store import TableKey
from shelfkin.functions.times import TimestampLike, in_range, to_datetime


@dataclass(frozen=True)
class FeatureDefinition:
    compute: Callable[[DataFrame], DataFrame]
    """Transforms the input into one row per key."""
    key: TableKey
    event_time: Column | None = None
    """The event time of an input row, used for date range filtering."""
    window: timedelta | None = None
    """For windowed features, the duration of the window that ends at the timestamp key."""

    def over(
        self,
        df: DataFrame,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> DataFrame:
        """Compute the features for a date range. Both bounds are optional.

        Non-windowed features use the rows with ``start <= time < end``. Windowed features cover the windows with
        ``start < window_end <= end``. Each window is computed from all of its rows, so none is partial.
        """
        if not start and not end:
            return self.compute(df)
        if self.event_time is None:
            raise ValueError(
                "These features have no event time, so they take no date range"
            )
        if self.window is None:
            return self.compute(df.where(in_range(self.event_time, start, end)))

        start = to_datetime(start)
        end = to_datetime(end)
        window_end = F.col(self.key.time)
        features = self.compute(
            df.where(in_range(self.event_time, start and start - self.window, end))
        )
        if start:
            features = features.where(window_end > F.lit(start))
        return features.where(window_end <= F.lit(end)) if end else features
