"""Features for taxi trips and their pickup and dropoff zones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.features.definition import FeatureDefinition
from shelfkin.features.store import FeatureLookup, TableKey
from shelfkin.functions import times
from shelfkin.operators.rows import is_complete
from shelfkin.operators.splits import random_split

PICKUP_TIME_COL = "tpep_pickup_datetime"
DROPOFF_TIME_COL = "tpep_dropoff_datetime"
MONTH_COL = "yyyy_mm"

# Feature columns of the pickup and dropoff zone tables.
MEAN_FARE_COL = "mean_fare_window_1h_pickup_zip"
PICKUP_COUNT_COL = "count_trips_window_1h_pickup_zip"
DROPOFF_COUNT_COL = "count_trips_window_30m_dropoff_zip"
WEEKEND_FLAG_COL = "dropoff_is_weekend"

# Window sizes in minutes.
PICKUP_WINDOW_MINUTES = 60
PICKUP_SLIDE_MINUTES = 15
DROPOFF_WINDOW_MINUTES = 30

# Exclusive bounds for a valid trip.
VALID_RANGES = {"fare_amount": (0, 1000), "trip_distance": (0, 400)}
SPLIT_WEIGHTS = {"train": 0.75, "validation": 0.125, "test": 0.125}


def _define_zone_features(
    time_column: str, minutes: int, compute: Callable[[DataFrame], DataFrame]
) -> FeatureDefinition:
    key = TableKey(("zip",), time_column, MONTH_COL)
    return FeatureDefinition(
        compute, key, F.col(time_column), timedelta(minutes=minutes)
    )


def _window_end_columns(time_column: str) -> list[Column]:
    return [
        F.col("window.end").alias(time_column),
        times.month_id("window.end").alias(MONTH_COL),
    ]


def pickup_features(time_column: str = PICKUP_TIME_COL) -> FeatureDefinition:
    """Define the mean fare and trip count per pickup zone over one-hour windows that slide every 15 minutes."""

    def compute(trips: DataFrame) -> DataFrame:
        pickups = trips.where(F.isnotnull("pickup_zip")).select(
            F.col("pickup_zip").alias("zip"),
            time_column,
            F.col("fare_amount").alias("fare_total"),
            F.isnotnull("fare_amount").cast("int").alias("fares"),
            F.lit(1).alias("trips"),
        )
        totals = [F.sum(name).alias(name) for name in ("fare_total", "fares", "trips")]
        if not trips.isStreaming:
            # Pre-aggregate into 15-minute buckets to avoid replicating every trip across four windows.
            bucket = times.floor_time(
                time_column, timedelta(minutes=PICKUP_SLIDE_MINUTES)
            )
            pickups = (
                pickups.where(F.isnotnull(time_column))
                .groupBy("zip", bucket.alias(time_column))
                .agg(*totals)
            )
        window = F.window(
            time_column,
            f"{PICKUP_WINDOW_MINUTES} minutes",
            f"{PICKUP_SLIDE_MINUTES} minutes",
        )
        return (
            pickups.groupBy("zip", window)
            .agg(*totals)
            .select(
                "zip",
                *_window_end_columns(time_column),
                F.try_divide("fare_total", "fares").cast("float").alias(MEAN_FARE_COL),
                F.col("trips").cast("int").alias(PICKUP_COUNT_COL),
            )
        )

    return _define_zone_features(time_column, PICKUP_WINDOW_MINUTES, compute)


def dropoff_features(
    time_column: str = DROPOFF_TIME_COL, time_zone: str = "America/New_York"
) -> FeatureDefinition:
    """Define the trip count per dropoff zone and 30-minute window, and a local-time weekend flag for the window end."""

    def compute(trips: DataFrame) -> DataFrame:
        return (
            trips.where(F.isnotnull("dropoff_zip"))
            .groupBy(
                F.col("dropoff_zip").alias("zip"),
                F.window(time_column, f"{DROPOFF_WINDOW_MINUTES} minutes"),
            )
            .count()
            .select(
                "zip",
                *_window_end_columns(time_column),
                F.col("count").cast("int").alias(DROPOFF_COUNT_COL),
                times.is_weekend("window.end", time_zone).alias(WEEKEND_FLAG_COL),
            )
        )

    return _define_zone_features(time_column, DROPOFF_WINDOW_MINUTES, compute)


def zone_lookups(pickup_table: str, dropoff_table: str) -> list[FeatureLookup]:
    """Return zone feature lookups as of pickup and dropoff. A trip's own windows end later, which prevents leakage."""
    return [
        FeatureLookup(
            pickup_table,
            [MEAN_FARE_COL, PICKUP_COUNT_COL],
            ["pickup_zip"],
            PICKUP_TIME_COL,
            PICKUP_SLIDE_MINUTES,
        ),
        FeatureLookup(
            dropoff_table,
            [DROPOFF_COUNT_COL, WEEKEND_FLAG_COL],
            ["dropoff_zip"],
            DROPOFF_TIME_COL,
            DROPOFF_WINDOW_MINUTES,
        ),
    ]


def is_valid(trips: DataFrame) -> Column:
    """Check that a trip has no missing fields and that its fare and distance are in range."""
    condition = is_complete(trips)
    for name, (low, high) in VALID_RANGES.items():
        condition &= (F.col(name) > low) & (F.col(name) < high)
    return condition


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    return trips.where(is_valid(trips))


def split_trips(
    trips: DataFrame, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = 42
) -> DataFrame:
    """Return the valid trips with a randomly assigned ``split``. Duplicates of a trip get the same split."""
    return filter_valid_trips(trips).withColumn(
        "split", random_split("trip_id", weights, seed)
    )


def time_features() -> dict[str, Column]:
    """Return expressions for the pickup weekday and hour in UTC, and the trip duration in minutes."""
    return {
        "pickup_dow": times.weekday(PICKUP_TIME_COL),
        "pickup_hour": times.hour(PICKUP_TIME_COL),
        "trip_duration": times.minutes_between(PICKUP_TIME_COL, DROPOFF_TIME_COL),
    }
