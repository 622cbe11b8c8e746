"""Streaming jobs for taxi trip features and fare predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfkin.features.definition import FeatureDefinition
from shelfkin.features.store import upsert
from shelfkin.features.trips import PICKUP_TIME_COL, is_valid
from shelfkin.functions.times import to_local_date
from shelfkin.models.base import Model
from shelfkin.models.fares import LABEL_COL
from shelfkin.runtime import materialize
from shelfkin.sources.tables import Table
from shelfkin.streaming.runner import Batch, StreamRun, expiring, without_resent

ERROR_SUM_COLUMNS = ("trips", "absolute_error_sum", "squared_error_sum")


def maintain_zone_features(
    df: DataFrame,
    definition: FeatureDefinition,
    table: Table,
    run: StreamRun,
    dedup_keys: Sequence[str] = (),
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Update windowed features from a trip stream, upserting only the windows changed by each micro-batch.

    Trips are deduplicated on ``dedup_keys``, if given. By default a trip updates its windows however late it
    arrives, so state is unbounded; set ``max_lateness``, such as ``'15 days'``, to let old state expire.
    """
    time_col = definition.key.time
    df = (
        without_resent(df, dedup_keys, time_col, max_lateness)
        if dedup_keys
        else expiring(df, time_col, max_lateness)
    )
    return run.start(
        definition.compute(df),
        lambda batch: upsert(table, batch.rows, definition.key),
        "update",
    )


def score_trip_stream(
    trips_df: DataFrame,
    model: Model,
    model_version: int,
    scored_table: Table,
    error_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append every trip with its ``predicted_fare``, and update error metrics for valid trips by pickup date."""
    is_evaluable = is_valid(trips_df) & F.isnotnull("predicted_fare")

    def write_batch(batch: Batch) -> None:
        scored_df = model.predict(batch.rows).withColumnRenamed(
            "prediction", "predicted_fare"
        )
        scored_df = materialize(
            scored_df.withColumn("model_version", F.lit(model_version))
        ).frame
        if not batch.is_in(scored_table):
            scored_table.append(scored_df, batch.receipt)
        if not batch.is_in(error_table):
            existing_df = error_table.read() if error_table.exists() else None
            daily_df = _aggregate_daily_errors(
                scored_df.where(is_evaluable), existing_df
            )
            error_table.replace(
                daily_df, properties={**error_table.properties(), **batch.receipt}
            )

    return run.start(trips_df, write_batch)


def _aggregate_daily_errors(
    scored_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Merge new errors into the daily MAE and RMSE. Sums are stored too, so late trips can be added to their day."""
    error = F.col("predicted_fare") - F.col(LABEL_COL)
    day = to_local_date(PICKUP_TIME_COL)
    errors_df = scored_df.select(day, F.lit(1), F.abs(error), error * error).toDF(
        "pickup_date", *ERROR_SUM_COLUMNS
    )
    if existing_df is not None:
        errors_df = errors_df.union(existing_df.select(errors_df.columns))
    daily_df = errors_df.groupBy("pickup_date").agg(
        *(F.sum(name).alias(name) for name in ERROR_SUM_COLUMNS)
    )
    return daily_df.withColumns(
        {
            "mean_absolute_error": F.col("absolute_error_sum") / F.col("trips"),
            "root_mean_squared_error": F.sqrt(
                F.col("squared_error_sum") / F.col("trips")
            ),
        }
    )
