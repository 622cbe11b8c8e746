"""Trip fare prediction models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.features.trips import time_features
from shelfkin.functions.vectors import array_literal, is_finite
from shelfkin.models.adapters import MllibModel
from shelfkin.models.base import Model
from shelfkin.models.metrics import variance
from shelfkin.runtime import materialize
from shelfkin.sources.storage import Folder

LABEL_COL = "fare_amount"
# Columns to one-hot encode, mapped to their feature name prefixes, and columns to standardise.
CATEGORICAL_FEATURES = {"pickup_hour": "hour", "pickup_dow": "dow"}
NUMERIC_FEATURES = ("trip_distance", "trip_duration")
# Trees split on thresholds, so a sentinel below all real values lets them separate out missing values.
MISSING_SENTINEL = -1e30
ROWS_PER_BOOSTING_TASK = 16_000


def _with_inputs(df: DataFrame) -> DataFrame:
    """Add an ``_inputs`` struct so that each input is computed once, even if several features use it."""
    time_cols = [expr.alias(name) for name, expr in time_features().items()]
    return df.withColumn("_inputs", F.struct(*time_cols, "trip_distance"))


@dataclass(frozen=True)
class TripEncoder:
    """One-hot encodes the observed pickup hours and weekdays, then appends standardised distance and duration."""

    categories: dict[str, list[int]]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, also_measure: Sequence[str] = ()) -> Self:
        """Compute the categories (at most 24 hours and 7 weekdays), means and standard deviations in one pass."""
        numeric_cols = [*NUMERIC_FEATURES, *also_measure]
        categories = (
            F.sort_array(F.collect_set(name)).alias(name)
            for name in CATEGORICAL_FEATURES
        )
        means = (
            F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in numeric_cols
        )
        stddevs = (F.sqrt(variance(name)).alias(name) for name in numeric_cols)
        stats_df = df.withColumns(time_features()).agg(
            F.struct(*categories), F.struct(*means), F.struct(*stddevs)
        )
        return cls(*(stats.asDict() for stats in stats_df.first()))

    @property
    def feature_names(self) -> list[str]:
        one_hot = [
            f"{prefix}_{value}"
            for name, prefix in CATEGORICAL_FEATURES.items()
            for value in self.categories[name]
        ]
        return [*one_hot, *NUMERIC_FEATURES]

    def scaled(self, name: str) -> Column:
        """Return the population z-score of a numeric input, or 0 if the input was constant during fitting."""
        mean = self.means[name]
        stddev = self.deviations[name]
        return (F.col("_inputs")[name] - mean) / stddev if stddev else F.lit(0.0)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column. The job fails on any hour or weekday not seen during fitting."""

        def one_hot_encode(name: str) -> Column:
            value = F.col("_inputs")[name]
            levels = self.categories[name]
            vectors = array_literal(
                [[float(row == column) for column in levels] for row in levels],
                "array<double>",
            )
            error = F.raise_error(F.concat_ws(" ", F.lit(f"Unseen {name}:"), value))
            return F.coalesce(
                F.get(
                    vectors,
                    F.array_position(array_literal(levels, "int"), value).cast("int")
                    - 1,
                ),
                error,
            )

        features = F.concat(
            *map(one_hot_encode, CATEGORICAL_FEATURES),
            F.array(*map(self.scaled, NUMERIC_FEATURES)),
        )
        return _with_inputs(df).withColumn("features", features).drop("_inputs")


@dataclass(frozen=True)
class LinearFareModel(Model):
    """Linear regression on encoded trip features. Predicts null for an unseen hour or weekday."""

    kind = "linear_fare"

    encoder: TripEncoder
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, penalty: float = 0.0001) -> Self:
        """Fit ridge regression with the normal equations, minimising MSE + ``penalty`` * sum of squared weights."""
        encoder = TripEncoder.fit(df, also_measure=[LABEL_COL])
        label_mean = encoder.means[LABEL_COL]
        label_stddev = encoder.deviations[LABEL_COL]
        if not label_stddev:
            return cls(
                encoder, label_mean or 0.0, dict.fromkeys(encoder.feature_names, 0.0)
            )
        # MLlib divides regParam by the label's standard deviation, so scale the penalty to compensate.
        estimator = LinearRegression(
            labelCol=LABEL_COL,
            regParam=penalty * label_stddev,
            standardization=False,
            solver="normal",
        )
        model = estimator.fit(
            encoder.encode(df).select(
                LABEL_COL, array_to_vector("features").alias("features")
            )
        )
        return cls(
            encoder,
            model.intercept,
            dict(zip(encoder.feature_names, model.coefficients.toArray().tolist())),
        )

    @property
    def is_fitted(self) -> bool:
        """False if the training set was empty."""
        return all(self.encoder.categories.values())

    def predict(self, df: DataFrame) -> DataFrame:
        fare = self.intercept + sum(
            self.weights[name] * self.encoder.scaled(name) for name in NUMERIC_FEATURES
        )
        for name, prefix in CATEGORICAL_FEATURES.items():
            values = range(max(self.encoder.categories[name], default=0) + 1)
            fare += F.get(
                array_literal(
                    [self.weights.get(f"{prefix}_{value}") for value in values]
                ),
                F.col("_inputs")[name],
            )
        return _with_inputs(df).withColumn("prediction", fare).drop("_inputs")

    @classmethod
    def read(cls, folder: Folder, state: dict[str, Any]) -> Self:
        return cls(
            TripEncoder(**state["encoder"]), state["intercept"], state["weights"]
        )


@dataclass(frozen=True)
class TariffModel(Model):
    """A base fare plus per-mile and per-minute rates. Predicts null if distance or duration is missing."""

    kind = "tariff"

    base: float
    per_mile: float
    per_minute: float

    def predict(self, df: DataFrame) -> DataFrame:
        fare = (
            self.base
            + self.per_mile * F.col("trip_distance")
            + self.per_minute * time_features()["trip_duration"]
        )
        return df.withColumn("prediction", F.when(is_finite("trip_distance"), fare))


def fit_boosted_trees(
    df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = 123,
) -> MllibModel:
    """Fit gradient-boosted regression trees on numeric columns that may contain missing values."""
    filled_cols = [f"_filled_{name}" for name in input_cols]
    fill_sql = ", ".join(
        f"coalesce(nanvl(double(`{name}`), NULL), {MISSING_SENTINEL}) AS `{alias}`"
        for name, alias in zip(input_cols, filled_cols)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {fill_sql} FROM __THIS__"),
        VectorAssembler(inputCols=filled_cols, outputCol="_features"),
        GBTRegressor(
            featuresCol="_features",
            labelCol=label_col,
            maxIter=num_trees,
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=20,
            seed=seed,
        ),
    ]
    data = materialize(df.select(*input_cols, label_col))
    # Each level of each tree runs a Spark job, so size the partition count by row count to limit task overhead.
    num_partitions = min(
        data.rows // ROWS_PER_BOOSTING_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    train_df = (
        data.frame.repartition(num_partitions)
        if num_partitions > data.frame.rdd.getNumPartitions()
        else data.frame
    )
    return MllibModel(Pipeline(stages=stages).fit(train_df))
