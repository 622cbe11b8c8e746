"""Zone features and fare models for taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.features import trips
from shelfkin.features.store import upsert, with_features
from shelfkin.functions.times import TimestampLike, in_range
from shelfkin.jobs import fares
from shelfkin.jobs.features import write_features
from shelfkin.models.fares import LinearFareModel, TariffModel, TripEncoder
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import ModelVersions
from shelfkin.plans.inputs import RUN_TIME, Inputs
from shelfkin.runtime import create_local_dataframe
from shelfkin.sources.tables import Warehouse

TARIFF = TariffModel(base=2.5, per_mile=2.0, per_minute=0.4)
ZONE_FEATURES = {
    "pickup_features": trips.pickup_features,
    "dropoff_features": trips.dropoff_features,
}
PREDICTION_COLUMNS = ("trip_id", "split", "fare_amount", "prediction")


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("taxi_trips")


def _build_feature_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for name in table_names:
        write_features(
            warehouse,
            Inputs(spark, data_dir).path("taxi_trips"),
            name,
            ZONE_FEATURES[name](),
        )
    return warehouse


def pickup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of mean fare and trip count per pickup zone and one-hour sliding window."""
    return _build_feature_warehouse(spark, data_dir, "pickup_features").read(
        "pickup_features"
    )


def dropoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of trip count and weekend flag per dropoff zone and 30-minute window."""
    return _build_feature_warehouse(spark, data_dir, "dropoff_features").read(
        "dropoff_features"
    )


def dropoff_features_date_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = "2022-01-01",
    end: TimestampLike | None = "2022-01-15",
) -> DataFrame:
    """Compute dropoff features from the trips that end within a date range."""
    definition = trips.dropoff_features()
    return definition.compute(
        _load_trips(spark, data_dir).where(in_range(definition.event_time, start, end))
    )


def pickup_features_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run_at: TimestampLike = "2022-03-01",
    start: TimestampLike = "2022-02-22",
    end: TimestampLike = "2022-03-15",
) -> DataFrame:
    """Build pickup features as of ``first_run_at``, then backfill a date range to include late-arriving trips."""
    trips_df = _load_trips(spark, data_dir)
    table = Warehouse.scratch(spark).table("pickup_features")
    definition = trips.pickup_features()
    initial_df = definition.over(
        trips_df.where(in_range(F.col("received_at"), end=first_run_at))
    )
    for run_number, features_df in enumerate(
        [initial_df, definition.over(trips_df, start, end)], start=1
    ):
        upsert(
            table,
            features_df.withColumn("written_by_run", F.lit(run_number)),
            definition.key,
        )
    return table.read()


def fare_training_set_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fare training set with point-in-time joins to the zone features at pickup and dropoff."""
    trips_df = _load_trips(spark, data_dir).drop("trip_distance", "received_at")
    lookups = trips.zone_lookups(*ZONE_FEATURES)
    join_cols = [name for lookup in lookups for name in (*lookup.keys, lookup.time)]
    return with_features(
        _build_feature_warehouse(spark, data_dir, *ZONE_FEATURES),
        trips_df,
        lookups,
        exclude=join_cols,
    )


def trip_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the valid trips into training, validation and test sets."""
    return trips.split_trips(_load_trips(spark, data_dir)).select(
        "trip_id", "trip_distance", "fare_amount", "split"
    )


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's day of week, hour and duration."""
    feature_cols = trips.time_features()
    return (
        _load_trips(spark, data_dir)
        .withColumns(feature_cols)
        .select("trip_id", *feature_cols)
    )


def trip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid trips as feature vectors for regression."""
    valid_df = trips.filter_valid_trips(_load_trips(spark, data_dir))
    return TripEncoder.fit(valid_df).encode(valid_df).select("trip_id", "features")


def fit_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised linear fare model on all valid trips and return its weights."""
    model = LinearFareModel.fit(trips.filter_valid_trips(_load_trips(spark, data_dir)))
    weights = {"intercept": model.intercept, **model.weights} if model.is_fitted else {}
    return create_local_dataframe(
        spark, weights.items(), "feature string, weight double"
    )


def train_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the training split and predict the fare of every valid trip."""
    run = fares.train_fare_model(
        Warehouse.scratch(spark), _load_trips(spark, data_dir), "linear_fares"
    )
    return run.predictions.select(*PREDICTION_COLUMNS)


def train_fare_model_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees with zone feature lookups and predict the fare of every valid trip."""
    trips_df = _load_trips(spark, data_dir)
    if trips.filter_valid_trips(trips_df).isEmpty():
        return create_local_dataframe(
            spark,
            [],
            "trip_id bigint, split string, fare_amount double, prediction double",
        )
    warehouse = _build_feature_warehouse(spark, data_dir, *ZONE_FEATURES)
    run = fares.train_fare_model_with_lookups(
        warehouse, trips_df, *ZONE_FEATURES, "boosted_fares"
    )
    return run.predictions.select(*PREDICTION_COLUMNS)


def predict_fares(
    spark: SparkSession, data_dir: str, run_time: TimestampLike = RUN_TIME
) -> DataFrame:
    """Run batch inference on all trips with the registered tariff model and return the stored predictions."""
    warehouse = Warehouse.scratch(spark)
    registry = ModelVersions(warehouse, "tariff")
    version = registry.register(PackagedModel(TARIFF))
    source = warehouse.link("taxi_trips", Inputs(spark, data_dir).path("taxi_trips"))
    table = fares.predict_batch(
        warehouse,
        registry.location(version),
        source,
        "fares",
        version,
        run_time,
        "predicted_fare",
    )
    return table.read().select(
        "trip_id",
        "predicted_fare",
        "prediction",
        "model_version",
        "inference_timestamp",
    )
