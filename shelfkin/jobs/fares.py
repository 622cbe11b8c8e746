"""Jobs for training fare models and running batch inference with any saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.features.store import with_features
from shelfkin.features.trips import split_trips, zone_lookups
from shelfkin.functions.times import TimestampLike
from shelfkin.jobs.validation import (
    ValidationRule,
    ValidationResult,
    predict_with_baseline,
    validate_model,
)
from shelfkin.models.fares import LABEL_COL, LinearFareModel, fit_boosted_trees
from shelfkin.models.metrics import FARE_METRICS, evaluate
from shelfkin.models.packaging import PackagedModel, load_model
from shelfkin.models.registry import ModelVersions, get_stage
from shelfkin.operators.rows import add_model_metadata
from shelfkin.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    version: int
    predictions: DataFrame
    """Every valid trip with its ``split`` and the reloaded model's ``prediction``."""


def train_fare_model(
    warehouse: Warehouse,
    trips: DataFrame,
    model_name: str,
    penalty: float = 0.0001,
    seed: int = 42,
) -> TrainingRun:
    """Fit the encoder and a linear model on the train split, and register them as one model version.

    Validation and test metrics are recorded with the version under ``metrics``.
    """
    versions = ModelVersions(warehouse, model_name)
    dataset = split_trips(trips, seed=seed)
    model = LinearFareModel.fit(dataset.where(F.col("split") == "train"), penalty)
    holdout = model.predict(dataset.where(F.col("split") != "train"))
    metrics = {"validation": {}, "test": {}}
    for split, name, value in evaluate(
        holdout, {"value": "prediction"}, LABEL_COL, FARE_METRICS, ["split"]
    ).collect():
        metrics[split][name] = value

    version = versions.register(
        PackagedModel(model, {"penalty": penalty, "seed": seed})
    )
    versions.note(version, "metrics", metrics)
    log.info("Registered version %d of model %s: %s", version, model_name, metrics)
    return TrainingRun(version, versions.load(version).score(warehouse, dataset))


def release_fare_model(
    warehouse: Warehouse,
    trips: DataFrame,
    model_name: str,
    environment: str,
    rules: Sequence[ValidationRule],
    mode: str,
) -> ValidationResult:
    """Train a new version, validate it against the deployed version on the validation split, and deploy it.

    In ``enabled`` mode, a failed rule aborts the job before deployment.
    """
    versions = ModelVersions(warehouse, model_name)
    baseline = (
        environment if get_stage(environment) in versions.stages().values() else None
    )
    run = train_fare_model(warehouse, trips, model_name)
    validation_set = run.predictions.where(F.col("split") == "validation").drop(
        "prediction"
    )
    predictions = predict_with_baseline(
        warehouse, versions, run.version, validation_set, baseline
    )
    result = validate_model(
        versions, run.version, predictions, rules, mode, target=LABEL_COL
    )
    versions.deploy(run.version, environment)
    return result


def train_fare_model_with_lookups(
    warehouse: Warehouse,
    trips: DataFrame,
    pickup_table: str,
    dropoff_table: str,
    model_name: str,
    num_trees: int = 100,
    test_fraction: float = 0.25,
    seed: int = 123,
) -> TrainingRun:
    """Fit boosted trees on trips and point-in-time zone features, and register the model with its feature lookups."""
    versions = ModelVersions(warehouse, model_name)
    lookups = zone_lookups(
        warehouse.table(pickup_table).name, warehouse.table(dropoff_table).name
    )
    inputs = [
        "trip_distance",
        "pickup_zip",
        "dropoff_zip",
        *(name for lookup in lookups for name in lookup.features),
    ]
    dataset = split_trips(
        trips, {"test": test_fraction, "train": 1 - test_fraction}, seed
    )
    training_set = with_features(
        warehouse, dataset.where(F.col("split") == "train"), lookups
    )

    model = fit_boosted_trees(training_set, inputs, LABEL_COL, num_trees, seed=seed)
    version = versions.register(
        PackagedModel(
            model, {"inputs": inputs, "trees": num_trees, "seed": seed}, lookups
        )
    )
    log.info("Registered version %d of model %s", version, model_name)
    return TrainingRun(version, versions.load(version).score(warehouse, dataset))


def predict_batch(
    warehouse: Warehouse,
    model_location: str,
    input_table: str,
    output_table: str,
    model_version: int,
    run_time: TimestampLike,
    value_column: str = "predicted_value",
) -> Table:
    """Score all input rows with a saved model and overwrite the output table.

    Predictions are written in their original type to ``value_column`` and as strings to ``prediction``.
    """
    table = warehouse.table(output_table)
    scored = load_model(warehouse.spark, model_location).score(
        warehouse, warehouse.read(input_table)
    )
    renamed = scored.withColumnRenamed("prediction", value_column)
    predictions = renamed.withColumn("prediction", F.col(value_column).cast("string"))
    table.replace(add_model_metadata(predictions, model_version, run_time))
    log.info("Replaced table %s using the model in %s", table.name, model_location)
    return table
