"""Queries for evaluating logged predictions and validating models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.jobs import validation
from shelfkin.jobs.fares import release_fare_model
from shelfkin.jobs.validation import ValidationRule
from shelfkin.models import metrics
from shelfkin.models.adapters import LoggedModel
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import ModelVersions
from shelfkin.plans.inputs import ENVIRONMENT, Inputs
from shelfkin.plans.trips import TARIFF
from shelfkin.runtime import create_local_dataframe, materialize, new_scratch_path
from shelfkin.sources.storage import Folder
from shelfkin.sources.tables import Warehouse

log = logging.getLogger(__name__)

FARE_RULES = (
    ValidationRule("mae_limit", "mean_absolute_error", 2),
    ValidationRule("max_error_limit", "max_error", 5),
    ValidationRule("r2_limit", "r2_score", 0.9, higher_is_better=True),
    ValidationRule("rmse_gain", "root_mean_squared_error", 0.05, "gain"),
    ValidationRule("mae_relative_gain", "mean_absolute_error", 0.3, "relative_gain"),
)
CLASSIFIER_RULES = (
    *(
        ValidationRule(metric, metric, 0.7, higher_is_better=True, decimals=6)
        for metric in ("accuracy", "precision_score", "recall_score", "f1_score")
    ),
    ValidationRule("log_loss", "log_loss", 0.5, decimals=6),
    ValidationRule("roc_auc", "roc_auc", 0.8, higher_is_better=True, decimals=6),
)
RULE_COLUMNS = (
    "rule_name string, observed double, bound double, passed boolean, status string"
)


def weighted_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE weighted by ``1 / prediction``, with counts of used rows and zero predictions."""
    prediction = F.col("prediction")
    target = F.col("target")
    return metrics.filter_finite_rows(
        Inputs(spark, data_dir).table("regression_evals"), ["prediction", "target"]
    ).agg(
        F.count_if(prediction != 0).alias("used_rows"),
        F.count_if(prediction == 0).alias("zero_predictions"),
        metrics.weighted_mean_squared_error(prediction, target).alias("weighted_mse"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error metrics for a regression model."""
    return metrics.evaluate(
        Inputs(spark, data_dir).table("regression_evals"),
        {"metric_value": "prediction"},
    )


def compare_models(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Return candidate and baseline metrics computed on the same rows, and write them to ``metrics.txt``."""
    comparison = materialize(
        validation.compare_regressors(Inputs(spark, data_dir).table("regression_evals"))
    ).frame
    folder = Folder(spark, report_folder or new_scratch_path(spark, "report"))
    folder.write_text("metrics.txt", validation.format_report(comparison.collect()))
    log.info("Wrote %s", folder / "metrics.txt")
    return comparison


def validate_model(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[ValidationRule] = FARE_RULES,
    mode: str = "dry_run",
) -> DataFrame:
    """Validate the logged candidate model and return each rule's result and the deployment status."""
    versions = ModelVersions(Warehouse.scratch(spark), "logged_fares")
    model = LoggedModel("prediction")
    version = versions.register(PackagedModel(model))
    predictions = model.predict(Inputs(spark, data_dir).table("regression_evals"))
    outcome = validation.validate_model(versions, version, predictions, rules, mode)
    versions.deploy(version, ENVIRONMENT)
    return _build_validation_report(spark, outcome, versions)


def fare_model_release(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[ValidationRule] = FARE_RULES,
    mode: str = "dry_run",
) -> DataFrame:
    """Train a fare model to replace the deployed tariff and return its validation results and deployment status."""
    warehouse = Warehouse.scratch(spark)
    versions = ModelVersions(warehouse, "fares")
    versions.deploy(versions.register(PackagedModel(TARIFF)), ENVIRONMENT)
    trips = Inputs(spark, data_dir).table("taxi_trips")
    return _build_validation_report(
        spark,
        release_fare_model(warehouse, trips, versions.name, ENVIRONMENT, rules, mode),
        versions,
    )


def _build_validation_report(
    spark: SparkSession, outcome: validation.ValidationResult, versions: ModelVersions
) -> DataFrame:
    is_deployed = versions.deployed(ENVIRONMENT) == max(versions.numbers())
    rows = [
        (*astuple(result), outcome.status, is_deployed) for result in outcome.results
    ]
    return create_local_dataframe(spark, rows, f"{RULE_COLUMNS}, deployed boolean")


def validate_classifier(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[ValidationRule] = CLASSIFIER_RULES,
    mode: str = "dry_run",
) -> DataFrame:
    """Validate each logged classifier, binary or multiclass, and return each rule's result."""
    predictions = Inputs(spark, data_dir).table("classifier_evals")
    outcomes = validation.validate_logged_models(
        Warehouse.scratch(spark), predictions, "classifier", rules, mode
    )
    rows = [
        (name, *astuple(result), outcome.status)
        for name, outcome in outcomes.items()
        for result in outcome.results
    ]
    return create_local_dataframe(spark, rows, f"model_name string, {RULE_COLUMNS}")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy and its per-class confusion counts, precision, recall and F1."""
    return metrics.classification_report(
        Inputs(spark, data_dir).table("classifier_evals"), ["model_name"]
    )


def classifier_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and the exact areas under the ROC and precision-recall curves for each binary classifier."""
    return metrics.score_report(
        Inputs(spark, data_dir).table("classifier_evals"), ["model_name"]
    )
