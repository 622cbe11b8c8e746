"""Tests for fare models, model versioning, metrics and validation."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfkin.features.trips import PICKUP_TIME_COL, split_trips, filter_valid_trips
from shelfkin.functions.times import hour, to_datetime
from shelfkin.jobs import fares
from shelfkin.jobs.validation import (
    ValidationRule,
    ValidationError,
    predict_with_baseline,
    validate_logged_models,
    validate_model,
)
from shelfkin.models import metrics
from shelfkin.models.adapters import LoggedModel, PythonModel
from shelfkin.models.fares import LinearFareModel, TariffModel, TripEncoder
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import ModelVersions
from shelfkin.models.word_vectors import WordVectorModel
from shelfkin.plans import evaluation
from shelfkin.plans.evaluation import CLASSIFIER_RULES, fare_model_release
from shelfkin.plans.inputs import Inputs
from shelfkin.plans.trips import TARIFF, trip_feature_vectors
from shelfkin.runtime import SizedFrame, create_local_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def trips(spark, tiny_dir):
    return Inputs(spark, tiny_dir).table("taxi_trips")


@pytest.fixture
def versions(warehouse):
    """Return a registry with version 1 (MAE 2, deployed to prod) and version 2 (MAE 1)."""
    registry = ModelVersions(warehouse, "fares")
    registry.deploy(registry.register(PackagedModel(LoggedModel("worse"))), "prod")
    registry.register(PackagedModel(LoggedModel("better")))
    return registry


@pytest.fixture
def logged(spark):
    return create_local_dataframe(
        spark, [(1, 2, 3), (5, 4, 3)], "target double, better double, worse double"
    )


def test_linear_model_matches_closed_form_ridge_solution(trips):
    valid_df = filter_valid_trips(trips)
    model = LinearFareModel.fit(valid_df, penalty=0.05)
    rows = (
        model.predict(model.encoder.encode(valid_df))
        .select("features", "fare_amount", "prediction")
        .collect()
    )
    features, fare, predicted = (np.array(column) for column in zip(*rows))
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred / len(fare) + 0.05 * np.eye(centred.shape[1]),
        centred.T @ fare / len(fare),
    )
    assert list(model.weights.values()) == pytest.approx(weights, abs=1e-7)
    assert predicted == pytest.approx(centred @ weights + fare.mean(), abs=1e-6)


def test_unseen_hour_fails_encoding_and_predicts_null(trips):
    valid_df = filter_valid_trips(trips)
    is_noon = hour(PICKUP_TIME_COL) == 12
    model = LinearFareModel.fit(valid_df.where(~is_noon))
    null_flags_df = (
        model.predict(valid_df).select(is_noon, F.isnull("prediction")).distinct()
    )
    assert collect_sorted_rows(null_flags_df) == [(False, False), (True, True)]
    with pytest.raises(Exception, match="Unseen pickup_hour: 12"):
        model.encoder.encode(valid_df).collect()


def test_constant_feature_is_encoded_as_zero(trips):
    constant_df = filter_valid_trips(trips).withColumn("trip_distance", F.lit(0.1))
    assert collect_sorted_rows(
        TripEncoder.fit(constant_df)
        .encode(constant_df)
        .select(F.element_at("features", -2))
        .distinct()
    ) == [(0,)]


def test_fare_model_is_fitted_on_train_split_only(warehouse, trips):
    corrupted_df = (
        split_trips(trips)
        .withColumn("fare_amount", F.expr("if(split = 'train', fare_amount, 999)"))
        .drop("split")
    )
    first_version, second_version = (
        fares.train_fare_model(warehouse, df, "linear").version
        for df in (trips, corrupted_df)
    )
    registry = ModelVersions(warehouse, "linear")
    assert registry.load(first_version).model.weights == pytest.approx(
        registry.load(second_version).model.weights
    )
    logged_metrics = registry.latest_note(first_version, "metrics")
    assert {
        split: set(values) for split, values in logged_metrics.items()
    } == dict.fromkeys(["validation", "test"], set(metrics.FARE_METRICS))


def test_python_model_receives_full_rows_and_preserves_input_columns(
    spark, warehouse, logged, tmp_path
):
    PackagedModel(PythonModel(lambda batch: batch.better * batch.worse)).save(
        spark, str(tmp_path / "model")
    )
    logged.createOrReplaceTempView("logged_rows")
    table = fares.predict_batch(
        warehouse,
        str(tmp_path / "model"),
        "logged_rows",
        "scored",
        3,
        "2022-04-01 11:00:00.9",
    )
    metadata = (3, to_datetime("2022-04-01 11:00"))
    assert set(collect_sorted_rows(table.read())) == {
        (1, 2, 3, 6, "6.0", *metadata),
        (5, 4, 3, 12, "12.0", *metadata),
    }


def test_deploy_archives_previous_version_in_same_stage_only(versions):
    third_version = versions.register(
        PackagedModel(TariffModel(1, 2, 3), {"source": "tariff sheet"})
    )
    versions.deploy(third_version, "dev")
    versions.deploy(2, "prod")
    assert versions.stages() == {1: "Archived", 2: "Production", 3: "Staging"}
    assert versions.load(versions.deployed("staging")) == PackagedModel(
        TariffModel(1, 2, 3), {"source": "tariff sheet"}, []
    )
    with pytest.raises(LookupError):
        versions.deploy(4, "prod")
    with pytest.raises(ValueError, match="environment"):
        versions.deployed("moon")


def test_failed_save_does_not_allocate_version_number(spark, versions):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("task lost")).cast("string").alias("word")
    )
    with pytest.raises(Exception, match="task lost"):
        versions.register(
            PackagedModel(WordVectorModel(SizedFrame(failing_df, 1, 1), 2, "tokens"))
        )
    assert versions.numbers() == [1, 2]


def test_evaluate_supports_custom_metrics(logged):
    custom_metrics = {
        "bias": lambda prediction, target: F.avg(prediction - target),
        **metrics.FARE_METRICS,
    }
    actual = dict(
        collect_sorted_rows(
            metrics.evaluate(logged, {"value": "better"}, metrics=custom_metrics)
        )
    )
    assert (
        actual["bias"],
        actual["r2_score"],
        actual["weighted_mean_squared_error"],
    ) == (0, 0.75, 1)


def test_roc_auc_matches_mllib(spark, either_size):
    scores_df = spark.range(600).selectExpr(
        "'m' AS model",
        "int(hash(id) % 300 + id > 300) AS target",
        "floor(id / 3) / 200D AS score",
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    ).evaluate(scores_df)
    assert metrics.score_report(scores_df, ["model"]).first().roc_auc == pytest.approx(
        expected
    )


def test_candidate_is_compared_with_deployed_version(warehouse, versions, logged):
    rules = [
        ValidationRule("halved", "mean_absolute_error", 0.5, "relative_gain"),
        ValidationRule("fit", "r2_score", 0.75, "gain", True),
    ]
    outcome = validate_model(
        versions,
        2,
        predict_with_baseline(warehouse, versions, 2, logged, "prod"),
        rules,
        "enabled",
    )
    assert (outcome.status, [result.observed for result in outcome.results]) == (
        "SUCCESS",
        [0.5, 0.75],
    )


def test_disabled_dry_run_and_enabled_validation_modes(warehouse, versions, logged):
    predictions_df = predict_with_baseline(warehouse, versions, 2, logged)
    rules = [ValidationRule("better", "max_error", 0, "gain")]
    assert validate_model(versions, 2, None, rules, "disabled").status == "SKIPPED"
    assert versions.latest_note(2, "validation") == {}

    assert (
        validate_model(versions, 2, predictions_df, rules, "dry_run").status
        == "FAILURE"
    )
    validation_record = versions.latest_note(2, "validation")
    assert (validation_record["reason"], validation_record["rules"][0]["metric"]) == (
        "Rules not met: better",
        "max_error",
    )
    assert validation_record["report"].splitlines()[1].split() == [
        "example_count",
        "2.0",
        "N/A",
    ]

    with pytest.raises(ValidationError, match="evaluation failed"):
        validate_model(versions, 2, predictions_df.drop("target"), rules, "enabled")
    assert "target" in versions.latest_note(2, "validation")["reason"]


def test_failed_rule_blocks_release_only_when_validation_is_enabled(warehouse, trips):
    rules = [ValidationRule("improved", "mean_absolute_error", 0.1, "gain")]
    registry = ModelVersions(warehouse, "released")
    assert (
        fares.release_fare_model(
            warehouse, trips, "released", "prod", rules, "dry_run"
        ).status
        == "FAILURE"
    )
    with pytest.raises(ValidationError, match="improved"):
        fares.release_fare_model(warehouse, trips, "released", "prod", rules, "enabled")
    assert (registry.numbers(), registry.deployed("prod")) == ([1, 2], 1)
    assert registry.latest_note(2, "validation")["results"][0][
        "observed"
    ] == pytest.approx(0)


def test_release_query_reports_rmse_gain_over_tariff_baseline(
    spark, warehouse, trips, tiny_dir
):
    validation_df = (
        fares.train_fare_model(warehouse, trips, "linear")
        .predictions.where("split = 'validation'")
        .dropna()
    )
    candidate_rmse, baseline_rmse = (
        df.selectExpr("sqrt(avg(pow(prediction - fare_amount, 2)))").first()[0]
        for df in (validation_df, TARIFF.predict(validation_df))
    )
    gain = fare_model_release(spark, tiny_dir).where("rule_name = 'rmse_gain'").first()
    assert (gain.observed, gain.deployed) == (
        pytest.approx(baseline_rmse - candidate_rmse),
        True,
    )


def test_validate_model_supports_binary_classifiers(spark, versions):
    predictions_df = create_local_dataframe(
        spark, [(1, 1), (1, 0), (0, 0), (0, 0), (None, 1)], "target int, prediction int"
    )
    rules = [
        ValidationRule(name, name, 0.6, higher_is_better=True)
        for name in ("accuracy", "precision_score", "recall_score")
    ]
    outcome = validate_model(
        versions, 2, predictions_df, rules, "dry_run", model_type="classifier"
    )
    assert [(result.observed, result.passed) for result in outcome.results] == [
        (0.75, True),
        (1, True),
        (0.5, False),
    ]


def test_multiclass_metrics_include_all_classes(spark, versions):
    df = create_local_dataframe(
        spark, [(2, 2, 2), (3, 3, 2), (4, 4, 4), (4, 4, 4)], "a int, b int, c int"
    )
    rules = [
        *CLASSIFIER_RULES,
        ValidationRule("better", "precision_score", 0.3, "gain", higher_is_better=True),
    ]
    predictions_df = df.toDF("target", "prediction", "baseline_prediction")
    outcome = validate_model(
        versions, 2, predictions_df, rules, "enabled", model_type="classifier"
    )
    assert [result.observed for result in outcome.results] == [1, 1, 1, 1, 0.375]


def test_logged_classifiers_are_registered_and_validated_independently(
    spark, warehouse
):
    rows = [
        ("sharp", 1, 1, 0.9),
        ("sharp", 0, 0, 0.2),
        ("no scores!", 1, 1, None),
        ("no scores!", 0, 0, None),
    ]
    logged_df = create_local_dataframe(
        spark, rows, "model_name string, target int, prediction int, score double"
    )
    assert (
        validate_logged_models(
            warehouse, logged_df, "classifier", CLASSIFIER_RULES, "disabled"
        )
        == {}
    )
    with pytest.raises(
        ValidationError,
        match="no scores! failed validation. Rules not met: log_loss, roc_auc",
    ):
        validate_logged_models(
            warehouse, logged_df, "classifier", CLASSIFIER_RULES, "enabled"
        )
    ModelVersions(warehouse, "sharp").deploy(1, "prod")
    assert (
        "roc_auc"
        in ModelVersions(warehouse, "sharp").latest_note(1, "validation")["report"]
    )
    with pytest.raises(ValidationError):
        ModelVersions(warehouse, "no scores!").deploy(1, "prod")


def test_constant_column_has_zero_variance_across_files(spark, tmp_path):
    ids_df = spark.range(2 * 1048, numPartitions=2)
    evals_df = ids_df.selectExpr(
        "id AS eval_id",
        "7.7D AS target",
        "id / 9 AS prediction",
        "1D AS baseline_prediction",
    )
    evals_df.write.parquet(f"{tmp_path}/regression_evals.parquet")
    trips_df = ids_df.selectExpr(
        "id AS trip_id",
        "timestamp_seconds(60 * id) AS tpep_pickup_datetime",
        "timestamp_seconds(61 * id) AS tpep_dropoff_datetime",
        *(
            "7.7D AS trip_distance",
            "7.7D AS fare_amount",
            "1L AS pickup_zip",
            "1L AS dropoff_zip",
        ),
        "now() AS received_at",
    )
    trips_df.write.parquet(f"{tmp_path}/taxi_trips.parquet")

    for query in (
        evaluation.regression_metrics,
        evaluation.compare_models,
        evaluation.validate_model,
    ):
        assert [
            row[1]
            for row in query(spark, str(tmp_path)).collect()
            if row[0].startswith("r2")
        ] == [None]
    assert collect_sorted_rows(
        trip_feature_vectors(spark, str(tmp_path))
        .select(F.element_at("features", -2))
        .distinct()
    ) == [(0,)]
    assert set(LinearFareModel.fit(trips_df).weights.values()) == {0}
