"""Regression and classification metrics. Undefined metrics are null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.vectors import is_finite
from shelfkin.operators.ordering import with_running_totals
from shelfkin.runtime import materialize

# A metric builds an aggregate expression from a prediction column and a target column.
Metric = Callable[[Column, Column], Column]

MIN_PROBABILITY = 1e-15
# Score-based metrics, reported only for binary classifiers.
SCORE_METRICS = ("log_loss", "roc_auc", "average_precision")


def _squared_error(prediction: Column, target: Column) -> Column:
    return (prediction - target) * (prediction - target)


def mean_squared_error(prediction: Column, target: Column) -> Column:
    return F.avg(_squared_error(prediction, target))


def variance(column: Column | str) -> Column:
    """Return the population variance, forced to 0 for constant input to avoid rounding error from partition merges."""
    return F.when(F.min(column) < F.max(column), F.var_pop(column)).otherwise(0.0)


def r2_score(prediction: Column, target: Column) -> Column:
    return 1 - F.try_divide(mean_squared_error(prediction, target), variance(target))


def weighted_mean_squared_error(prediction: Column, target: Column) -> Column:
    """Return the mean squared error weighted by ``1 / prediction``. Predictions of 0 are ignored."""
    weight = F.try_divide(F.lit(1.0), prediction)
    return F.try_divide(
        F.sum(weight * _squared_error(prediction, target)), F.sum(weight)
    )


REGRESSION_METRICS: Mapping[str, Metric] = {
    "example_count": lambda prediction, target: F.count(prediction),
    "mean_absolute_error": lambda prediction, target: F.avg(F.abs(prediction - target)),
    "mean_squared_error": mean_squared_error,
    "root_mean_squared_error": lambda prediction, target: F.sqrt(
        mean_squared_error(prediction, target)
    ),
    "max_error": lambda prediction, target: F.max(F.abs(prediction - target)),
    "r2_score": r2_score,
    "mean_absolute_percentage_error": lambda prediction, target: F.avg(
        F.abs(F.try_divide(prediction - target, target))
    ),
}
FARE_METRICS: Mapping[str, Metric] = {
    **REGRESSION_METRICS,
    "weighted_mean_squared_error": weighted_mean_squared_error,
}


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only rows where all the given columns are finite."""
    return df.where(reduce(and_, map(is_finite, columns)))


def evaluate(
    df: DataFrame,
    predictions: Mapping[str, str],
    target: str = "target",
    metrics: Mapping[str, Metric] = REGRESSION_METRICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all metrics in a single pass, returning one row per ``by`` group and ``metric_name``.

    ``predictions`` maps each output column to the prediction column it evaluates. Only rows where the target and
    all predictions are finite are included, so every model is evaluated on the same rows.
    """

    def build_aggs(metric: Metric) -> list[Column]:
        return [
            metric(F.col(column), F.col(target)).cast("double").alias(name)
            for name, column in predictions.items()
        ]

    results = F.array(
        *(
            F.struct(F.lit(name).alias("metric_name"), *build_aggs(fn))
            for name, fn in metrics.items()
        )
    )
    valid_df = filter_finite_rows(df, [target, *predictions.values()])
    return (
        valid_df.groupBy(*by)
        .agg(results.alias("metrics"))
        .select(*by, F.inline("metrics"))
    )


def classification_report(
    df: DataFrame,
    by: Sequence[str],
    prediction: str = "prediction",
    target: str = "target",
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group and ``class_label``, plus accuracy per group."""
    confusion_df = (
        df.dropna(subset=[prediction, target]).groupBy(*by, target, prediction).count()
    )
    label_roles = F.posexplode(F.array(target, prediction)).alias("role", "class_label")
    exploded_df = confusion_df.select(
        *by, "count", (F.col(prediction) == F.col(target)).alias("right"), label_roles
    )

    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_correct = F.col("right")
    is_target = F.col("role") == 0
    class_counts_df = exploded_df.groupBy(*by, "class_label").agg(
        sum_counts(is_correct & is_target).alias("tp"),
        sum_counts(~is_correct & ~is_target).alias("fp"),
        sum_counts(~is_correct & is_target).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    group_window = Window.partitionBy(*by)
    total = F.sum(tp + fn).over(group_window)
    return class_counts_df.withColumns(
        {
            "tn": total - tp - fp - fn,
            "precision_score": _safe_divide(tp, tp + fp),
            "recall_score": _safe_divide(tp, tp + fn),
            "f1_score": _safe_divide(2 * tp, 2 * tp + fp + fn),
            "accuracy": F.sum(tp).over(group_window) / total,
        }
    )


def score_report(
    df: DataFrame, by: Sequence[str], score: str = "score", target: str = "target"
) -> DataFrame:
    """Compute ``examples``, ``positives``, ``log_loss``, ``roc_auc`` and ``average_precision`` per group.

    Only rows with a target of 0 or 1 and a score in [0, 1] are included. The areas under the curves are exact:
    every distinct score is used as a threshold. Running totals are computed in chunks for groups with very many
    distinct scores.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_df = (
        df.where(F.col(target).isin(0, 1) & F.col(score).between(0, 1))
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(target) == 1).alias("positives"),
            F.count_if(F.col(target) == 0).alias("negatives"),
        )
    )
    curve_df = with_running_totals(
        materialize(counts_df).frame,
        by,
        [F.desc(score)],
        {"tp": positives, "fp": negatives},
    )

    def log_loss(probability: Column) -> Column:
        return -F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY)))

    tp = F.col("tp")
    fp = F.col("fp")
    total = F.sum(positives + negatives)
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return curve_df.groupBy(*by).agg(
        total.alias("examples"),
        F.sum(positives).alias("positives"),
        (
            F.sum(
                positives * log_loss(F.col(score))
                + negatives * log_loss(1 - F.col(score))
            )
            / total
        ).alias("log_loss"),
        F.try_divide(F.sum(negatives * (tp - positives / 2)), num_pairs).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(positives * (tp / (tp + fp))), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def classifier_metrics(
    df: DataFrame,
    model: str,
    prediction: str = "prediction",
    target: str = "target",
    score: str | None = "score",
) -> DataFrame:
    """Return one row per ``model`` with at least one classified example, with a ``metrics`` map of name to value.

    A model is binary if all its class labels are 0 or 1. Binary models report precision, recall and F1 for class 1,
    plus the ``score``-based metrics, which are null when there are no scores. All other models report
    support-weighted averages of per-class precision, recall and F1.
    """
    support = F.col("tp") + F.col("fn")
    is_binary = F.bool_and(F.col("class_label").isin(0, 1))

    def aggregate_metric(name: str) -> Column:
        positive_class_value = F.max(
            F.when(F.col("class_label") == 1, F.col(name)).otherwise(0.0)
        )
        return F.when(is_binary, positive_class_value).otherwise(
            F.sum(F.col(name) * support) / F.sum(support)
        )

    def to_map(exprs: Mapping[str, Column]) -> Column:
        return F.map_from_arrays(F.lit(list(exprs)), F.array(*exprs.values()))

    metric_exprs = {
        "example_count": F.sum(support).cast("double"),
        "accuracy": F.max("accuracy"),
    }
    metric_exprs |= {
        name: aggregate_metric(name)
        for name in ("precision_score", "recall_score", "f1_score")
    }
    report_by_model = classification_report(df, [model], prediction, target).groupBy(
        model
    )
    summary_df = report_by_model.agg(
        is_binary.alias("is_binary"), to_map(metric_exprs).alias("metrics")
    )
    scores_df = df.select(
        model,
        target,
        (F.col(score) if score else F.lit(None)).cast("double").alias("_score"),
    )
    joined_df = summary_df.join(
        score_report(scores_df, [model], "_score", target), model, "left"
    )
    all_metrics = F.map_concat(
        "metrics", to_map({name: F.col(name) for name in SCORE_METRICS})
    )
    return joined_df.select(
        model,
        F.when(F.col("is_binary"), all_metrics)
        .otherwise(F.col("metrics"))
        .alias("metrics"),
    )
