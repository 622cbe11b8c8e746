"""Validation of model versions against metric thresholds before deployment."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.models.adapters import LoggedModel
from shelfkin.models.metrics import (
    FARE_METRICS,
    SCORE_METRICS,
    Metric,
    classifier_metrics,
    evaluate,
)
from shelfkin.models.packaging import PackagedModel
from shelfkin.models.registry import VALIDATION, ModelVersions, ValidationError
from shelfkin.sources.tables import Warehouse

log = logging.getLogger(__name__)

MODES = ("disabled", "dry_run", "enabled")
MEASURES = ("value", "gain", "relative_gain")
MODEL_TYPES = ("regressor", "classifier")
BASELINE_COL = "baseline_prediction"

MetricComparison = Sequence[tuple[str, float | None, float | None]]
"""Rows of ``(metric name, candidate value, baseline value)``."""


@dataclass(frozen=True)
class ValidationRule:
    """A threshold on a candidate's metric, or a minimum improvement over the baseline.

    ``measure`` is ``value`` for the metric itself, ``gain`` for the absolute improvement, or ``relative_gain`` for
    the improvement as a fraction of the baseline value.
    """

    name: str
    metric: str
    bound: float
    measure: str = "value"
    higher_is_better: bool = False
    decimals: int | None = None
    """Decimal places to round the observed value to before comparing it with ``bound``; no rounding by default."""

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {MEASURES}"
            )

    def check(self, candidate: float | None, baseline: float | None) -> RuleResult:
        """Evaluate the rule. It fails if the observed value is undefined."""
        observed = self._observe(candidate, baseline)
        rounded = (
            observed
            if observed is None or self.decimals is None
            else round(observed, self.decimals)
        )
        is_lower_bound = self.higher_is_better or self.measure != "value"
        passed = rounded is not None and (
            rounded >= self.bound if is_lower_bound else rounded <= self.bound
        )
        return RuleResult(self.name, observed, float(self.bound), passed)

    def _observe(self, candidate: float | None, baseline: float | None) -> float | None:
        if self.measure == "value":
            return candidate
        if candidate is None or baseline is None:
            return None
        gain = candidate - baseline if self.higher_is_better else baseline - candidate
        if self.measure == "gain":
            return gain
        return gain / abs(baseline) if baseline else None


@dataclass(frozen=True)
class RuleResult:
    rule_name: str
    observed: float | None
    bound: float
    passed: bool


@dataclass(frozen=True)
class ValidationResult:
    status: str
    """``SUCCESS``, ``FAILURE`` or ``SKIPPED``."""
    results: list[RuleResult] = field(default_factory=list)
    report: str = ""
    reason: str | None = None


def compare_regressors(
    predictions: DataFrame,
    target: str = "target",
    metrics: Mapping[str, Metric] = FARE_METRICS,
) -> DataFrame:
    """Compute ``(metric_name, candidate, baseline)`` from ``prediction`` and, if present, ``baseline_prediction``."""
    if BASELINE_COL in predictions.columns:
        return evaluate(
            predictions,
            {"candidate": "prediction", "baseline": BASELINE_COL},
            target,
            metrics,
        )
    return evaluate(
        predictions, {"candidate": "prediction"}, target, metrics
    ).selectExpr("*", "double(NULL) baseline")


def compare_classifiers(
    predictions: DataFrame, target: str = "target"
) -> MetricComparison:
    """Compute classification metrics for the candidate and, if present, the baseline.

    For a binary candidate, the optional ``score`` column is the predicted probability of class 1.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in predictions.columns else F.lit(None)

    stack_args = (
        F.lit("candidate"),
        col_or_null("prediction"),
        col_or_null("score"),
        F.lit("baseline"),
        col_or_null(BASELINE_COL),
        F.lit(None),
    )
    stacked_df = predictions.select(target, F.stack(F.lit(2), *stack_args)).toDF(
        "target", "model", "prediction", "score"
    )
    metrics = dict(classifier_metrics(stacked_df, "model").collect())
    return [
        (name, value, metrics.get("baseline", {}).get(name))
        for name, value in sorted(metrics["candidate"].items())
    ]


def format_report(comparison: MetricComparison) -> str:
    """Format a metric comparison as an aligned text table, with ``N/A`` for missing values."""
    lines = [("metric_name", "candidate", "baseline"), *comparison]
    cells = [
        ["N/A" if value is None else str(value) for value in line] for line in lines
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "".join(
        "  ".join(map(str.ljust, line, widths)).rstrip() + "\n" for line in cells
    )


def predict_with_baseline(
    warehouse: Warehouse,
    versions: ModelVersions,
    version: int,
    df: DataFrame,
    baseline_environment: str | None = None,
) -> DataFrame:
    """Score ``df`` with a model version and, optionally, with the baseline deployed in ``baseline_environment``."""
    if baseline_environment:
        baseline_df = versions.load(versions.deployed(baseline_environment)).score(
            warehouse, df
        )
        df = baseline_df.select(
            *df.columns, baseline_df["prediction"].alias(BASELINE_COL)
        )
    return versions.load(version).score(warehouse, df)


def validate_model(
    versions: ModelVersions,
    version: int,
    predictions: DataFrame | Callable[[], DataFrame] | None,
    rules: Sequence[ValidationRule],
    mode: str,
    *,
    target: str = "target",
    model_type: str = "regressor",
    metrics: Mapping[str, Metric] = FARE_METRICS,
) -> ValidationResult:
    """Validate a model version's predictions and record the rules, report and result in the registry.

    ``disabled`` mode skips evaluation, and ``dry_run`` only reports failures. In ``enabled`` mode, a failure raises
    :class:`ValidationError` and blocks deployment until the version passes in that mode. An error during evaluation
    also counts as a failure. ``metrics`` applies only to regressors.
    """
    _validate_options(mode, model_type)
    if mode == "disabled":
        return ValidationResult("SKIPPED")

    cause = None
    try:
        df = predictions if isinstance(predictions, DataFrame) else predictions()
        is_regressor = model_type == "regressor"
        comparison = (
            compare_regressors(df, target, metrics).collect()
            if is_regressor
            else compare_classifiers(df, target)
        )
        result = _evaluate_rules(comparison, rules)
    except Exception as error:
        cause, result = error, ValidationResult(
            "FAILURE", reason=f"The evaluation failed: {type(error).__name__}: {error}"
        )
    if failure := _record_validation(versions, version, rules, mode, result):
        raise ValidationError(failure) from cause
    return result


def validate_logged_models(
    warehouse: Warehouse,
    predictions: DataFrame,
    model_type: str,
    rules: Sequence[ValidationRule],
    mode: str,
    model_col: str = "model_name",
) -> dict[str, ValidationResult]:
    """Validate every model in a table of logged ``(model, target, prediction)`` rows with an optional ``score``.

    All models are evaluated in one aggregation, and only their metrics are collected to the driver. Each result is
    recorded on the model's latest version; a model with no versions is registered as an external model. Modes are
    the same as in :func:`validate_model`, but ``enabled`` raises only after all results have been recorded.
    """
    _validate_options(mode, model_type)
    if mode == "disabled":
        return {}
    if model_type == "classifier":
        metrics_df = classifier_metrics(
            predictions,
            model_col,
            score="score" if "score" in predictions.columns else None,
        )
    else:
        grouped = evaluate(
            predictions, {"value": "prediction"}, metrics=FARE_METRICS, by=[model_col]
        ).groupBy(model_col)
        metrics_df = grouped.agg(
            F.map_from_entries(F.collect_list(F.struct("metric_name", "value")))
        )

    results, failures = {}, []
    for name, metrics in metrics_df.toLocalIterator():
        versions = ModelVersions(warehouse, name or "unnamed")
        version = max(versions.numbers(), default=0) or versions.register(
            PackagedModel(LoggedModel("prediction"))
        )
        results[name] = _evaluate_rules(
            [(metric, value, None) for metric, value in sorted(metrics.items())], rules
        )
        failures.append(
            _record_validation(versions, version, rules, mode, results[name])
        )
    if any(failures):
        raise ValidationError("\n".join(filter(None, failures)))
    return results


def _validate_options(mode: str, model_type: str) -> None:
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {MODES}")
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {MODEL_TYPES}"
        )


def _record_validation(
    versions: ModelVersions,
    version: int,
    rules: Sequence[ValidationRule],
    mode: str,
    result: ValidationResult,
) -> str | None:
    """Record a validation result on the model version. Return an error message if the job must fail."""
    failed = result.status == "FAILURE"
    blocked = (
        failed
        if mode == "enabled"
        else versions.latest_note(version, VALIDATION).get("blocked", False)
    )
    note = {
        "mode": mode,
        "blocked": blocked,
        "rules": [asdict(rule) for rule in rules],
        **asdict(result),
    }
    versions.note(version, VALIDATION, note)
    if not failed:
        return None
    message = (
        f"Version {version} of model {versions.name} failed validation. {result.reason}"
    )
    log.warning(message)
    return message if mode == "enabled" else None


def _evaluate_rules(
    comparison: MetricComparison, rules: Sequence[ValidationRule]
) -> ValidationResult:
    """Evaluate the rules, skipping those whose score-based metric is unavailable (e.g. for multiclass models)."""
    values = {name: (candidate, baseline) for name, candidate, baseline in comparison}
    applicable_rules = [
        rule
        for rule in rules
        if rule.metric in values or rule.metric not in SCORE_METRICS
    ]
    results = [rule.check(*values[rule.metric]) for rule in applicable_rules]
    if failed := [result.rule_name for result in results if not result.passed]:
        return ValidationResult(
            "FAILURE",
            results,
            format_report(comparison),
            f"Rules not met: {', '.join(failed)}",
        )
    return ValidationResult("SUCCESS", results, format_report(comparison))
