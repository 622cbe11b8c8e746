"""DuckDB reference SQL for the evaluation queries."""

_VALID_EVALS = "FROM regression_evals WHERE isfinite(target) AND isfinite(prediction)"
_VALID_EVALS_WITH_BASELINE = f"{_VALID_EVALS} AND isfinite(baseline_prediction)"


def _metrics(from_clause: str, prediction_col: str) -> str:
    """Build SQL that returns ``(metric_name, metric_value)`` rows for one prediction column."""
    return f"""
    FROM (SELECT count(*)::DOUBLE AS example_count, avg(abs(e)) AS mean_absolute_error,
                 avg(e * e) AS mean_squared_error, sqrt(avg(e * e)) AS root_mean_squared_error,
                 max(abs(e)) AS max_error,
                 if(min(target) < max(target), 1 - sum(e * e) / sum((target - centre) ** 2), NULL) AS r2_score,
                 avg(abs(e / nullif(target, 0))) AS mean_absolute_percentage_error,
                 sum(w * e * e) / nullif(sum(w), 0) AS weighted_mean_squared_error
          FROM (SELECT target, avg(target) OVER () AS centre, {prediction_col} - target AS e,
                       1 / nullif({prediction_col}, 0) AS w {from_clause}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))"""


WEIGHTED_SQUARED_ERROR = f"""
    SELECT count(w) AS used_rows, count(*) - count(w) AS zero_predictions,
           sum(w * (prediction - target) ** 2) / nullif(sum(w), 0) AS weighted_mse
    FROM (SELECT *, 1 / nullif(prediction, 0) AS w {_VALID_EVALS})"""

REGRESSION_METRICS = f"""
    SELECT * FROM ({_metrics(_VALID_EVALS, "prediction")}) WHERE metric_name <> 'weighted_mean_squared_error'"""

COMPARE_MODELS = f"""
    SELECT metric_name, a.metric_value AS candidate, b.metric_value AS baseline
    FROM ({_metrics(_VALID_EVALS_WITH_BASELINE, "prediction")}) a
    JOIN ({_metrics(_VALID_EVALS_WITH_BASELINE, "baseline_prediction")}) b USING (metric_name)"""

VALIDATE_MODEL = f"""
    WITH compared AS ({COMPARE_MODELS}),
    rules(rule_name, observed, bound, at_most) AS (
        SELECT 'mae_limit', candidate, 2, true FROM compared WHERE metric_name = 'mean_absolute_error'
        UNION ALL SELECT 'max_error_limit', candidate, 5, true FROM compared WHERE metric_name = 'max_error'
        UNION ALL SELECT 'r2_limit', candidate, 0.9, false FROM compared WHERE metric_name = 'r2_score'
        UNION ALL SELECT 'rmse_gain', baseline - candidate, 0.05, false
                  FROM compared WHERE metric_name = 'root_mean_squared_error'
        UNION ALL SELECT 'mae_relative_gain', (baseline - candidate) / nullif(baseline, 0), 0.3, false
                  FROM compared WHERE metric_name = 'mean_absolute_error')
    SELECT *, if(bool_and(passed) OVER (), 'SUCCESS', 'FAILURE') AS status, true AS deployed
    FROM (SELECT rule_name, observed, bound::DOUBLE AS bound,
                 coalesce(if(at_most, observed <= bound, observed >= bound), false) AS passed FROM rules)"""

CLASSIFICATION_METRICS = """
    WITH judged AS (FROM classifier_evals WHERE target NOTNULL AND prediction NOTNULL)
    SELECT model_name, class_label,
           count(*) FILTER (target = class_label AND prediction = class_label) AS tp,
           count(*) FILTER (target <> class_label AND prediction = class_label) AS fp,
           count(*) FILTER (target = class_label AND prediction <> class_label) AS fn,
           count(*) FILTER (target <> class_label AND prediction <> class_label) AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           2 * tp / (2 * tp + fp + fn) AS f1_score, avg((target = prediction)::INT) AS accuracy
    FROM judged JOIN (SELECT DISTINCT model_name, unnest([target, prediction]) AS class_label FROM judged)
    USING (model_name) GROUP BY model_name, class_label"""

CLASSIFIER_SCORE_METRICS = """
    SELECT model_name, count(*) AS examples, sum(target)::BIGINT AS positives,
           avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS log_loss,
           sum(target * (negatives_up_to - negatives_tied / 2))
               / nullif(positives * (examples - positives), 0) AS roc_auc,
           avg(precision_from) FILTER (target = 1) AS average_precision
    FROM (SELECT *, sum(1 - target) OVER (PARTITION BY model_name ORDER BY score) AS negatives_up_to,
                 sum(1 - target) OVER (PARTITION BY model_name, score) AS negatives_tied,
                 avg(target) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_from
          FROM classifier_evals WHERE target IN (0, 1) AND score BETWEEN 0 AND 1)
    GROUP BY model_name"""

_OVERALL_METRICS = ", ".join(
    f"if(is_binary, max(if(class_label = 1, {metric}, 0)), sum({metric} * (tp + fn)) / sum(tp + fn)) AS {metric}"
    for metric in ("precision_score", "recall_score", "f1_score")
)

VALIDATE_CLASSIFIER = f"""
    WITH models AS (
        SELECT model_name, bool_and(class_label IN (0, 1)) AS is_binary, max(accuracy) AS accuracy, {_OVERALL_METRICS}
        FROM ({CLASSIFICATION_METRICS}) GROUP BY model_name),
    observations AS (
        SELECT model_name, is_binary,
               unnest(['accuracy', 'precision_score', 'recall_score', 'f1_score', 'log_loss', 'roc_auc']) AS rule_name,
               unnest([accuracy, precision_score, recall_score, f1_score, log_loss, roc_auc]) AS observed,
               unnest([0.7, 0.7, 0.7, 0.7, 0.5, 0.8])::DOUBLE AS bound
        FROM models LEFT JOIN ({CLASSIFIER_SCORE_METRICS}) USING (model_name)),
    checked AS (
        SELECT * EXCLUDE is_binary,
               coalesce(if(rule_name = 'log_loss', -1, 1) * (round(observed, 6) - bound) >= 0, false) AS passed
        FROM observations WHERE is_binary OR rule_name NOT IN ('log_loss', 'roc_auc'))
    SELECT *, if(bool_and(passed) OVER (PARTITION BY model_name), 'SUCCESS', 'FAILURE') AS status FROM checked"""
