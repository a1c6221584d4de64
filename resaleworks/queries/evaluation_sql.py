"""DuckDB SQL reference implementations of the `evaluation` queries."""

from resaleworks.queries.parsing_sql import SPACE

_VALID_PREDICTIONS = (
    "SELECT DISTINCT * FROM {} WHERE isfinite(actual) AND isfinite(predicted)"
)
_TEST = _VALID_PREDICTIONS.format("tuned_predictions") + " AND split = 'test'"
_OUT_OF_FOLD = (
    _VALID_PREDICTIONS.format("tuned_predictions")
    + " AND split = 'oof' AND actual >= 0"
)

CANDIDATE_ERRORS = f"""
SELECT run_id, target, learner, sampling, min(fit_no) AS fit_no, count(*) AS n,
    sqrt(avg((predicted - actual) ** 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    CASE WHEN count(DISTINCT actual) > 1
        THEN 1 - sum((predicted - actual) ** 2) / sum((actual - mean) ** 2) END AS r2
FROM (SELECT *, avg(actual) OVER (PARTITION BY run_id, target, learner, sampling) AS mean
      FROM ({_VALID_PREDICTIONS.format("sweep_predictions")}))
GROUP BY run_id, target, learner, sampling
"""

RMSE_BY_SAMPLING = f"""
SELECT run_id, target, learner,
    min(rmse) FILTER (sampling = 'none') AS rmse_none,
    min(rmse) FILTER (sampling = 'random_over') AS rmse_random_over,
    min(rmse) FILTER (sampling = 'smotenc') AS rmse_smotenc,
    min(rmse) FILTER (sampling = 'gaussian_jitter') AS rmse_gaussian_jitter,
    min(rmse) AS best_rmse,
    (row_number() OVER (PARTITION BY run_id, target ORDER BY round(min(rmse), 6), learner))::INT
        AS place
FROM ({CANDIDATE_ERRORS})
WHERE sampling IN ('none', 'random_over', 'smotenc', 'gaussian_jitter')
GROUP BY run_id, target, learner
"""

FINAL_CHOICE = f"""
WITH winners AS (
    SELECT run_id, target, learner, sampling, rmse AS default_rmse FROM ({CANDIDATE_ERRORS})
    QUALIFY row_number() OVER (
        PARTITION BY run_id, target ORDER BY round(rmse, 6), fit_no, learner, sampling) = 1
), tuned AS (
    SELECT run_id, target, sqrt(avg((predicted - actual) ** 2)) AS tuned_rmse
    FROM ({_TEST}) GROUP BY ALL
)
SELECT *, if(round(tuned_rmse, 6) <= round(default_rmse, 6), 'tuned', 'default') AS kept,
    if(kept = 'tuned', tuned_rmse, default_rmse) AS final_rmse
FROM winners LEFT JOIN tuned USING (run_id, target)
"""

BAND_OFFSETS = f"""
SELECT run_id, target, count(*) AS n, quantile_cont(residual, 0.1) AS p10,
    quantile_cont(residual, 0.9) AS p90
FROM (SELECT *, ln(1 + actual) - ln(1 + greatest(predicted, 0)) AS residual FROM ({_OUT_OF_FOLD}))
GROUP BY ALL
"""

BAND_COVERAGE = f"""
SELECT run_id, target, count(*) AS n, sum((actual < low)::INT)::BIGINT AS below,
    sum((actual BETWEEN low AND high)::INT)::BIGINT AS inside,
    sum((actual > high)::INT)::BIGINT AS above,
    inside / count(*) AS coverage, avg(high - low) AS mean_width
FROM (SELECT run_id, target, actual, (1 + greatest(predicted, 0)) * exp(p10) - 1 AS low,
          (1 + greatest(predicted, 0)) * exp(p90) - 1 AS high
      FROM ({_TEST}) LEFT JOIN ({BAND_OFFSETS}) USING (run_id, target))
GROUP BY run_id, target
"""

FAMILY_ERRORS = f"""
SELECT run_id, target, family, family_ord, count(*) AS n,
    round(avg(abs(predicted - actual)), 2) AS mae, median(actual) AS median_actual
FROM (SELECT *, [w FOR w IN regexp_split_to_array(model, '{SPACE}') IF w <> ''][1] AS family
      FROM ({_TEST}))
JOIN (SELECT split_part(term, ' ', 1) AS family, min(term_ord) AS family_ord
      FROM vocab_terms WHERE field_name = 'model' GROUP BY ALL) USING (family)
GROUP BY ALL
"""

CHART_POINTS = f"""
SELECT run_id, target, sale_id, actual, greatest(predicted, 0) AS predicted, low > 0 AS log_axes,
    if(low > 0, 0.9 * low, 0) AS axis_low, if(low > 0, 1.1 * high, 1.05 * high) AS axis_high
FROM (SELECT *, min(least(actual, predicted)) OVER chart AS low,
          max(greatest(actual, predicted, 0)) OVER chart AS high
      FROM ({_TEST}) WINDOW chart AS (PARTITION BY run_id, target))
"""
