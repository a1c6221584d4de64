"""DuckDB SQL equivalents of the `sampling` queries that do not use randomness."""

from resaleworks.schemas import CATEGORICALS, NUMERICS

EXAMPLES = """
SELECT * FROM (
    SELECT *, unnest(['price', 'shipping']) AS target, unnest([price_cad, shipping_cad]) AS label
    FROM modeling_rows
) WHERE isfinite(label) AND label >= 0
"""

_NUMERIC_VALUES = f"""
SELECT target, row_id, label, feature, CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT *, unnest({list(NUMERICS)}) AS feature, unnest([{", ".join(NUMERICS)}]) AS value
      FROM ({EXAMPLES}))
"""

CV_FOLDS = f"""
SELECT target, row_id, (ntile(3) OVER (PARTITION BY target ORDER BY row_id) - 1)::INT AS fold
FROM ({EXAMPLES})
"""

TARGET_BINS = f"""
WITH examples AS ({EXAMPLES}), bins AS (
    SELECT target, bin::INT AS bin, low + bin * ((high - low) / 5) AS lower_edge,
        if(bin = 4, high, low + (bin + 1) * ((high - low) / 5)) AS upper_edge
    FROM (SELECT target, min(label) AS low, max(label) AS high, unnest(range(5)) AS bin
          FROM examples GROUP BY target)
)
SELECT target, bin, lower_edge, upper_edge,
    count(*) FILTER ((bin = 0 OR label > lower_edge) AND label <= upper_edge) AS n
FROM bins JOIN examples USING (target)
GROUP BY ALL
"""

NUMERIC_CONSTANTS = f"""
SELECT target, feature, count(*) - count(value) AS missing, impute_median,
    avg(coalesce(value, impute_median)) AS scale_mean,
    if(count(DISTINCT value) > 1, stddev_pop(coalesce(value, impute_median)), 1) AS scale_std,
    0.05 * stddev_samp(value) AS noise_scale
FROM (SELECT *, coalesce(median(value) OVER (PARTITION BY target, feature), 0) AS impute_median
      FROM ({_NUMERIC_VALUES}))
GROUP BY target, feature, impute_median
"""

CATEGORY_INVENTORY = f"""
SELECT target, feature, category,
    (6 + row_number() OVER (
        PARTITION BY target ORDER BY list_position({list(CATEGORICALS)}, feature), category
    ))::INT AS position,
    count(*) AS n
FROM (SELECT target, unnest({list(CATEGORICALS)}) AS feature,
          unnest([{", ".join(CATEGORICALS)}]) AS category
      FROM ({EXAMPLES}))
GROUP BY target, feature, category
"""

FEATURE_VECTORS = f"""
SELECT target, row_id, list(entry ORDER BY position) AS features, ln(1 + label) AS log_label
FROM (
    SELECT target, row_id, label, list_position({list(NUMERICS)}, feature) - 1 AS position,
        (coalesce(value, impute_median) - scale_mean) / scale_std AS entry
    FROM ({_NUMERIC_VALUES}) JOIN ({NUMERIC_CONSTANTS}) USING (target, feature)
    UNION ALL
    SELECT target, row_id, label, position,
        (category = [{", ".join(CATEGORICALS)}][list_position({list(CATEGORICALS)}, feature)])::INT
    FROM ({EXAMPLES}) JOIN ({CATEGORY_INVENTORY}) USING (target)
)
GROUP BY target, row_id, label
"""
