"""DuckDB SQL reference implementations of the `cleaning` queries."""

from resaleworks.operators.cleaning import STEP_LABELS
from resaleworks.queries.parsing_sql import parse_listings_sql
from resaleworks.schemas import CATEGORICALS, MODELING_COLUMNS, NUMERICS

_MODELING_COLUMNS_SQL = ", ".join(MODELING_COLUMNS)
_STEPS = f"(VALUES {', '.join(map(str, enumerate(STEP_LABELS)))}) AS steps(step, label)"


def assessed_rows_sql(predicate: str = "crawl_mode = 'sold'") -> str:
    """Build SQL that parses the raw rows matching `predicate` and lists each row's failed steps."""
    return f"""
    SELECT *, list_filter([
        if(row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date, raw_id) = 1, 0, 1),
        if(mentions_brand, 0, 2),
        if(is_accessory, 3, 0),
        if(is_damaged, 4, 0),
        if(is_lot, 5, 0),
        if(model IN (SELECT term FROM vocab_terms WHERE field_name = 'model'), 0, 6),
        if(condition IN (SELECT term FROM vocab_terms WHERE field_name = 'condition'), 0, 7),
        if(is_recent, 0, 8),
        if(storage_gb IS NULL, 9, 0),
        if(price_cad IS NULL, 10, 0),
        if(price_cad < 20 OR price_cad > 4000, 11, 0),
        if(seller_feedback_pct IS NULL, 12, 0)
    ], lambda step: step > 0) AS failed_steps
    FROM ({parse_listings_sql(f"(SELECT * FROM raw_listings WHERE {predicate})")})
    """


def clean_rows_sql(predicate: str = "crawl_mode = 'sold'") -> str:
    """Build SQL that selects the rows of `assessed_rows_sql` that pass every cleaning step."""
    return f"SELECT * FROM ({assessed_rows_sql(predicate)}) WHERE len(failed_steps) = 0"


CLEAN_LISTINGS = f"SELECT listing_id, {_MODELING_COLUMNS_SQL} FROM ({clean_rows_sql()})"

FIRST_OCCURRENCES = """
SELECT listing_id, raw_id, snapshot_date AS first_date, title, price,
    count(*) OVER listing AS copies, max(snapshot_date) OVER listing AS last_date
FROM raw_listings
WHERE crawl_mode = 'sold'
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date, raw_id) = 1
"""

FUNNEL_BY_DATE = f"""
SELECT snapshot_date, step::INT AS step, label,
    count(*) FILTER (coalesce(first_failed, 13) > step) AS rows_left,
    count(*) FILTER (first_failed = step) AS rows_dropped
FROM (SELECT snapshot_date, failed_steps[1] AS first_failed, unnest(range(13)) AS step
      FROM ({assessed_rows_sql()}))
JOIN {_STEPS} USING (step)
GROUP BY ALL
"""

FUNNEL = f"""
SELECT step, label, coalesce(sum(rows_left), 0)::BIGINT AS rows_left,
    coalesce(sum(rows_dropped), 0)::BIGINT AS rows_dropped
FROM {_STEPS} LEFT JOIN ({FUNNEL_BY_DATE}) USING (step, label)
GROUP BY ALL
"""

REJECTED_LISTINGS = f"""
SELECT raw_id, listing_id, title, step, label, failed_steps
FROM ({assessed_rows_sql()}) JOIN {_STEPS} ON step = failed_steps[1]
"""

UNKNOWN_TERMS = f"""
SELECT field_name, value, count(*) AS listings, count(DISTINCT nullif(seller_name, '')) AS sellers,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (SELECT seller_name, snapshot_date, unnest(['model', 'condition']) AS field_name,
          unnest([model, condition]) AS value
      FROM ({assessed_rows_sql()}) WHERE coalesce(failed_steps[1], 13) > 5)
ANTI JOIN (SELECT field_name, term AS value FROM vocab_terms) USING (field_name, value)
WHERE value <> ''
GROUP BY ALL
"""

_EXISTING_LISTINGS = clean_rows_sql(
    "crawl_mode = 'sold' AND loaded_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'"
)
MERGE_CHANGES = f"""
WITH standing AS ({_EXISTING_LISTINGS}), final AS ({clean_rows_sql()})
SELECT listing_id,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN old_id = raw_id THEN 'unchanged'
         ELSE 'updated' END AS action,
    raw_id, {_MODELING_COLUMNS_SQL}
FROM final LEFT JOIN (SELECT listing_id, raw_id AS old_id FROM standing) USING (listing_id)
UNION ALL
SELECT listing_id, 'deleted', raw_id, {_MODELING_COLUMNS_SQL} FROM standing ANTI JOIN final USING (listing_id)
"""

MODELING_PROFILE = """
SELECT column_name, filled, distinct_values, top_value, mean_value, min_value, max_value,
    mean_date, min_date, max_date
FROM ({})
""".format(
    " UNION ALL BY NAME ".join(
        [f"""SELECT '{name}' AS column_name, count({name}) AS filled,
                nullif(count(DISTINCT {name}), 0) AS distinct_values,
                (SELECT {name} FROM modeling_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
                    AS top_value
            FROM modeling_rows""" for name in CATEGORICALS]
        + [
            f"""SELECT '{name}' AS column_name, count(*) AS filled, avg({name}) AS mean_value,
                min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
            FROM modeling_rows WHERE isfinite({name}::DOUBLE)"""
            for name in (*NUMERICS, "price_cad", "shipping_cad")
        ]
        + ["""SELECT 'sold_date' AS column_name, count(sold_date) AS filled,
                DATE '1970-01-01' + floor(avg(sold_date - DATE '1970-01-01'))::INT AS mean_date,
                min(sold_date) AS min_date, max(sold_date) AS max_date
            FROM modeling_rows"""]
    )
)
