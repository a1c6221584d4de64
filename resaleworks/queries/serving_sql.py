"""DuckDB SQL equivalents of the `serving` queries that do not train models."""

from resaleworks.queries.market_sql import ACTIVE_LISTINGS
from resaleworks.queries.sampling_sql import EXAMPLES
from resaleworks.schemas import CATEGORICALS, NUMERICS


def _json_number_sql(field: str) -> str:
    is_number = f"json_type(sent, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN try_cast(sent ->> '$.{field}' AS DOUBLE) END)"


def _in_vocabulary_sql(field: str) -> str:
    terms_query = f"SELECT term FROM vocab_terms WHERE field_name = '{field}'"
    return f"json_type(sent, '$.{field}') = 'VARCHAR' AND (sent ->> '$.{field}') IN ({terms_query})"


def _optional_field_sql(field: str, predicate: str) -> str:
    predicate = predicate.format(
        number=_json_number_sql(field), type=f"json_type(sent, '$.{field}')"
    )
    return f"coalesce(json_type(sent, '$.{field}'), 'NULL') = 'NULL' OR ({predicate})"


_IS_COUNT = "{number} >= 0 AND {number} < 2 ** 63 AND {number} = floor({number})"
_FIELD_CHECKS = {
    "condition": _in_vocabulary_sql("condition"),
    "model": _in_vocabulary_sql("model"),
    "carrier_status": _in_vocabulary_sql("carrier_status"),
    "storage_gb": f"""{_json_number_sql("storage_gb")} IN (
        SELECT try_cast(term AS DOUBLE) FROM vocab_terms WHERE field_name = 'storage_gb')""",
    "location": _optional_field_sql("location", "{type} = 'VARCHAR'"),
    "sealed": _optional_field_sql("sealed", "{type} = 'BOOLEAN'"),
    "seller_feedback_pct": _optional_field_sql(
        "seller_feedback_pct", "{number} BETWEEN 0 AND 100"
    ),
    "product_stars": _optional_field_sql("product_stars", "{number} BETWEEN 0 AND 5"),
    "battery_health_pct": _optional_field_sql(
        "battery_health_pct", "{number} BETWEEN 50 AND 100"
    ),
    "seller_feedback_count": _optional_field_sql("seller_feedback_count", _IS_COUNT),
    "product_ratings_count": _optional_field_sql("product_ratings_count", _IS_COUNT),
}
_INVALID_FIELDS = ", ".join(
    f"if({predicate}, NULL, '{field}')" for field, predicate in _FIELD_CHECKS.items()
)

_VALIDATED_REQUESTS = f"""
SELECT *, if(json_type(sent) = 'OBJECT', list_sort(list_distinct([{_INVALID_FIELDS}])), ['body'])
    AS errors
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS sent FROM price_requests)
"""

_ACCEPTED_REQUESTS = f"""
SELECT request_id, received_at, release_id, sent ->> '$.condition' AS condition,
    coalesce(sent ->> '$.location', 'Canada') AS location, sent ->> '$.model' AS model,
    sent ->> '$.carrier_status' AS carrier_status, {_json_number_sql("storage_gb")} AS storage_gb,
    {_json_number_sql("seller_feedback_pct")} AS seller_feedback_pct,
    try_cast({_json_number_sql("seller_feedback_count")} AS BIGINT) AS seller_feedback_count,
    {_json_number_sql("product_stars")} AS product_stars,
    coalesce(try_cast({_json_number_sql("product_ratings_count")} AS BIGINT), 0) AS product_ratings_count,
    if((sent ->> '$.sealed') = 'true', 1, 0) AS sealed,
    {_json_number_sql("battery_health_pct")} AS battery_health_pct
FROM ({_VALIDATED_REQUESTS}) WHERE len(errors) = 0
"""


def _release_targets_sql(json_column: str) -> str:
    return f"""
    SELECT *, json_extract({json_column}, '$.targets.' || target) AS entry
    FROM (SELECT *, unnest(json_keys({json_column}, '$.targets')) AS target FROM model_releases)
    """


_SERVED_TARGETS = _release_targets_sql("serving_json")
_UTC_DAY = "DATE '1970-01-01' + floor(epoch({}) / 86400)::INT"

REQUEST_ERRORS = f"SELECT request_id, len(errors) = 0 AS accepted, errors FROM ({_VALIDATED_REQUESTS})"

REQUEST_FEATURES = (
    f"SELECT * EXCLUDE (received_at, release_id) FROM ({_ACCEPTED_REQUESTS})"
)

REQUEST_OUTCOMES = f"""
SELECT day, outcome, count(*) AS requests
FROM (SELECT {_UTC_DAY.format("received_at")} AS day,
          unnest(errors || [if(len(errors) = 0, 'accepted', 'rejected')]) AS outcome
      FROM ({_VALIDATED_REQUESTS}))
GROUP BY ALL
"""

RELEASE_CONSTANTS = f"""
WITH slots AS (
    SELECT release_id, target, entry,
        [[name, NULL] FOR name IN entry ->> '$.prep.numeric[*]'] || flatten([
            [[name, term] FOR term IN json_extract(entry, '$.prep.categories.' || name) ->> '$[*]']
            FOR name IN entry ->> '$.prep.categorical[*]'
        ]) AS slots
    FROM ({_SERVED_TARGETS})
)
SELECT release_id, target, (place - 1)::INT AS position, slots[place][1] AS feature,
    slots[place][2] AS category,
    (entry ->> '$.prep.impute_median[*]')[place]::DOUBLE AS impute_median,
    (entry ->> '$.prep.scale_mean[*]')[place]::DOUBLE AS scale_mean,
    (entry ->> '$.prep.scale_std[*]')[place]::DOUBLE AS scale_std,
    (entry ->> '$.regressor.weights[*]')[place]::DOUBLE AS weight,
    (entry ->> '$.regressor.intercept')::DOUBLE AS intercept
FROM (SELECT *, generate_subscripts(slots, 1) AS place FROM slots)
"""

RELEASE_SUMMARY = f"""
SELECT release_id, target, trained_on, (metadata_json ->> '$.n_rows')::BIGINT AS n_rows,
    entry ->> '$.model' AS learner, entry ->> '$.sampling' AS sampling,
    list_sort([name || '=' || json_extract_string(entry, '$.best_params."' || name || '"')
               FOR name IN json_keys(entry, '$.best_params')]) AS params,
    (entry ->> '$.metrics.rmse')::DOUBLE AS rmse, (entry ->> '$.metrics.mae')::DOUBLE AS mae,
    (entry ->> '$.metrics.r2')::DOUBLE AS r2, (entry ->> '$.band_log_offsets.p10')::DOUBLE AS p10,
    (entry ->> '$.band_log_offsets.p90')::DOUBLE AS p90,
    (entry ->> '$.band_test_coverage')::DOUBLE AS coverage,
    (entry ->> '$.n_train')::BIGINT AS n_train, (entry ->> '$.n_test')::BIGINT AS n_test,
    json_extract(serving_json, '$.targets.' || target) IS NOT NULL AS exported
FROM ({_release_targets_sql("metadata_json")})
"""


def _feature_vectors_sql(source_query: str, key_columns: str) -> str:
    """Return SQL for each row's feature vector and unrounded prediction per release target."""
    numeric_value = f"[{', '.join(NUMERICS)}][list_position({list(NUMERICS)}, feature)]"
    category_value = (
        f"[{', '.join(CATEGORICALS)}][list_position({list(CATEGORICALS)}, feature)]"
    )
    return f"""
    SELECT {key_columns}, target, release_id, list(entry ORDER BY position) AS features,
        greatest(exp(intercept + sum(weight * entry)) - 1, 0) AS dollars
    FROM (
        SELECT {key_columns}, target, release_id, position, weight, intercept,
            if(category IS NULL,
               (if(isfinite({numeric_value}), {numeric_value}, impute_median) - scale_mean) / scale_std,
               if(category = {category_value}, 1, 0)) AS entry
        FROM ({source_query}) JOIN ({RELEASE_CONSTANTS}) USING (release_id)
    )
    GROUP BY {key_columns}, target, release_id, intercept
    """


def _estimates_sql(source_query: str, key_columns: str) -> str:
    """Like `_feature_vectors_sql`, but select the prediction and its interval, rounded to cents."""
    return f"""
    SELECT {key_columns}, target, release_id, round(dollars, 2) AS point,
        CASE WHEN p10 IS NOT NULL THEN [round(greatest((1 + point) * exp(p10) - 1, 0), 2),
                                        round((1 + point) * exp(p90) - 1, 2)] END AS band
    FROM ({_feature_vectors_sql(source_query, key_columns)})
    JOIN (SELECT release_id, target, (entry ->> '$.band_log_offsets.p10')::DOUBLE AS p10,
              (entry ->> '$.band_log_offsets.p90')::DOUBLE AS p90
          FROM ({_SERVED_TARGETS})) USING (release_id, target)
    WHERE isfinite(dollars)
    """


def _answers(requests_query: str) -> str:
    return f"""
    SELECT request_id, any_value(point) FILTER (target = 'price') AS predicted_price_cad,
        any_value(band) FILTER (target = 'price') AS price_range_cad,
        any_value(point) FILTER (target = 'shipping') AS predicted_shipping_cad,
        any_value(band) FILTER (target = 'shipping') AS shipping_range_cad
    FROM ({_estimates_sql(requests_query, "request_id")}) GROUP BY request_id
    """


REQUEST_VECTORS = f"SELECT * EXCLUDE (dollars) FROM ({_feature_vectors_sql(_ACCEPTED_REQUESTS, 'request_id')})"

UNSEEN_CATEGORIES = f"""
SELECT release_id, target, feature, category AS value, count(*) AS requests,
    {_UTC_DAY.format("min(received_at)")} AS first_date
FROM (SELECT release_id, received_at, unnest({list(CATEGORICALS)}) AS feature,
          unnest([{", ".join(CATEGORICALS)}]) AS category
      FROM ({_ACCEPTED_REQUESTS}))
JOIN (SELECT release_id, target FROM ({_SERVED_TARGETS})) USING (release_id)
ANTI JOIN ({RELEASE_CONSTANTS}) USING (release_id, target, feature, category)
GROUP BY release_id, target, feature, category
"""

_PARITY_CASES = """
SELECT release_id, target AS recorded_for, case_no, (recorded ->> '$.expected')::DOUBLE AS expected,
    {}, {}
FROM (SELECT release_id, target, unnest(entry -> '$.parity[*]') AS recorded,
          (generate_subscripts(entry -> '$.parity[*]', 1) - 1)::INT AS case_no
      FROM ({}))
""".format(
    ", ".join(f"recorded ->> '$.input.{name}' AS {name}" for name in CATEGORICALS),
    ", ".join(
        f"(recorded ->> '$.input.{name}')::DOUBLE AS {name}" for name in NUMERICS
    ),
    _SERVED_TARGETS,
)

REPLAYED_CASES = f"""
SELECT release_id, target, case_no, expected, dollars AS got,
    abs(got - expected) / greatest(expected, 1) AS drift, drift > 0.005 AS drifted
FROM ({_feature_vectors_sql(_PARITY_CASES, "recorded_for, case_no, expected")})
WHERE target = recorded_for
"""

RELEASE_VERDICTS = f"""
SELECT * EXCLUDE (trained_on), verdict = 'passed' AND row_number() OVER (
    PARTITION BY verdict ORDER BY trained_on DESC, release_id DESC) = 1 AS is_current
FROM (
    SELECT release_id, trained_on, count(case_no) AS cases,
        count(*) FILTER (drifted) AS drifted_cases, max(drift) AS max_drift,
        CASE WHEN count(serving_json) = 0 THEN 'missing' WHEN bool_or(drifted) THEN 'refused'
             ELSE 'passed' END AS verdict
    FROM model_releases LEFT JOIN ({REPLAYED_CASES}) USING (release_id)
    GROUP BY release_id, trained_on
)
"""

_CURRENT_RELEASE_ID = f"(SELECT release_id FROM ({RELEASE_VERDICTS}) WHERE is_current)"

PREDICTIONS_BY_REQUESTED_RELEASE = f"""
SELECT request_id, CASE WHEN len(errors) > 0 THEN 'rejected' WHEN serving_json IS NULL
        THEN 'no_model' ELSE 'scored' END AS status,
    answers.* EXCLUDE (request_id), CASE WHEN status = 'scored' THEN trained_on END AS trained_on
FROM ({_VALIDATED_REQUESTS}) LEFT JOIN model_releases USING (release_id)
LEFT JOIN ({_answers(_ACCEPTED_REQUESTS)}) answers USING (request_id)
"""

PREDICTIONS_BY_CURRENT_RELEASE = f"""
WITH routed AS (SELECT * REPLACE ({_CURRENT_RELEASE_ID} AS release_id) FROM ({_ACCEPTED_REQUESTS}))
SELECT request_id, release_id, answers.* EXCLUDE (request_id), trained_on
FROM routed JOIN model_releases USING (release_id)
LEFT JOIN ({_answers("FROM routed")}) answers USING (request_id)
"""

APPRAISALS = f"""
WITH offers AS (SELECT *, {_CURRENT_RELEASE_ID} AS release_id FROM ({ACTIVE_LISTINGS}))
SELECT listing_id, release_id, model, price_cad AS asking_price, point AS predicted_price,
    band[1] AS range_low, band[2] AS range_high,
    CASE WHEN price_cad < band[1] THEN 'below' WHEN price_cad > band[2] THEN 'above'
         WHEN band IS NOT NULL THEN 'within' END AS verdict
FROM offers LEFT JOIN (FROM ({_estimates_sql("FROM offers", "listing_id")}) WHERE target = 'price')
    USING (listing_id, release_id)
"""

BACKTEST = f"""
WITH sales AS (
    SELECT *, (SELECT release_id FROM model_releases
               WHERE serving_json IS NOT NULL AND trained_on < sold_date
               ORDER BY trained_on DESC, release_id DESC LIMIT 1) AS release_id
    FROM modeling_rows
)
SELECT release_id, target, count(*) AS n, sqrt(avg((point - label) ** 2)) AS rmse,
    avg(abs(point - label)) AS mae, avg(point - label) AS bias,
    avg((label BETWEEN band[1] AND band[2])::INT) AS coverage
FROM ({_estimates_sql("FROM sales", "row_id")}) JOIN ({EXAMPLES}) USING (row_id, target)
GROUP BY ALL
"""
