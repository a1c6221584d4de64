"""DuckDB SQL equivalents of the `parsing` queries. DuckDB regexes do not support lookarounds."""

import string

from resaleworks.functions.titles import ACCESSORY_WORDS

SPACE = r"[\t-\r\x{85}\p{Z}]"
_NOT_WORD = r"[^\pL\pN_]"
_ACCESSORIES = "|".join(ACCESSORY_WORDS)


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `expr`."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def _parse_amount_sql(expr: str) -> str:
    return rf"try_cast(replace(regexp_extract({expr}, '[0-9,]+(\.[0-9]+)?'), ',', '') AS DOUBLE)"


def _has_word_sql(pattern: str) -> str:
    return f"regexp_matches(lower_title, '(^|{_NOT_WORD})({pattern})($|{_NOT_WORD})')"


def _parse_number_sql(column: str) -> str:
    trimmed = _trim_sql(column)
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trimmed} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_listings_sql(source: str) -> str:
    """Return SQL that selects every listing in `source`, replacing raw fields with parsed ones."""
    return rf"""
    WITH lowered AS (
        SELECT *, {ascii_lower_sql("coalesce(title, '')")} AS lower_title,
            {ascii_lower_sql("shipping")} AS lower_shipping,
            regexp_replace({_trim_sql("sold_date")}, '{SPACE}+', ' ', 'g') AS date_text
        FROM {source}
    ), found AS (
        SELECT *,
            list_distinct([
                CASE WHEN mention[1] = 'air' THEN 'Air' WHEN mention[1] LIKE 'x%'
                    THEN upper(mention[1]) ELSE mention[1] END
                || CASE mention[2] WHEN '' THEN '' WHEN 'pro' THEN ' Pro' WHEN 'plus' THEN ' Plus'
                    WHEN 'max' THEN ' Max' WHEN 'mini' THEN ' Mini' ELSE ' Pro Max' END
                FOR mention IN [
                    [regexp_extract(rest, '^[a-z0-9]+'), regexp_extract(rest,
                        '^[a-z0-9]+(?:{SPACE}|-)+(pro{SPACE}*max|pro|plus|max|mini)', 1)]
                    FOR rest IN regexp_split_to_array(
                        replace(lower_title, 'iphone', 'iphone/'), '/{SPACE}*')[2:]
                ] IF regexp_full_match(mention[1], 'air|xs|xr|x|8|1[1-7]e?')
            ]) AS models,
            [
                try_cast(regexp_extract(size, '[0-9]+') AS DOUBLE) * if(size LIKE '%tb', 1024, 1)
                FOR size IN regexp_extract_all(lower_title, '[0-9]+{SPACE}*[gt]b')
            ] AS sizes,
            try_cast(regexp_extract(regexp_extract(lower_title,
                '[0-9]{{2,3}}{SPACE}*%{SPACE}*(battery|(batt|bh)($|{_NOT_WORD}))'
                || '|batt(ery)?{SPACE}*(health)?{SPACE}*[:-]?{SPACE}*[0-9]{{2,3}}{SPACE}*%'
            ), '[0-9]+') AS DOUBLE) AS battery,
            CASE WHEN lower_shipping LIKE '%shipping%' THEN
                if(lower_shipping LIKE '%free%', 0, {_parse_amount_sql("shipping")})
            END AS shipping_quote,
            CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}')
                THEN try_strptime(date_text, '%d %b %Y')::DATE END AS sale_day
        FROM lowered
    )
    SELECT * REPLACE (
            if(condition = 'For parts or not working', 'Parts Only', condition) AS condition,
            coalesce(nullif({_trim_sql("location")}, ''), 'Canada') AS location,
            {_parse_number_sql("seller_feedback_pct")} AS seller_feedback_pct,
            {_parse_number_sql("product_stars")} AS product_stars,
            coalesce(try_cast(trunc({_parse_number_sql("seller_feedback_count")}) AS BIGINT), 0)
                AS seller_feedback_count,
            coalesce(try_cast(trunc({_parse_number_sql("product_ratings_count")}) AS BIGINT), 0)
                AS product_ratings_count,
            sale_day AS sold_date
        ),
        len(models)::INT AS names_found,
        CASE WHEN len(models) = 1 THEN models[1] END AS model,
        list_min([size FOR size IN sizes IF size IN (64, 128, 256, 512, 1024, 2048)]) AS storage_gb,
        if({_has_word_sql("unlocked")}, 'Unlocked', 'Locked') AS carrier_status,
        {_has_word_sql("sealed")}::INT AS sealed,
        CASE WHEN battery BETWEEN 50 AND 100 THEN battery END AS battery_health_pct,
        CASE WHEN {ascii_lower_sql("price")} NOT LIKE '% to %' THEN {_parse_amount_sql("price")} END
            AS price_cad,
        CASE WHEN shipping_quote <= 500 THEN shipping_quote END AS shipping_cad,
        coalesce(sale_day >= TIMESTAMP '2026-10-01 12:00:00' - INTERVAL 365 DAY, true) AS is_recent,
        lower_title LIKE '%iphone%' AS mentions_brand,
        {_has_word_sql(_ACCESSORIES)} AS is_accessory,
        regexp_matches(lower_title, 'crack|broken|no face id|no faceid') AS is_damaged,
        {_has_word_sql(f"lot|bulk|wholesale|[0-9]+{SPACE}*(pcs|units|pieces)")} AS is_lot
    FROM found
    """


def _select_parsed_sql(columns: str) -> str:
    return f"SELECT raw_id, {columns} FROM ({parse_listings_sql('raw_listings')})"


TITLE_MODELS = _select_parsed_sql(
    "names_found, model, string_split(model, ' ')[1] AS family"
)
TITLE_SPECS = _select_parsed_sql("storage_gb, carrier_status, sealed")
TITLE_BATTERIES = _select_parsed_sql("battery_health_pct")
JUNK_FLAGS = _select_parsed_sql("mentions_brand, is_accessory, is_damaged, is_lot")
AMOUNTS = _select_parsed_sql("price_cad, shipping_quote, shipping_cad")
SOLD_DATES = _select_parsed_sql("sold_date, is_recent")
NORMALIZED_FIELDS = _select_parsed_sql(
    "condition, location, seller_feedback_pct, seller_feedback_count, product_stars, "
    "product_ratings_count"
)
