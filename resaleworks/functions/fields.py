"""Parse listing text into typed values. Malformed input yields null instead of failing the job."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleworks.functions.numbers import finite_or_null
from resaleworks.functions.text import (
    SPACE,
    ascii_lower,
    extract_group,
    contains_pattern,
    null_if_empty,
    trim_whitespace,
    remove_commas,
)
from resaleworks.runtime import nested_literal
from resaleworks.vocabulary import PARTS_ONLY, PARTS_ONLY_ALIAS

HOME_COUNTRY = "Canada"
# Shipping quotes above this dollar amount are freight rates, not postage for a phone.
SHIPPING_CAP = 500.0
# Older sales no longer reflect a phone's market value.
MAX_SALE_AGE = timedelta(days=365)

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DAY_MONTH_YEAR_PATTERN = rf"\A{SPACE}*([0-9]{{1,2}}){SPACE}+([A-Za-z]{{3}}){SPACE}+((?!0000)[0-9]{{4}}){SPACE}*\z"
_SIGNIFICAND_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = (
    rf"\A{SPACE}*+({_SIGNIFICAND_PATTERN}(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
)
# Limit exponents to three digits: longer ones yield 0 anyway and make the decimal cast very slow.
_COUNT_PATTERN = (
    rf"\A{SPACE}*+({_SIGNIFICAND_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})?){SPACE}*+\z"
)


def _parse_amount(text: Column) -> Column:
    digits = remove_commas(F.regexp_extract(text, r"[0-9,]+(?:\.[0-9]+)?", 0))
    return null_if_empty(digits).cast("double")


def price_cad(price: Column) -> Column:
    """Parse a price like 'C $1,082.36'; return null for a range like 'C $90 to C $150'."""
    return F.when(~contains_pattern(price, " to "), _parse_amount(price))


def parse_shipping_quote(shipping: Column) -> Column:
    """Parse a quote like '+C $39.07 shipping'; return 0 for free shipping, null for other text."""
    quote = F.when(contains_pattern(shipping, "free"), 0.0).otherwise(
        _parse_amount(shipping)
    )
    return F.when(contains_pattern(shipping, "shipping"), quote)


def null_above_shipping_cap(quote: Column) -> Column:
    """Return the shipping quote, or null if it exceeds `SHIPPING_CAP`."""
    return F.when(quote <= SHIPPING_CAP, quote)


def sale_date(text: Column) -> Column:
    """Parse a date like '3 Nov 2025'; return null for other formats and invalid dates."""
    day, month_name, year = (
        F.regexp_extract(text, _DAY_MONTH_YEAR_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(
        nested_literal(_MONTHS, "array<string>"), ascii_lower(month_name)
    )
    return F.when(
        month > 0, F.concat_ws("-", year, month.cast("string"), day)
    ).try_cast("date")


def is_recent(sold_date: Column, as_of: datetime) -> Column:
    """Check that the sale date (at midnight) is at most a year before `as_of`. Null dates pass."""
    cutoff = as_of - MAX_SALE_AGE
    min_date = cutoff.date() + timedelta(days=0 if cutoff.time() == time.min else 1)
    return sold_date.isNull() | (sold_date >= F.lit(min_date.isoformat()).cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def condition(text: Column) -> Column:
    """Normalize the condition to its canonical vocabulary name."""
    return F.when(text == PARTS_ONLY_ALIAS, PARTS_ONLY).otherwise(text)


def location(text: Column) -> Column:
    """Return the seller's country, defaulting to `HOME_COUNTRY`, which result pages omit."""
    return F.coalesce(null_if_empty(trim_whitespace(text)), F.lit(HOME_COUNTRY))


def number(text: Column) -> Column:
    """Parse a plain finite decimal number; return null for input like '1,584', '99%' or 'NaN'."""
    return finite_or_null(extract_group(text, _NUMBER_PATTERN).cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero; return null on 64-bit overflow."""
    return F.when(F.abs(value) < float(2**63), value.cast("bigint"))


def count(text: Column) -> Column:
    """Parse a `number` exactly and truncate toward zero; return 0 if invalid or beyond 64 bits."""
    decimal_value = extract_group(text, _COUNT_PATTERN).try_cast("decimal(38, 19)")
    return F.coalesce(decimal_value.try_cast("bigint"), F.lit(0))
