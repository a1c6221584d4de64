"""Clean raw listings into typed sales records, with a rejection reason for every dropped row.

All twelve steps are evaluated in a single pass. Only deduplication requires a shuffle. It is
implemented as an aggregation, so a heavily duplicated listing is reduced map-side to one row per
task before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.functions import fields, titles
from resaleworks.functions.text import null_if_empty
from resaleworks.runtime import (
    with_columns_evaluated_once,
    nested_literal,
    unpivot_columns,
    repartition_if_small,
)
from resaleworks.schemas import LISTING_TEXT_FIELDS
from resaleworks.vocabulary import Vocabulary

# Sort order that determines a listing's earliest record in the raw history.
HISTORY_ORDER = ("snapshot_date", "raw_id")
# Prices outside these dollar bounds indicate data errors or spare parts rather than phone sales.
PRICE_BOUNDS = (20.0, 4000.0)

# Cleaning step labels, indexed by step number.
STEP_LABELS = (
    "raw",
    "unique listing_id",
    "mentions iphone",
    "not accessory",
    "not damaged",
    "not multi-device lot",
    "known single model",
    "known condition",
    "sold within 12 months",
    "has storage in title",
    "has single price",
    "price within bounds",
    "has seller feedback",
)
DEDUP_STEP = STEP_LABELS.index("unique listing_id")
MODEL_STEP = STEP_LABELS.index("known single model")

_PARSED_FIELDS = tuple(
    f for f in LISTING_TEXT_FIELDS if f not in ("listing_id", "seller_name")
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration. `as_of` is the reference time; the system clock is never read."""

    vocabulary: Vocabulary
    as_of: datetime


def filter_by_mode(raw_df: DataFrame, mode: str = "sold") -> DataFrame:
    """Filter rows by crawl mode: sold or active (asking price)."""
    return raw_df.filter(F.col("crawl_mode") == mode)


def deduplicate_listings(
    raw_df: DataFrame,
    order_by: Sequence[str] = HISTORY_ORDER,
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return each listing's first row by `order_by`, with cleaning inputs, `keep` and `copies`.

    Additional named `aggregates` are computed over all of a listing's rows in the same shuffle.
    """
    first_record = F.min_by(
        F.struct(*order_by, *_PARSED_FIELDS, *keep), F.struct(*order_by)
    )
    agg_exprs = {"first": first_record, "copies": F.count("*"), **aggregates}
    return (
        raw_df.groupBy("listing_id")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select("listing_id", "first.*", "copies", *aggregates)
    )


def aggregate_listing_history(raw_df: DataFrame) -> DataFrame:
    """Return each listing's earliest title and price, record count, and first and last seen dates.

    This is a single aggregation, so it also works on a stream, regardless of arrival order.
    """
    record = F.struct(
        "raw_id", F.col("snapshot_date").alias("first_date"), "title", "price"
    )
    return (
        raw_df.groupBy("listing_id")
        .agg(
            F.min_by(record, F.struct(*HISTORY_ORDER)).alias("first"),
            F.count("*").alias("copies"),
            F.max("snapshot_date").alias("last_date"),
        )
        .select("listing_id", "first.*", "copies", "last_date")
    )


def normalized_fields() -> dict[str, Column]:
    """Return typed columns for condition, location, and seller and product statistics."""
    return {
        "condition": fields.condition(F.col("condition")),
        "location": fields.location(F.col("location")),
        "seller_feedback_pct": fields.number(F.col("seller_feedback_pct")),
        "seller_feedback_count": fields.count(F.col("seller_feedback_count")),
        "product_stars": fields.number(F.col("product_stars")),
        "product_ratings_count": fields.count(F.col("product_ratings_count")),
    }


def extract_title_specs() -> dict[str, Column]:
    """Extract storage size, carrier lock and sealed status from the title."""
    title = F.col("title")
    return {
        "storage_gb": titles.storage_gb(title),
        "carrier_status": titles.carrier_status(title),
        "sealed": titles.sealed(title),
    }


def validate_listings(listings_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add modeling columns and `failed_step` (null for valid rows) to deduplicated listings."""
    parsed_df = _parse_listings(listings_df)
    first_failure = F.coalesce(*_build_failure_checks(rules))
    return with_columns_evaluated_once(parsed_df, {"failed_step": first_failure}).drop(
        "title", "price", "shipping"
    )


def filter_valid_listings(validated_df: DataFrame) -> DataFrame:
    """Keep the listings that passed validation and belong in the modeling table."""
    return validated_df.filter(F.col("failed_step").isNull())


def clean_listings(
    raw_df: DataFrame, rules: CleaningRules, keep: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated, valid listings. Later duplicates never replace a rejected first row."""
    return filter_valid_listings(
        validate_listings(deduplicate_listings(raw_df, keep=keep), rules)
    )


def rows_left() -> Column:
    """Aggregate validated listings into an array of row counts remaining after each step."""
    num_steps = len(STEP_LABELS)
    counts = [
        f"count_if(coalesce(failed_step, {num_steps}) > {step})"
        for step in range(1, num_steps)
    ]
    return F.expr(f"array(coalesce(sum(copies), 0), {', '.join(counts)})").alias(
        "left_by_step"
    )


def funnel(validated_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows remaining and dropped at each cleaning step, overall or per group."""
    counts_df = validated_df.groupBy(*by).agg(rows_left())
    steps_df = counts_df.select(
        "*", F.posexplode("left_by_step").alias("step", "rows_left")
    )
    rows_dropped = F.expr("left_by_step[greatest(step - 1, 0)] - rows_left")
    return steps_df.select(
        *by, "step", _step_label(), "rows_left", rows_dropped.alias("rows_dropped")
    )


def rejections(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return every rejected raw row, unchanged, along with all the steps it fails."""
    first_ids_df = raw_df.groupBy("listing_id").agg(
        F.min_by("raw_id", F.struct(*HISTORY_ORDER)).alias("raw_id")
    )
    # Join on the unique raw_id, not listing_id, to avoid skew from heavily duplicated listings.
    flagged_df = repartition_if_small(raw_df).join(
        first_ids_df.select("raw_id", F.lit(True).alias("is_first")), "raw_id", "left"
    )
    parsed_df = _parse_listings(flagged_df.withColumn("raw", F.struct(*raw_df.columns)))
    duplicate_check = F.when(F.col("is_first").isNull(), DEDUP_STEP)
    validated_df = with_columns_evaluated_once(
        parsed_df, {"failures": F.array(duplicate_check, *_build_failure_checks(rules))}
    )
    return (
        validated_df.withColumn("step", F.array_min("failures"))
        .filter(F.col("step").isNotNull())
        .select(
            "raw.*",
            "step",
            _step_label(),
            F.array_compact("failures").alias("failed_steps"),
        )
    )


def find_unknown_terms(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Find out-of-vocabulary models and conditions among genuine phone listings."""
    validated_df = validate_listings(
        deduplicate_listings(raw_df, keep=["seller_name"]), rules
    )
    phones_df = validated_df.filter(
        F.col("failed_step").isNull() | (F.col("failed_step") >= MODEL_STEP)
    )
    unknown_cols = {
        name: F.when(~_is_in_vocabulary(name, rules), F.col(name))
        for name in ("model", "condition")
    }
    id_cols = ["seller_name", "snapshot_date"]
    return (
        unpivot_columns(
            phones_df.withColumns(unknown_cols),
            id_cols,
            list(unknown_cols),
            "field_name",
            "value",
        )
        .filter(F.col("value") != "")
        .groupBy("field_name", "value")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(null_if_empty(F.col("seller_name"))).alias("sellers"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def _parse_listings(listings_df: DataFrame) -> DataFrame:
    """Add modeling columns. Unchecked ones are projections, computed only for valid rows if read."""
    columns = _modeling_columns()
    checked_cols = (
        "model",
        "condition",
        "sold_date",
        "storage_gb",
        "price_cad",
        "seller_feedback_pct",
    )
    return with_columns_evaluated_once(
        listings_df, {name: columns[name] for name in checked_cols}
    ).withColumns(
        {name: column for name, column in columns.items() if name not in checked_cols}
    )


@cache
def _modeling_columns() -> dict[str, Column]:
    """Build the modeling column expressions. Cached to save nearly a second per micro-batch."""
    title = F.col("title")
    return {
        **normalized_fields(),
        **extract_title_specs(),
        "model": titles.resolve_single_model(titles.extract_model_mentions(title)),
        "battery_health_pct": titles.battery_health_pct(title),
        "price_cad": fields.price_cad(F.col("price")),
        "shipping_cad": fields.null_above_shipping_cap(
            fields.parse_shipping_quote(F.col("shipping"))
        ),
        "sold_date": fields.sale_date(F.col("sold_date")),
    }


@cache
def _build_failure_checks(rules: CleaningRules) -> list[Column]:
    """Build one expression per row-level check: its step number on failure, otherwise null."""
    title = F.col("title")
    checks = {
        "mentions iphone": titles.mentions_brand(title),
        "not accessory": ~titles.is_accessory(title),
        "not damaged": ~titles.is_damaged(title),
        "not multi-device lot": ~titles.is_lot(title),
        "known single model": _is_in_vocabulary("model", rules),
        "known condition": _is_in_vocabulary("condition", rules),
        "sold within 12 months": fields.is_recent(F.col("sold_date"), rules.as_of),
        "has storage in title": F.isnotnull("storage_gb"),
        "has single price": F.isnotnull("price_cad"),
        "price within bounds": F.isnull("price_cad")
        | F.col("price_cad").between(*PRICE_BOUNDS),
        "has seller feedback": F.isnotnull("seller_feedback_pct"),
    }
    return [
        F.when(~predicate, STEP_LABELS.index(label))
        for label, predicate in checks.items()
    ]


def _is_in_vocabulary(field: str, rules: CleaningRules) -> Column:
    terms = nested_literal(getattr(rules.vocabulary, field), "array<string>")
    return F.coalesce(F.array_contains(terms, F.col(field)), F.lit(False))


def _step_label() -> Column:
    return nested_literal(STEP_LABELS, "array<string>")[F.col("step")].alias("label")
