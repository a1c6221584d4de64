"""Column profiles of the modeling table and of the raw history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.functions.numbers import finite_or_null
from resaleworks.runtime import unpivot_columns, create_small_df
from resaleworks.schemas import (
    CATEGORICALS,
    LISTING_TEXT_FIELDS,
    MODELING_COLUMNS,
    NUMERICS,
    TARGETS,
)

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Tracking this many items keeps the error in the top value's count within 0.2% of the row count.
MAX_FREQUENT_ITEMS = 1500


def profile_sales(sales: DataFrame) -> DataFrame:
    """Compute an exact profile, one row per modeling column. Non-finite values count as missing."""
    categorical_stats = (
        _unpivot_values(sales, CATEGORICALS)
        .dropna()
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("filled"),
            F.count("*").alias("distinct_values"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        )
    )
    numeric_columns = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in (*NUMERICS, *TARGETS.values())
    }
    numeric_columns["sold_date"] = F.unix_date("sold_date")
    agg_exprs = {"mean": "avg(value)", "min": "min(value)", "max": "max(value)"}
    numeric_template = "if(column_name = 'sold_date', NULL, {}) AS {}_value"
    date_template = "if(column_name = 'sold_date', date_from_unix_date(int(floor({}))), NULL) AS {}_date"
    numeric_stats = (
        _unpivot_values(sales.withColumns(numeric_columns), list(numeric_columns))
        .groupBy("column_name")
        .agg(
            F.count("value").alias("filled"),
            *[
                F.expr(numeric_template.format(expr, name))
                for name, expr in agg_exprs.items()
            ],
            *[
                F.expr(date_template.format(expr, name))
                for name, expr in agg_exprs.items()
            ],
        )
    )
    profile = categorical_stats.unionByName(numeric_stats, allowMissingColumns=True)
    return _ensure_row_per_column(MODELING_COLUMNS, profile).fillna(0, ["filled"])


def sketch_raw_listings(raw: DataFrame) -> DataFrame:
    """Compute an approximate profile of the raw text fields in one scan using fixed-size sketches."""
    sketches = (
        _unpivot_values(raw, LISTING_TEXT_FIELDS)
        .filter(F.col("value") != "")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("filled"),
            F.hll_sketch_agg("value", DISTINCT_SKETCH_BITS).alias("distinct_sketch"),
            F.expr(f"get(approx_top_k(value, 1, {MAX_FREQUENT_ITEMS}), 0)").alias(
                "top"
            ),
            F.min("value").alias("any_value"),
        )
    )
    # The top-k sketch returns nothing if no value is frequent enough; fall back to an arbitrary one.
    profile = sketches.selectExpr(
        "column_name",
        "filled",
        "hll_sketch_estimate(distinct_sketch) AS distinct_values",
        "coalesce(top.item, any_value) AS top_value",
        "coalesce(top.count, 1) AS top_count",
    )
    return _ensure_row_per_column(LISTING_TEXT_FIELDS, profile).fillna(0)


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, [], columns, "column_name", "value")


def _ensure_row_per_column(columns: Sequence[str], profile: DataFrame) -> DataFrame:
    records = [{"column_name": name} for name in columns]
    columns_df = create_small_df(profile.sparkSession, records, "column_name string")
    return columns_df.join(F.broadcast(profile), "column_name", "left")
