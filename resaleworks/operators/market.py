"""Market analytics and crawl quality metrics for the collected listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleworks.functions.fields import SHIPPING_CAP, parse_shipping_quote
from resaleworks.functions.text import ascii_lower
from resaleworks.functions.titles import model_family
from resaleworks.operators import cleaning
from resaleworks.operators.cleaning import CleaningRules
from resaleworks.operators.quantiles import compute_exact_quantiles
from resaleworks.runtime import broadcast_if_small, materialize

# Phones that match on these columns are the same product to a buyer.
PHONE_VARIANT_KEY = ["model", "storage_gb", "condition", "carrier_status"]


def compute_search_yield(listings_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count listings per search query: total, valid, and valid but from another phone family."""
    is_valid = F.col("failed_step").isNull()
    listing_family = F.regexp_replace(model_family(F.col("model")), "e$", "")
    query_family = F.substring_index("search_query", " ", -1)
    is_other_family = ascii_lower(listing_family) != ascii_lower(query_family)
    return (
        cleaning.validate_listings(listings_df, rules)
        .groupBy("search_query")
        .agg(
            F.count("*").alias("harvested"),
            F.count_if(is_valid).alias("usable"),
            F.count_if(is_valid & is_other_family).alias("other_family"),
        )
        .withColumn("usable_share", F.col("usable") / F.col("harvested"))
    )


def compute_history_growth(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count observed and new listings per snapshot date, with running totals.

    Listings are shuffled once, each with its set of snapshot dates. The sets stay small because
    they hold at most one entry per calendar day.
    """
    raw_counts_df = raw_df.groupBy("snapshot_date").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count("*").alias("raw_rows"),
    )
    is_new = F.col("day") == F.col("first_day")
    listing_counts_df = (
        cleaning.validate_listings(
            cleaning.deduplicate_listings(raw_df, days=F.collect_set("snapshot_date")),
            rules,
        )
        .selectExpr("snapshot_date AS first_day", "failed_step", "explode(days) AS day")
        .groupBy(F.col("day").alias("snapshot_date"))
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_new).alias("new_listings"),
            F.count_if(is_new & F.col("failed_step").isNull()).alias("new_clean"),
        )
    )
    # An unpartitioned window is safe here: one row per calendar day fits in a single task.
    cumulative_window = Window.orderBy("snapshot_date")
    return (
        raw_counts_df.join(listing_counts_df, "snapshot_date", "left")
        .fillna(0)
        .withColumn("total_listings", F.sum("new_listings").over(cumulative_window))
        .withColumn("total_clean", F.sum("new_clean").over(cumulative_window))
    )


def compute_family_price_trend(sales_df: DataFrame) -> DataFrame:
    """Compute the monthly median price per phone family and its month-over-month ratio."""
    dated_sales_df = sales_df.filter(F.col("sold_date").isNotNull()).select(
        model_family(F.col("model")).alias("family"),
        F.trunc("sold_date", "month").alias("month"),
        "price_cad",
    )
    monthly_df = compute_exact_quantiles(
        materialize(dated_sales_df),
        ["family", "month"],
        {"median_price": ("price_cad", 0.5)},
        F.count("*").alias("n"),
    )
    month_window = Window.partitionBy("family").orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    ratio = F.col("median_price") / F.lag("median_price").over(month_window)
    return monthly_df.withColumn("price_ratio", F.when(is_consecutive_month, ratio))


def compare_asking_and_sold_prices(
    sales_df: DataFrame, offers_df: DataFrame
) -> DataFrame:
    """Compare asking prices with sold prices for each phone variant."""
    prices_df = sales_df.select(
        *PHONE_VARIANT_KEY, "price_cad", F.lit("sold").alias("side")
    ).union(offers_df.select(*PHONE_VARIANT_KEY, "price_cad", F.lit("asking")))
    side_stats_df = compute_exact_quantiles(
        materialize(
            prices_df.withColumn("storage_gb", F.col("storage_gb").cast("int"))
        ),
        [*PHONE_VARIANT_KEY, "side"],
        {"median": ("price_cad", 0.5)},
        F.count("*").alias("listings"),
        F.min("price_cad").alias("min"),
        F.max("price_cad").alias("max"),
    )

    def pivot_statistic(side: str, statistic: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(statistic))).alias(
            f"{side}_{statistic}"
        )

    return (
        side_stats_df.groupBy(*PHONE_VARIANT_KEY)
        .agg(
            pivot_statistic("sold", "listings"),
            pivot_statistic("asking", "listings"),
            pivot_statistic("sold", "median"),
            pivot_statistic("asking", "median"),
            pivot_statistic("asking", "min"),
            pivot_statistic("asking", "max"),
        )
        .fillna(0, ["sold_listings", "asking_listings"])
        .withColumn("markup", F.col("asking_median") / F.col("sold_median"))
    )


def compute_sell_through(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each clean active listing with its market price, outcome, sale date and sale price."""
    active_df = cleaning.filter_by_mode(raw_df, "active")
    dates_df = active_df.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_listed"),
        F.max("snapshot_date").alias("last_listed"),
    )
    offers_df = cleaning.clean_listings(active_df, rules).selectExpr(
        "listing_id", *PHONE_VARIANT_KEY, "price_cad AS asking_price"
    )
    validated_df = cleaning.validate_listings(
        cleaning.deduplicate_listings(cleaning.filter_by_mode(raw_df, "sold")), rules
    )
    sold_df = materialize(
        validated_df.select(
            "listing_id", "failed_step", *PHONE_VARIANT_KEY, "price_cad", "sold_date"
        )
    )
    outcomes_df = sold_df.selectExpr(
        "listing_id",
        "if(failed_step IS NULL, 'sold', 'sold_unusable') AS outcome",
        "if(failed_step IS NULL, price_cad, NULL) AS sold_price",
        "if(failed_step IS NULL, sold_date, NULL) AS sold_date",
    )
    return (
        offers_df.join(dates_df, "listing_id")
        .join(outcomes_df, "listing_id", "left")
        .join(
            _compute_market_prices(cleaning.filter_valid_listings(sold_df)),
            PHONE_VARIANT_KEY,
            "left",
        )
        .selectExpr(
            "listing_id",
            "model",
            "asking_price",
            "market_price",
            "first_listed",
            "last_listed",
            "coalesce(outcome, 'unsold') AS outcome",
            "sold_price",
            "sold_date",
            "sold_price / asking_price AS price_ratio",
            "datediff(sold_date, first_listed) AS days_to_sale",
        )
    )


def compute_seller_price_effect(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Compute each seller's raw row count, clean sale count and median price-to-market ratio."""
    sales_df = materialize(
        cleaning.clean_listings(raw_df, rules, keep=["seller_name"]).select(
            *PHONE_VARIANT_KEY, "price_cad", "seller_name", "seller_feedback_count"
        )
    )
    has_seller_name = F.col("seller_name") != ""
    effects_df = compute_exact_quantiles(
        _compute_market_price_ratios(
            sales_df, "seller_name", "seller_feedback_count"
        ).filter(has_seller_name),
        ["seller_name"],
        {"median_ratio": ("ratio", 0.5)},
        F.count("*").alias("clean_sales"),
        F.max("seller_feedback_count").alias("feedback_count"),
    )
    raw_counts_df = (
        raw_df.filter(has_seller_name)
        .groupBy("seller_name")
        .agg(F.count("*").alias("raw_rows"))
    )
    return raw_counts_df.join(effects_df, "seller_name", "left").fillna(
        0, ["clean_sales"]
    )


def compute_seller_history_effect(sales_df: DataFrame) -> DataFrame:
    """Compute the median price-to-market ratio by order of magnitude of seller feedback count."""
    prices_df = materialize(
        sales_df.select(*PHONE_VARIANT_KEY, "price_cad", "seller_feedback_count")
    )
    digits = F.least(F.length(F.col("seller_feedback_count").cast("string")), F.lit(6))
    tier = F.when(
        F.col("seller_feedback_count") > 0, F.pow(10.0, digits - 1)
    ).otherwise(0)
    return compute_exact_quantiles(
        _compute_market_price_ratios(
            prices_df, tier.cast("bigint").alias("feedback_from")
        ),
        ["feedback_from"],
        {"median_ratio": ("ratio", 0.5)},
        F.count("*").alias("sales"),
    )


def summarize_shipping_by_origin(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Summarize uncapped shipping quotes for clean sales by country, to validate SHIPPING_CAP."""
    raw_quotes_df = raw_df.withColumn("quote_text", F.col("shipping"))
    quote = parse_shipping_quote(F.col("quote_text")).alias("quote")
    quotes_df = cleaning.clean_listings(
        raw_quotes_df, rules, keep=["quote_text"]
    ).select("location", quote)
    return compute_exact_quantiles(
        materialize(quotes_df),
        ["location"],
        {"median_quote": ("quote", 0.5), "p999_quote": ("quote", 0.999)},
        F.count("*").alias("sales"),
        F.count("quote").alias("quoted"),
        F.count_if(F.col("quote") == 0).alias("free"),
        F.count_if(F.col("quote") > SHIPPING_CAP).alias("above_cap"),
    )


def _compute_market_prices(sales_df: DataFrame) -> DataFrame:
    """Build a lookup table of the median price per phone variant from materialized sales."""
    market_prices_df = compute_exact_quantiles(
        sales_df, PHONE_VARIANT_KEY, {"market_price": ("price_cad", 0.5)}
    )
    return broadcast_if_small(materialize(market_prices_df))


def _compute_market_price_ratios(
    sales_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `columns` and the `ratio` of each materialized sale's price to its variant's median.

    The result is materialized so that multi-pass quantile computations don't repeat the join.
    """
    ratio = (F.col("price_cad") / F.col("market_price")).alias("ratio")
    return materialize(
        sales_df.join(_compute_market_prices(sales_df), PHONE_VARIANT_KEY).select(
            *columns, ratio
        )
    )
