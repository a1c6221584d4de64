"""Market analysis queries over the cleaned listings."""

from pyspark.sql import DataFrame, SparkSession

from resaleworks.operators import market
from resaleworks.operators.cleaning import clean_listings
from resaleworks.queries.inputs import (
    read_active_history,
    load_cleaning_rules,
    read_sold_history,
    table,
)


def history_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute history growth per crawl date to help choose a crawl frequency."""
    return market.compute_history_growth(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )


def family_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each family's monthly median price; drift makes old sales unsuitable for training."""
    sales_df = clean_listings(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )
    return market.compute_family_price_trend(sales_df)


def asking_vs_sold_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare asking prices with the sold prices of identical phones."""
    rules = load_cleaning_rules(spark, folder)
    sales_df = clean_listings(read_sold_history(spark, folder), rules)
    return market.compare_asking_and_sold_prices(
        sales_df, clean_listings(read_active_history(spark, folder), rules)
    )


def listing_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Join each active listing to its sale, if any; many listings never sell."""
    return market.compute_sell_through(
        table(spark, folder, "raw_listings"), load_cleaning_rules(spark, folder)
    )


def seller_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count each seller's raw rows and valid sales, and compare their prices with the market."""
    return market.compute_seller_price_effect(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )


def seller_history_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the price discount for sellers with no feedback history.

    This discount is why a missing feedback count must not be treated as 0.
    """
    sales_df = clean_listings(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )
    return market.compute_seller_history_effect(sales_df)


def shipping_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize shipping costs by origin country and count the quotes above the freight cap."""
    return market.summarize_shipping_by_origin(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )
