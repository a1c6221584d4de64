"""Queries that apply each parser to every raw row, to validate it against real listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions import fields, titles
from resaleworks.operators import cleaning
from resaleworks.queries.inputs import AS_OF, table


def parse_title_model(spark: SparkSession, folder: str) -> DataFrame:
    """Count the models each title mentions; return the model and family if there is exactly one."""
    mentions = titles.extract_model_mentions(F.col("title"))
    models_df = table(spark, folder, "raw_listings").select(
        "raw_id",
        F.size(mentions).alias("names_found"),
        titles.resolve_single_model(mentions).alias("model"),
    )
    return models_df.withColumn("family", titles.model_family(F.col("model")))


def parse_title_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the storage size, carrier lock and sealed status from each title."""
    specs = cleaning.extract_title_specs()
    return (
        table(spark, folder, "raw_listings").withColumns(specs).select("raw_id", *specs)
    )


def parse_title_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the battery health percentage stated in each title."""
    battery_health = titles.battery_health_pct(F.col("title"))
    return table(spark, folder, "raw_listings").select(
        "raw_id", battery_health.alias("battery_health_pct")
    )


def flag_junk_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each title mentions the brand, an accessory, damage or a multi-item lot."""
    title = F.col("title")
    return table(spark, folder, "raw_listings").select(
        "raw_id",
        titles.mentions_brand(title).alias("mentions_brand"),
        titles.is_accessory(title).alias("is_accessory"),
        titles.is_damaged(title).alias("is_damaged"),
        titles.is_lot(title).alias("is_lot"),
    )


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse price and shipping in dollars, returning shipping with and without freight quotes."""
    amounts_df = table(spark, folder, "raw_listings").select(
        "raw_id",
        fields.price_cad(F.col("price")).alias("price_cad"),
        fields.parse_shipping_quote(F.col("shipping")).alias("shipping_quote"),
    )
    return amounts_df.withColumn(
        "shipping_cad", fields.null_above_shipping_cap(F.col("shipping_quote"))
    )


def parse_sold_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each sale date and flag whether it is recent enough for training."""
    sold_date = fields.sale_date(F.col("sold_date"))
    dates_df = table(spark, folder, "raw_listings").select(
        "raw_id", sold_date.alias("sold_date")
    )
    return dates_df.withColumn("is_recent", fields.is_recent(F.col("sold_date"), AS_OF))


def normalize_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize condition and location, and parse the statistics fields as numbers."""
    columns = cleaning.normalized_fields()
    return (
        table(spark, folder, "raw_listings")
        .withColumns(columns)
        .select("raw_id", *columns)
    )
