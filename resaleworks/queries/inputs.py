"""Input table loaders and shared parameters for the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from resaleworks.operators.cleaning import CleaningRules, filter_by_mode
from resaleworks.operators.releases import Releases
from resaleworks.operators.splits import build_labelled_examples
from resaleworks.runtime import prepare_for_reuse
from resaleworks.sources.tables import read_table
from resaleworks.vocabulary import Vocabulary

# Reference timestamp that the queries use to compute the age of a sale.
AS_OF = datetime(2026, 10, 1, 12, 0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from the data folder."""
    return read_table(spark, name, f"{folder}/{name}.parquet")


def read_sold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows of sold listings."""
    return filter_by_mode(table(spark, folder, "raw_listings"), "sold")


def read_active_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows of listings that were active when crawled."""
    return filter_by_mode(table(spark, folder, "raw_listings"), "active")


def vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the vocabulary from the data folder."""
    return Vocabulary.from_terms(table(spark, folder, "vocab_terms"))


def load_cleaning_rules(spark: SparkSession, folder: str) -> CleaningRules:
    """Build the cleaning rules from the data folder's vocabulary and `AS_OF`."""
    return CleaningRules(vocabulary(spark, folder), AS_OF)


def load_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Load one labelled example per modeling row and target with a valid value."""
    return build_labelled_examples(table(spark, folder, "modeling_rows"))


def load_examples_for_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same rows as `load_examples`, prepared for multiple expensive passes."""
    return build_labelled_examples(
        prepare_for_reuse(table(spark, folder, "modeling_rows"))
    )


def releases(spark: SparkSession, folder: str) -> Releases:
    """Load the model releases from the data folder."""
    return Releases(table(spark, folder, "model_releases"))
