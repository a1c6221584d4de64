"""Queries that build, maintain and audit the modeling table."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.operators import cleaning, paging, profiles
from resaleworks.plans.clean import clean_files, clean_history
from resaleworks.plans.harvest import get_visited_pages
from resaleworks.plans.history import RawHistory
from resaleworks.plans.merge import MergedListings, diff_table_versions
from resaleworks.plans.refresh import refresh_modeling_table
from resaleworks.queries.inputs import (
    AS_OF,
    load_cleaning_rules,
    read_sold_history,
    table,
    vocabulary,
)
from resaleworks.runtime import materialize, new_scratch_path
from resaleworks.sources.snapshots import (
    parse_snapshot_records,
    filter_snapshots_by_mode,
)
from resaleworks.sources.tables import replace_table

# Cutoff timestamps for the initial load and the first of two incremental merges.
MERGE_TIMES = ("2026-08-01T00:00:00Z", "2026-09-01T00:00:00Z")
# Timestamps (UTC) at which snapshots are loaded into the raw history.
LOAD_TIMES = (datetime(2026, 4, 1, 12), datetime(2026, 7, 1, 12), AS_OF)


def load_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all sold snapshots into a common schema, regardless of each file's columns."""
    return parse_snapshot_records(
        filter_snapshots_by_mode(table(spark, folder, "snapshot_files"))
    )


def clean_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modeling table, funnel and profile from sold CSV snapshots; return the table."""
    files_df = filter_snapshots_by_mode(table(spark, folder, "snapshot_files"))
    return clean_files(
        files_df, new_scratch_path(spark, "clean"), load_cleaning_rules(spark, folder)
    ).table


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the modeling table from the history of sold listings."""
    raw_df = table(spark, folder, "raw_listings")
    return clean_history(
        raw_df, new_scratch_path(spark, "clean"), load_cleaning_rules(spark, folder)
    ).table


def dedup_first_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sold listing's earliest record and its occurrence count across snapshots."""
    return cleaning.aggregate_listing_history(read_sold_history(spark, folder))


def clean_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sold rows dropped and remaining at each cleaning step."""
    deduplicated_df = cleaning.deduplicate_listings(read_sold_history(spark, folder))
    return cleaning.funnel(
        cleaning.validate_listings(deduplicated_df, load_cleaning_rules(spark, folder))
    )


def rejected_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the sold rows that cleaning drops, and return them with all rejection reasons."""
    rejected_df = cleaning.rejections(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )
    quarantine_df = replace_table(
        rejected_df, new_scratch_path(spark, "clean"), "rejected_listings"
    )
    return quarantine_df.select(
        "raw_id", "listing_id", "title", "step", "label", "failed_steps"
    )


def unknown_vocabulary_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary models and conditions, which signal new phones or changed wording."""
    return cleaning.find_unknown_terms(
        read_sold_history(spark, folder), load_cleaning_rules(spark, folder)
    )


def merge_new_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modeling table, merge two incremental loads into it, and return the diff."""
    raw_df = table(spark, folder, "raw_listings")
    rules = load_cleaning_rules(spark, folder)
    loaded_at = F.col("loaded_at")
    built_at, merged_at = (
        F.lit(timestamp).cast("timestamp") for timestamp in MERGE_TIMES
    )
    batch_filters = [
        loaded_at < built_at,
        (loaded_at >= built_at) & (loaded_at < merged_at),
        loaded_at >= merged_at,
    ]
    listings = MergedListings(spark, new_scratch_path(spark, "merge"))
    for batch_id, batch_filter in enumerate(batch_filters):
        listings.merge(raw_df.filter(batch_filter), batch_id, rules)
    return diff_table_versions(listings.table(before=1), listings.table())


def build_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append all crawls and CSV snapshots to one raw history in three loads, and return it."""
    history = RawHistory(spark, new_scratch_path(spark, "history"))
    for load in _iter_loads(spark, folder):
        history.append(*load)
    return history.table()


def refresh_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the modeling table with each of three loads, and return each published version."""
    output_path = new_scratch_path(spark, "refresh")
    rules = load_cleaning_rules(spark, folder)
    version_dfs = []
    for run_no, (loaded_at, harvested_df, files_df) in enumerate(
        _iter_loads(spark, folder), start=1
    ):
        run_rules = replace(rules, as_of=loaded_at)
        sales_df = refresh_modeling_table(
            spark,
            f"{output_path}/history",
            f"{output_path}/table",
            run_rules,
            harvested_df,
            files_df,
        )
        version_dfs.append(sales_df.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, version_dfs)


def profile_modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the 14 modeling columns: counts, most frequent value, mean, min and max."""
    return profiles.profile_sales(table(spark, folder, "modeling_rows"))


def approx_raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw text fields: populated counts, approximate cardinality, frequent values."""
    return profiles.sketch_raw_listings(table(spark, folder, "raw_listings"))


def _iter_loads(
    spark: SparkSession, folder: str
) -> Iterator[tuple[datetime, DataFrame, DataFrame]]:
    """Yield each load time with the crawls and files from earlier dates; the last is unfiltered."""
    visited_df = get_visited_pages(
        table(spark, folder, "search_pages"), vocabulary(spark, folder)
    )
    harvested_df = materialize(paging.extract_new_listings(visited_df))
    files_df = table(spark, folder, "snapshot_files")
    file_date = F.substring("file_name", -len("yyyy-mm-dd.csv"), len("yyyy-mm-dd"))
    for loaded_at in LOAD_TIMES[:-1]:
        cutoff_date = loaded_at.date().isoformat()
        yield loaded_at, harvested_df.filter(
            F.col("snapshot_date") < cutoff_date
        ), files_df.filter(file_date < cutoff_date)
    yield LOAD_TIMES[-1], harvested_df, files_df
