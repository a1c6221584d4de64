"""Queries that backfill a streaming job from a stored table and return the job's final output.

The table is replayed unchanged in several batches, and the job is restarted for each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.queries.inputs import load_cleaning_rules, releases, table, vocabulary
from resaleworks.runtime import new_scratch_path
from resaleworks.streaming.harvest import PageHarvester
from resaleworks.streaming.inbox import backfill
from resaleworks.streaming.requests import OutcomeCounter, RequestScorer
from resaleworks.streaming.snapshots import FirstOccurrenceTracker, SnapshotCleaner


def stream_harvest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract listings from a stream that interleaves all crawls' pages in fetch order."""
    output_dir = new_scratch_path(spark, "stream")
    harvester = PageHarvester(spark, output_dir, vocabulary(spark, folder))
    fetch_order = F.expr(
        "(query_ord * 1000L + least(page, 999)) * 1000 + least(attempt, 999)"
    )
    backfill(
        table(spark, folder, "search_pages"),
        fetch_order,
        f"{output_dir}/inbox",
        harvester.start,
    )
    return harvester.listings()


def stream_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modeling table from snapshots streamed in date order."""
    return _clean_by_date(spark, folder).table()


def stream_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaning funnel per snapshot date, which exposes page wording changes early."""
    return _clean_by_date(spark, folder).funnel().drop("batch")


def stream_late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each listing's first occurrence, replaying late snapshots in their actual load order."""
    output_dir = new_scratch_path(spark, "stream")
    tracker = FirstOccurrenceTracker(spark, output_dir)
    raw_df = table(spark, folder, "raw_listings")
    backfill(raw_df, F.unix_seconds("loaded_at"), f"{output_dir}/inbox", tracker.start)
    return tracker.table()


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of requests and return one response per request."""
    output_dir = new_scratch_path(spark, "stream")
    scorer = RequestScorer(
        spark, output_dir, releases(spark, folder), vocabulary(spark, folder)
    )
    requests_df = table(spark, folder, "price_requests")
    backfill(
        requests_df, F.unix_seconds("received_at"), f"{output_dir}/inbox", scorer.start
    )
    return scorer.answers()


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts of accepted requests and of each error from a stream of requests."""
    output_dir = new_scratch_path(spark, "stream")
    counter = OutcomeCounter(spark, output_dir, vocabulary(spark, folder))
    requests_df = table(spark, folder, "price_requests")
    backfill(
        requests_df, F.unix_seconds("received_at"), f"{output_dir}/inbox", counter.start
    )
    return counter.counts()


def _clean_by_date(spark: SparkSession, folder: str) -> SnapshotCleaner:
    output_dir = new_scratch_path(spark, "stream")
    cleaner = SnapshotCleaner(spark, output_dir, load_cleaning_rules(spark, folder))
    raw_df = table(spark, folder, "raw_listings")
    backfill(raw_df, F.unix_date("snapshot_date"), f"{output_dir}/inbox", cleaner.start)
    return cleaner
