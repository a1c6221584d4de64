"""Streaming jobs that process incoming raw snapshots.

A duplicate listing may arrive arbitrarily late, so neither job sets a watermark: listing IDs are
retained indefinitely and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from resaleworks.operators import cleaning
from resaleworks.operators.cleaning import DEDUP_STEP, CleaningRules
from resaleworks.runtime import broadcast_if_small, materialize
from resaleworks.schemas import (
    MODELING_COLUMNS,
    VALIDATION_RESULT_COLUMNS,
    VALIDATION_RESULT_SCHEMA,
)
from resaleworks.sources.batches import BatchTable
from resaleworks.streaming.inbox import (
    MAX_BATCH_BYTES,
    read_file_stream,
    start_foreach_batch,
)


class SnapshotCleaner:
    """Appends each sold listing to the modeling table once, and logs funnel counts per batch.

    Snapshots must arrive in date order; use `plans.merge` for out-of-order ones. Every listing's
    validation result is stored, so a rejected listing stays excluded if it reappears.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: CleaningRules):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._verdicts = BatchTable(
            spark, f"{folder}/first_copies", VALIDATION_RESULT_SCHEMA, ["listing_id"]
        )
        self._funnel = BatchTable(
            spark,
            f"{folder}/funnel",
            "snapshot_date date, step int, label string, rows_left bigint, rows_dropped bigint",
            keys=["snapshot_date"],
        )

    def start(self, input_path: str, every: str | None = None) -> StreamingQuery:
        """Start a query that cleans the raw listings arriving in `input_path`."""
        sold_df = cleaning.filter_by_mode(
            read_file_stream(self._spark, "raw_listings", input_path)
        )
        return start_foreach_batch(sold_df, self.handle, self._folder, every)

    def table(self) -> DataFrame:
        """Return the current modeling table."""
        return cleaning.filter_valid_listings(self._verdicts.read()).select(
            "listing_id", *MODELING_COLUMNS
        )

    def funnel(self) -> DataFrame:
        """Return the funnel counts for each snapshot date, with the `batch` that produced them."""
        return self._funnel.read()

    def handle(self, sold_df: DataFrame, batch_id: int) -> None:
        """Clean one micro-batch idempotently."""
        deduped_df = materialize(cleaning.deduplicate_listings(sold_df))
        # Filter the history to this batch's IDs first to avoid shuffling all of it.
        seen_ids = self._verdicts.read(before=batch_id).select("listing_id")
        duplicate_ids = seen_ids.join(
            broadcast_if_small(deduped_df.select("listing_id")),
            "listing_id",
            "left_semi",
        )
        validated_df = cleaning.validate_listings(
            deduped_df.join(duplicate_ids, "listing_id", "left_anti"), self._rules
        )
        self._verdicts.write(validated_df.select(*VALIDATION_RESULT_COLUMNS), batch_id)

        # Step 0 counts every raw row; later steps count only new listings.
        raw_df = sold_df.selectExpr(
            "snapshot_date", "1 AS copies", f"{DEDUP_STEP} AS failed_step"
        )
        new_df = self._verdicts.read_batch(batch_id).selectExpr(
            "snapshot_date", "0", "failed_step"
        )
        self._funnel.write(
            cleaning.funnel(raw_df.union(new_df), by=["snapshot_date"]), batch_id
        )


class FirstOccurrenceTracker:
    """Tracks each sold listing's earliest occurrence, regardless of snapshot arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._listings = BatchTable(
            spark,
            f"{folder}/listings",
            """listing_id string, raw_id bigint, first_date date, title string, price string,
               copies bigint, last_date date""",
            keys=["listing_id"],
            upserts=True,
        )

    def start(
        self,
        input_path: str,
        every: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a query that upserts new or changed listings as raw rows arrive in `input_path`."""
        sold_df = cleaning.filter_by_mode(
            read_file_stream(self._spark, "raw_listings", input_path, batch_bytes)
        )
        history = cleaning.aggregate_listing_history(sold_df)
        return start_foreach_batch(
            history, self._listings.write, self._folder, every, "update"
        )

    def table(self) -> DataFrame:
        """Return one row per listing seen so far."""
        return self._listings.latest()
