"""Incrementally updates the modeling table without reprocessing the full history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.operators import cleaning
from resaleworks.operators.cleaning import HISTORY_ORDER, CleaningRules
from resaleworks.runtime import broadcast_if_small, materialize
from resaleworks.schemas import (
    MODELING_COLUMNS,
    VALIDATION_RESULT_COLUMNS,
    VALIDATION_RESULT_SCHEMA,
)
from resaleworks.sources.batches import BatchTable

log = logging.getLogger(__name__)


class MergedListings:
    """The modeling table, stored as the validation result of each listing's earliest known record.

    Rejected records are stored too, so that later duplicates stay excluded. A batch appends a
    result only for new listings or for records that precede the stored one. That row acts as an
    insert, an update or, if the record is rejected, a delete. Its `replaces` column identifies the
    superseded record, so reads only need an anti-join against that small set of IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{VALIDATION_RESULT_SCHEMA}, replaces bigint"
        self._verdicts = BatchTable(
            spark, f"{folder}/first_copies", schema, ["listing_id"]
        )

    def batches(self) -> list[int]:
        """Return the IDs of the merged batches."""
        return self._verdicts.batches()

    def merge(self, raw_df: DataFrame, batch_id: int, rules: CleaningRules) -> None:
        """Merge a batch's sold rows, unless it is already merged. Batch IDs must increase."""
        merged_batch_ids = self.batches()
        if batch_id in merged_batch_ids:
            log.info("Batch %d has been merged already.", batch_id)
            return
        if merged_batch_ids and batch_id < merged_batch_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} can't follow batch {merged_batch_ids[-1]}."
            )
        incoming_df = cleaning.deduplicate_listings(cleaning.filter_by_mode(raw_df))
        if merged_batch_ids:
            changes_df = self._earlier_than_stored(materialize(incoming_df))
        else:
            changes_df = incoming_df.withColumn("replaces", F.lit(None).cast("bigint"))
        validated_df = cleaning.validate_listings(changes_df, rules)
        self._verdicts.write(
            validated_df.select(*VALIDATION_RESULT_COLUMNS, "replaces"), batch_id
        )

    def table(self, before: int | None = None) -> DataFrame:
        """Return the current modeling table, or the version preceding batch `before`."""
        validated_df = self._verdicts.read(before)
        superseded_df = validated_df.filter("replaces IS NOT NULL").selectExpr(
            "replaces AS raw_id"
        )
        current_df = validated_df.join(
            broadcast_if_small(superseded_df), "raw_id", "left_anti"
        )
        return cleaning.filter_valid_listings(current_df).select(
            "listing_id", "raw_id", *MODELING_COLUMNS
        )

    def _earlier_than_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Return incoming records that are new or precede the stored record of their listing.

        Scans three history columns, with no full shuffle if the batch's IDs can be broadcast.
        """
        sort_key = F.struct(*HISTORY_ORDER)
        existing_df = (
            self._verdicts.read()
            .join(
                broadcast_if_small(incoming_df.select("listing_id")),
                "listing_id",
                "left_semi",
            )
            .groupBy("listing_id")
            .agg(F.min(sort_key).alias("stored_place"))
        )
        is_new_or_earlier = F.isnull("stored_place") | (
            sort_key < F.col("stored_place")
        )
        changes_df = incoming_df.join(existing_df, "listing_id", "left").filter(
            is_new_or_earlier
        )
        return changes_df.withColumn("replaces", F.col("stored_place.raw_id"))


def diff_table_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two table versions and return every listing with its change type in `action`."""
    row_struct = F.struct("raw_id", *MODELING_COLUMNS)
    joined_df = before.select("listing_id", row_struct.alias("old")).join(
        after.select("listing_id", row_struct.alias("new")), "listing_id", "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old.raw_id") != F.col("new.raw_id"), "updated")
        .otherwise("unchanged")
    )
    changes_df = joined_df.select(
        "listing_id", action.alias("action"), F.coalesce("new", "old").alias("row")
    )
    return changes_df.select("listing_id", "action", "row.*")
