"""Recurring job that ingests new crawls and CSV snapshots and refreshes the modeling table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.fields import is_recent
from resaleworks.operators.cleaning import CleaningRules
from resaleworks.plans.history import RawHistory
from resaleworks.plans.merge import MergedListings
from resaleworks.sources import documents
from resaleworks.sources.tables import replace_modeling_csv

log = logging.getLogger(__name__)


def refresh_modeling_table(
    spark: SparkSession,
    history_folder: str,
    table_folder: str,
    rules: CleaningRules,
    harvested_df: DataFrame | None = None,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Load and merge new snapshots, publish `modeling_table.csv`, and return the published rows.

    Only new rows are cleaned. `rules.as_of` is also the load time and must not decrease between
    runs. Sales that have expired by then are dropped, even if there is no new data. Every step is
    idempotent, so an interrupted run can safely be retried.
    """
    history = RawHistory(spark, history_folder)
    listings = MergedListings(spark, table_folder)
    history.append(rules.as_of, harvested_df, files_df)
    for batch_id in sorted(set(history.loads.batches()) - set(listings.batches())):
        listings.merge(history.loads.read_batch(batch_id), batch_id, rules)
    recent_df = listings.table().filter(is_recent(F.col("sold_date"), rules.as_of))
    published_df = replace_modeling_csv(recent_df, table_folder)
    row_counts = {
        "raw_rows": history.table().count(),
        "clean_rows": published_df.count(),
    }
    documents.write_json(
        spark, f"{table_folder}/last_run.json", {"as_of": rules.as_of, **row_counts}
    )
    log.info(
        "The history has %(raw_rows)d rows, and the modeling table %(clean_rows)d.",
        row_counts,
    )
    return published_df
