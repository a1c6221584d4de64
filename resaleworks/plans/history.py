"""Ingests harvested crawls and CSV snapshots into one raw history, loading each snapshot once."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resaleworks.runtime import broadcast_if_small, materialize
from resaleworks.schemas import LISTING_FIELDS, TABLE_SCHEMAS
from resaleworks.sources.batches import BatchTable
from resaleworks.sources.snapshots import parse_snapshot_records
from resaleworks.sources.tables import read_output, replace_table

log = logging.getLogger(__name__)

SNAPSHOT_NAME_PATTERN = (
    r"\Aphones_(sold|active)_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
)
SNAPSHOT_KEY = ["source", "source_id", "crawl_mode", "snapshot_date"]
# The low bits of raw_id hold the record number, which avoids a global sort to assign IDs.
RECORD_BITS = 36

_SOURCE_SCHEMA = "source string, source_id bigint"


class RawHistory:
    """Append-only table with the `raw_listings` columns plus each record's source and number.

    Each load is a batch of `<folder>/raw_listings`, which the merge, audit and streaming jobs read.
    Its `snapshots`, `skipped_files` and `records_without_id` reports are written to
    `<folder>/loads/<batch>`. The batch is written last, and completing it commits the load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        schema = f"{_SOURCE_SCHEMA}, record_no bigint, {TABLE_SCHEMAS['raw_listings']}"
        self.loads = BatchTable(spark, f"{folder}/raw_listings", schema)
        key_schema = f"{_SOURCE_SCHEMA}, crawl_mode string, snapshot_date date, snapshot_id bigint"
        self._index = BatchTable(
            spark, f"{folder}/snapshot_index", key_schema, SNAPSHOT_KEY
        )

    def table(self) -> DataFrame:
        """Return all loaded records."""
        return self.loads.read().drop("batch")

    def append(
        self,
        loaded_at: datetime,
        harvested_df: DataFrame | None = None,
        files_df: DataFrame | None = None,
    ) -> None:
        """Append snapshots that have not been loaded yet. A naive `loaded_at` is treated as UTC.

        Only files named phones_<mode>_<date>.csv are loaded. Existing rows are never modified.
        """
        batch_id = max(self.loads.batches(), default=0) + 1
        reports_path = self._reports(batch_id)
        key_dfs = []
        if harvested_df is not None:
            harvested_df = harvested_df.selectExpr(
                "*", "'crawl' AS source", "crawl_id AS source_id"
            )
            key_dfs.append(harvested_df.select(SNAPSHOT_KEY).distinct())
        if files_df is not None:
            file_metadata_df = _parse_file_names(files_df)
            skipped_df = file_metadata_df.filter("snapshot_date IS NULL").select(
                "source_id", "file_name"
            )
            replace_table(skipped_df, reports_path, "skipped_files")
            key_dfs.append(
                file_metadata_df.filter("snapshot_date IS NOT NULL").select(
                    SNAPSHOT_KEY
                )
            )
        if not key_dfs:
            return
        numbered_df = self._number_new(reduce(DataFrame.union, key_dfs))
        new_snapshots_df = replace_table(numbered_df, reports_path, "snapshots")
        if new_snapshots_df.isEmpty():
            log.info("There is no new snapshot.")
            return

        records_df = materialize(
            _extract_new_records(new_snapshots_df, harvested_df, files_df)
        )
        load_timestamp = (
            loaded_at if loaded_at.tzinfo else loaded_at.replace(tzinfo=UTC)
        )
        raw_df = records_df.select(
            "source",
            "source_id",
            "record_no",
            (F.shiftleft("id_range", RECORD_BITS) + F.col("record_no")).alias("raw_id"),
            "snapshot_id",
            "crawl_mode",
            "snapshot_date",
            F.lit(load_timestamp).alias("loaded_at"),
            *LISTING_FIELDS,
        )
        replace_table(
            raw_df.filter("listing_id IS NULL"), reports_path, "records_without_id"
        )
        self.loads.write(raw_df.filter("listing_id IS NOT NULL"), batch_id)
        log.info(
            "Loaded %d snapshots as batch %d; see %s.",
            new_snapshots_df.count(),
            batch_id,
            reports_path,
        )

    def _reports(self, batch_id: int) -> str:
        return f"{self._folder}/loads/{batch_id}"

    def _number_new(self, incoming_df: DataFrame) -> DataFrame:
        """Return the snapshots not in any committed load, with IDs above the current maximum."""
        for batch_id in sorted(set(self.loads.batches()) - set(self._index.batches())):
            self._index.write(
                read_output(self._spark, self._reports(batch_id), "snapshots"), batch_id
            )
        existing_df = self._index.read()
        max_id = F.lit(existing_df.agg(F.max("snapshot_id")).first()[0] or 0).cast(
            "bigint"
        )
        # The unpartitioned windows run in one task, but only over one small row per new snapshot.
        order_columns = ["snapshot_date", "source", "source_id"]
        return incoming_df.join(existing_df, SNAPSHOT_KEY, "left_anti").withColumns(
            {
                "snapshot_id": max_id
                + F.row_number().over(Window.orderBy(*order_columns, "crawl_mode")),
                "id_range": max_id + F.rank().over(Window.orderBy(*order_columns)),
            }
        )


def _parse_file_names(files_df: DataFrame) -> DataFrame:
    """Parse the crawl mode and date from each file name; invalid names yield a null date."""
    mode, date_str = (
        F.regexp_extract("file_name", SNAPSHOT_NAME_PATTERN, group) for group in (1, 2)
    )
    return files_df.select(
        F.lit("file").alias("source"),
        F.col("file_id").alias("source_id"),
        mode.alias("crawl_mode"),
        date_str.try_cast("date").alias("snapshot_date"),
        "file_name",
    ).distinct()


def _extract_new_records(
    new_snapshots_df: DataFrame,
    harvested_df: DataFrame | None,
    files_df: DataFrame | None,
) -> DataFrame:
    """Return the numbered records of the new snapshots, skipping all other crawls and files."""

    def filter_new_sources(df: DataFrame, source: str, id_column: str) -> DataFrame:
        ids_df = new_snapshots_df.filter(F.col("source") == source).select(
            F.col("source_id").alias(id_column)
        )
        return df.join(broadcast_if_small(ids_df), id_column, "left_semi")

    snapshots_df = broadcast_if_small(new_snapshots_df)
    record_dfs = []
    if harvested_df is not None:
        crawls_df = _add_record_numbers(
            materialize(filter_new_sources(harvested_df, "crawl", "crawl_id"))
        )
        record_dfs.append(crawls_df.join(snapshots_df, SNAPSHOT_KEY))
    if files_df is not None:
        parsed_df = parse_snapshot_records(
            materialize(filter_new_sources(files_df, "file", "file_id"))
        )
        parsed_df = parsed_df.selectExpr(
            "*", "'file' AS source", "file_id AS source_id"
        )
        record_dfs.append(parsed_df.join(snapshots_df, ["source", "source_id"]))
    columns = [*new_snapshots_df.columns, "record_no", *LISTING_FIELDS]
    return reduce(DataFrame.union, [df.select(columns) for df in record_dfs])


def _add_record_numbers(harvested_df: DataFrame) -> DataFrame:
    """Add a per-crawl `record_no`, using cumulative page sizes to avoid ranking individual rows."""
    page_key = ["crawl_id", "query_ord", "page"]
    running_total = F.sum("count").over(
        Window.partitionBy("crawl_id").orderBy("query_ord", "page")
    )
    offsets_df = (
        harvested_df.groupBy(page_key)
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    return harvested_df.join(offsets_df, page_key).withColumn(
        "record_no", F.expr("before + place + 1")
    )
