"""Stream Parquet files from an input directory, and backfill that directory from a table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resaleworks.runtime import SHUFFLE_PARTITIONS, get_fixed_partition_count
from resaleworks.schemas import TABLE_SCHEMAS

BACKFILL_BATCHES = 3
# Maximum input size per micro-batch for jobs that accept rows in any order.
MAX_BATCH_BYTES = 64 << 30


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    input_path: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files recursively from `input_path` with the declared schema of `table_name`.

    Each micro-batch reads up to `batch_bytes`, but at least one file. Without a limit it reads all
    available files, so a completed write is never split across micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    limited_reader = (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    )
    return limited_reader.parquet(input_path, recursiveFileLookup=True)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process the available data and stop, or keep running at an `interval` such as '1 minute'.

    After an interruption, the last micro-batch is replayed with the same batch ID.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _configure_state_partitions(stream.sparkSession):
        return triggered_writer.start(checkpointLocation=f"{folder}/progress")


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Set the state partition count, which is fixed permanently when a query first starts."""
    original_value = spark.conf.get(SHUFFLE_PARTITIONS, None)
    spark.conf.set(SHUFFLE_PARTITIONS, get_fixed_partition_count(spark))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(SHUFFLE_PARTITIONS)


def backfill(
    df: DataFrame,
    arrival_order: Column,
    input_path: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Feed a stored table to a streaming job in similarly sized batches, running it after each.

    Batches are ordered by the numeric `arrival_order`; rows with equal values share a batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = sorted(
        set(df.agg(F.percentile_approx(arrival_order, quantiles)).first()[0] or [])
    )[:-1]
    for lower_bound, upper_bound in zip([None, *bounds], [*bounds, None]):
        batch_df = df if lower_bound is None else df.filter(arrival_order > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(arrival_order <= upper_bound)
        )
        batch_df.write.mode("append").parquet(input_path)
        start_query(input_path).awaitTermination()
