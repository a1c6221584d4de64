"""Helpers for limiting Python worker memory and the disk usage of long-running jobs."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from resaleworks.runtime import materialize

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batch_size(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Split batches to roughly `BATCH_BYTES` or less; an oversized row gets its own batch."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 1.25 * BATCH_BYTES:
            yield from limit_batch_size(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to `BATCH_BYTES` unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


def arrow_type(schema: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(schema))


def map_arrow_batches(
    column: Column, func: Callable[[pa.Array], pa.Array | list], schema: str
) -> Column:
    """Apply `func` to a column in size-limited Arrow batches; it must return one result per row."""
    set_default_arrow_batch_size(SparkSession.active())
    result_type = arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in limit_batch_size(batches):
            yield pa.array(func(batch), result_type)

    return F.arrow_udf(run, schema)(column)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting at creation, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
