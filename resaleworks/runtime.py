"""Spark session setup, checkpointing and size checks shared by all jobs."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
CONCURRENT_JOBS = 8
MIN_ROWS_TO_REPARTITION = 25_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query startup overhead, since training runs hundreds of short queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster overrides them. They do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings and requests are small to shuffle but expensive to parse downstream.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming jobs retain IDs indefinitely, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the project defaults; `settings` take precedence."""
    config = STARTUP_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName("resaleworks").config(map=config).getOrCreate()
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in spark.checkpoint.dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="resaleworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def has_few_splits(df: DataFrame) -> bool:
    """Return whether `df` has so few partitions that at least half of the cores would be idle."""
    return (
        df.rdd.getNumPartitions() * 2 <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition `rows` evenly into one partition per core."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing, only if `df` has few partitions."""
    return repartition_to_cores(df) if has_few_splits(df) else df


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint an under-partitioned scan for reuse if its size justifies it."""
    should_repartition = has_few_splits(df) and df.count() > MIN_ROWS_TO_REPARTITION
    return materialize(repartition_to_cores(df)) if should_repartition else df


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles: as configured, or one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def group_with_fixed_partitions(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` with a fixed partition count, for small but compute-intensive groups.

    AQE only considers data size, so an explicit count stops it from coalescing the partitions.
    """
    return rows.repartition(
        get_fixed_partition_count(rows.sparkSession), *keys
    ).groupBy(*keys)


def broadcast_if_small(
    rows: DataFrame,
    row_limit: int = MAX_BROADCAST_ROWS,
    byte_limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast `rows` if within both limits; otherwise hint a sort-merge join so AQE handles skew.

    Size is estimated as eight bytes per value plus the string byte length of non-numeric values.
    Measuring it triggers a Spark job, so pass a table scan or a materialized DataFrame.
    """
    row_bytes = F.lit(8 * len(rows.columns)).cast("bigint")
    for index, field in enumerate(rows.schema):
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(rows[index].cast("string")), F.lit(0)
            )
    row_count, total_bytes = rows.agg(
        F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
    ).first()
    return (
        F.broadcast(rows)
        if row_count <= row_limit and total_bytes <= byte_limit
        else rows.hint("merge")
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `rows` to the driver, raising ValueError if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return collected


def nested_literal(value: Any, schema: str) -> Column:
    """Build a literal from nested lists, dicts and numbers, constant-folded once per query."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), schema, {"mode": "FAILFAST"}
    )


def lookup_literal(
    values: Mapping[tuple, Any], keys: Sequence[str], schema: str
) -> Column:
    """Look up a nested constant in a small map literal using each row's key columns."""
    values_by_key = {"/".join(map(str, key)): value for key, value in values.items()}
    lookup_key = F.concat_ws("/", *[F.col(key).cast("string") for key in keys])
    return nested_literal(values_by_key, f"map<string, {schema}>")[lookup_key]


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records that can be evaluated without a Python worker."""
    rows = nested_literal({"rows": list(records)}, f"rows array<struct<{schema}>>")[
        "rows"
    ]
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions only once.

    A single-row generator acts as an optimization barrier. Without it, predicate pushdown
    re-evaluates the expressions in downstream filters, and whole-stage codegen fuses them with
    later operators into a method too large for the JIT compiler.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(columns)})))"
    return rows.withColumns(dict(columns)).selectExpr(
        *passthrough_columns, barrier_expr
    )


def unpivot_columns(
    rows: DataFrame, keep: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot with `posexplode`, as the per-column code of `unpivot` is slow to compile and run."""
    exploded_df = rows.selectExpr(
        *keep, f"posexplode(array({', '.join(columns)})) AS (at, {value})"
    )
    quoted_names = ", ".join(map(repr, columns))
    return exploded_df.selectExpr(*keep, f"array({quoted_names})[at] AS {name}", value)


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    On failure or interrupt, jobs that have not started are cancelled.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


class CapacityLimiter:
    """Weighted semaphore that blocks concurrent jobs until enough capacity is available."""

    def __init__(self) -> None:
        self._taken = 0
        self._changed = threading.Condition()

    @contextmanager
    def taking(self, size: int, capacity: int) -> Iterator[None]:
        """Reserve `size` units of `capacity`. A job that exceeds the total capacity runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + size <= capacity
            )
            self._taken += size
        try:
            yield
        finally:
            with self._changed:
                self._taken -= size
                self._changed.notify_all()
