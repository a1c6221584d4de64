"""A Parquet table stored as numbered batches, with idempotent writes so jobs can be rerun."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.sources import documents

# Number of same-level segments that triggers compaction into one segment of the next level.
COMPACTION_FAN_IN = 4


class _BatchRange(NamedTuple):
    """The batch range of one segment: a directory holding a single batch or a compacted run."""

    first: int
    last: int
    level: int


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch, committed once Spark writes its `_SUCCESS` marker.

    An interrupted write leaves earlier batches readable, and a batch that is written again is
    stored only once.

    If `keys` is set, batches are also compacted into progressively larger runs sorted by those
    keys. Both the directories opened per read and the rewrites per row then grow logarithmically
    with the batch count. With `upserts`, a run keeps only the latest row per key. Segments that
    have been compacted are skipped by `read` but are not deleted.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    upserts: bool = False

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = documents.glob_paths(self.spark, f"{self.folder}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", path)[1]) for path in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return documents.exists(self.spark, f"{self._batch_path(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt.

        A committed batch is left unchanged. The DataFrame is still evaluated, because a stream
        that replays a batch commits its state only when the rows are computed.
        """
        writer = df.write.mode("overwrite")
        if self.has(batch_id):
            writer.format("noop").save()
        else:
            writer.parquet(self._batch_path(batch_id))
        if self.keys:
            self._compact()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch."""
        return self.spark.read.schema(self.schema).parquet(self._batch_path(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those with IDs below `before`, with a `batch` column."""
        if before is None:
            return self._read(self._parts())
        earlier_segments = [
            segment for segment in self._parts() if segment.first < before
        ]
        return self._read(earlier_segments).filter(F.col("batch") < before)

    def latest(self) -> DataFrame:
        """Return the latest row for each key, treating the batches as a sequence of upserts."""
        return self._last_of_each_key(self.read()).drop("batch")

    def _last_of_each_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest_values = F.max_by(F.struct(*value_columns), "batch").alias("newest")
        return df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")

    def _parts(self) -> list[_BatchRange]:
        """Return the fewest committed segments that cover every batch exactly once, in order."""
        markers = documents.glob_paths(self.spark, f"{self.folder}/_runs/*/_SUCCESS")
        candidates = [
            _BatchRange(*map(int, path.split("/")[-2].split("-"))) for path in markers
        ]
        candidates += [
            _BatchRange(batch_id, batch_id, 0) for batch_id in self.batches()
        ]
        segments = []
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _compact(self) -> None:
        while segments := self._parts():
            level = segments[-1].level
            to_merge = list(
                takewhile(lambda segment: segment.level == level, reversed(segments))
            )
            if len(to_merge) < COMPACTION_FAN_IN:
                return
            df = self._read(to_merge)
            df = self._last_of_each_key(df) if self.upserts else df
            run_path = self._run_path(
                _BatchRange(to_merge[-1].first, to_merge[0].last, level + 1)
            )
            if documents.exists(self.spark, run_path):
                # Left by an interrupted compaction; the next batch compacts a wider range instead.
                return
            df.orderBy(*self.keys).write.parquet(run_path)

    def _read(self, segments: Sequence[_BatchRange]) -> DataFrame:
        schema, dfs = f"{self.schema}, batch bigint", []
        if run_paths := [self._run_path(s) for s in segments if s.level]:
            dfs.append(self.spark.read.schema(schema).parquet(*run_paths))
        if batch_paths := [self._batch_path(s.first) for s in segments if not s.level]:
            reader = self.spark.read.schema(schema).option("basePath", self.folder)
            dfs.append(reader.parquet(*batch_paths))
        if not dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        return reduce(DataFrame.union, dfs)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _run_path(self, run: _BatchRange) -> str:
        return f"{self.folder}/_runs/{run.first}-{run.last}-{run.level}"
