"""Streaming jobs that process incoming price requests.

A request may be redelivered arbitrarily late, so no watermark is set and request IDs stay in the
state store indefinitely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from resaleworks.operators.releases import Releases
from resaleworks.operators.requests import daily_outcomes, rejected, validate
from resaleworks.operators.scoring import answer_by_own_release
from resaleworks.runtime import materialize
from resaleworks.schemas import TABLE_SCHEMAS
from resaleworks.sources.batches import BatchTable
from resaleworks.streaming.inbox import (
    MAX_BATCH_BYTES,
    read_file_stream,
    start_foreach_batch,
)
from resaleworks.vocabulary import Vocabulary


class RequestScorer:
    """Scores each request once with the release it was sent to, and quarantines invalid ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        releases: Releases,
        vocabulary: Vocabulary,
    ):
        releases.require_a_model()
        self._spark = spark
        self._folder = folder
        self._releases = releases
        self._vocabulary = vocabulary
        self._answers = BatchTable(
            spark,
            f"{folder}/answers",
            """request_id bigint, status string, predicted_price_cad double,
               price_range_cad array<double>, predicted_shipping_cad double,
               shipping_range_cad array<double>, trained_on date""",
            keys=["request_id"],
        )
        self._quarantine = BatchTable(
            spark,
            f"{folder}/rejected_requests",
            f"{TABLE_SCHEMAS['price_requests']}, errors array<string>",
            keys=["request_id"],
        )

    def start(
        self,
        input_path: str,
        every: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a query that scores the requests arriving in `input_path`."""
        requests = _read_deduplicated_requests(self._spark, input_path, batch_bytes)
        return start_foreach_batch(requests, self.handle, self._folder, every)

    def answers(self) -> DataFrame:
        """Return all responses written so far."""
        return self._answers.read().drop("batch")

    def quarantine(self) -> DataFrame:
        """Return all requests rejected so far, with their bodies and validation errors."""
        return self._quarantine.read().drop("batch")

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        """Validate and score one micro-batch of new requests idempotently."""
        validated_df = materialize(validate(requests, self._vocabulary))
        self._answers.write(
            answer_by_own_release(validated_df, self._releases), batch_id
        )
        self._quarantine.write(rejected(validated_df), batch_id)


class OutcomeCounter:
    """Maintains daily counts of accepted requests and each error type to detect broken clients."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary: Vocabulary):
        self._spark = spark
        self._folder = folder
        self._vocabulary = vocabulary
        self._counts = BatchTable(
            spark,
            f"{folder}/outcomes",
            "day date, outcome string, requests bigint",
            keys=["day", "outcome"],
            upserts=True,
        )

    def start(
        self,
        input_path: str,
        every: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a query that upserts the changed counts as requests arrive in `input_path`."""
        requests = _read_deduplicated_requests(self._spark, input_path, batch_bytes)
        counts = daily_outcomes(validate(requests, self._vocabulary))
        return start_foreach_batch(
            counts, self._counts.write, self._folder, every, "update"
        )

    def counts(self) -> DataFrame:
        """Return the current count for each day and outcome."""
        return self._counts.latest()


def _read_deduplicated_requests(
    spark: SparkSession, input_path: str, batch_bytes: int
) -> DataFrame:
    """Read the request stream, keeping only the first occurrence of each request ID.

    Streaming `dropDuplicates` has no map-side step, so a client that keeps resending one request
    would skew the shuffle onto one task. Deduplicating each Arrow batch first prevents that.
    """
    requests = read_file_stream(spark, "price_requests", input_path, batch_bytes)
    return requests.mapInArrow(
        _deduplicate_within_batches, requests.schema
    ).dropDuplicates(["request_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
