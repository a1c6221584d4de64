"""Test streaming job recovery from a failure between the output write and the checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from resaleworks.queries import cleaning_sql, inputs, serving_sql
from resaleworks.sources.batches import BatchTable
from resaleworks.streaming.requests import OutcomeCounter, RequestScorer
from resaleworks.streaming.snapshots import FirstOccurrenceTracker, SnapshotCleaner
from resaleworks.vocabulary import DEFAULT_VOCABULARY
from tests.support import RULES, assert_same_rows, run_sql


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a helper that runs a job after appending each input batch.

    The second micro-batch fails once, immediately after its first write.
    """
    original_write = BatchTable.write
    batch_ids_to_fail = [1]

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id in batch_ids_to_fail:
            batch_ids_to_fail.remove(batch_id)
            raise RuntimeError("made-up stop")

    def run_batches(job, batches):
        input_dir = f"{tmp_path}/inbox"
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(input_dir)
            if batch_id in batch_ids_to_fail:
                with pytest.raises(StreamingQueryException, match="made-up stop"):
                    job.start(input_dir).awaitTermination()
            job.start(input_dir).awaitTermination()
        return job

    monkeypatch.setattr(BatchTable, "write", write_then_fail)
    return run_batches


@pytest.fixture
def overlapping_requests(spark, small_data):
    """Return three batches, unordered by event time, with each request appearing in two."""
    requests_df = inputs.table(spark, small_data, "price_requests")
    return [requests_df.filter(F.col("request_id") % 3 != i) for i in range(3)]


def test_snapshot_cleaner_recovers_from_failure(spark, small_data, tmp_path, deliver):
    raw_df = inputs.table(spark, small_data, "raw_listings")
    periods = [
        "< '2026-01-01'",
        "BETWEEN '2026-01-01' AND '2026-05-01'",
        "> '2026-05-01'",
    ]
    batches = [raw_df.filter(f"snapshot_date {period}") for period in periods]
    cleaner = deliver(SnapshotCleaner(spark, str(tmp_path), RULES), batches)
    assert_same_rows(
        cleaner.table(), run_sql(small_data, cleaning_sql.CLEAN_LISTINGS)[1]
    )
    assert_same_rows(
        cleaner.funnel().drop("batch"),
        run_sql(small_data, cleaning_sql.FUNNEL_BY_DATE)[1],
    )
    assert {row.batch for row in cleaner.funnel().collect()} == {0, 1, 2}


def test_first_occurrence_tracker_recovers_from_failure(
    spark, small_data, tmp_path, deliver
):
    raw_df = inputs.table(spark, small_data, "raw_listings")
    batches = [raw_df.filter(F.col("raw_id") % 3 == i) for i in range(3)]
    tracker = deliver(FirstOccurrenceTracker(spark, str(tmp_path)), batches)
    assert_same_rows(
        tracker.table(), run_sql(small_data, cleaning_sql.FIRST_OCCURRENCES)[1]
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, small_data, tmp_path):
    raw_df = inputs.table(spark, small_data, "raw_listings")
    input_dir = f"{tmp_path}/inbox"
    raw_df.repartition(3).write.parquet(input_dir)
    tracker = FirstOccurrenceTracker(spark, str(tmp_path))
    query = tracker.start(input_dir, batch_bytes=1)
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_same_rows(
        tracker.table(), run_sql(small_data, cleaning_sql.FIRST_OCCURRENCES)[1]
    )


def test_running_query_picks_up_new_files(spark, small_data, tmp_path):
    raw_df = inputs.table(spark, small_data, "raw_listings")
    input_dir = f"{tmp_path}/inbox"
    tracker = FirstOccurrenceTracker(spark, str(tmp_path))
    raw_df.filter("raw_id % 2 = 1").write.parquet(input_dir)
    query = tracker.start(input_dir, every="200 milliseconds")
    try:
        query.processAllAvailable()
        raw_df.filter("raw_id % 2 = 0").write.mode("append").parquet(input_dir)
        # Wait twice: the first call may return after a trigger that listed files before the append.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        tracker.table(), run_sql(small_data, cleaning_sql.FIRST_OCCURRENCES)[1]
    )


def test_request_scorer_recovers_from_failure(
    spark, small_data, tmp_path, deliver, overlapping_requests
):
    releases = inputs.releases(spark, small_data)
    scorer = deliver(
        RequestScorer(spark, str(tmp_path), releases, DEFAULT_VOCABULARY),
        overlapping_requests,
    )
    assert_same_rows(
        scorer.answers(),
        run_sql(small_data, serving_sql.PREDICTIONS_BY_REQUESTED_RELEASE)[1],
    )
    _, validation_rows = run_sql(small_data, serving_sql.REQUEST_ERRORS)
    expected = [
        (request_id, errors)
        for request_id, accepted, errors in validation_rows
        if not accepted
    ]
    assert_same_rows(scorer.quarantine().select("request_id", "errors"), expected)


def test_outcome_counter_recovers_from_failure(
    spark, small_data, tmp_path, deliver, overlapping_requests
):
    counter = deliver(
        OutcomeCounter(spark, str(tmp_path), DEFAULT_VOCABULARY), overlapping_requests
    )
    assert_same_rows(
        counter.counts(), run_sql(small_data, serving_sql.REQUEST_OUTCOMES)[1]
    )
