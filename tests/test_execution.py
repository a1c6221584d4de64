"""Tests for cluster execution behavior: query plans, size limits and task retries."""

import re
import time
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from resaleworks import runtime
from resaleworks.operators import cleaning
from resaleworks.plans import clean
from resaleworks.queries import harvesting, inputs, market, parsing, sampling
from resaleworks.sources.tables import replace_table
from tests.support import RULES, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffle_exchanges(plan):
    return re.findall(r"\(\d+\) Exchange\n(.*)\n(.*)", plan)


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_cleaning_uses_one_pruned_scan_and_one_pre_aggregated_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        cleaning.clean_listings(inputs.read_sold_history(spark, small_data), RULES)
    )
    assert len(find_shuffle_exchanges(plan)) == 1 and "partial_min_by" in plan
    assert "EqualTo(crawl_mode,sold)" in plan and "seller_name" not in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("digitizer") == plan.count("Plus|Max|Mini") == 1


def test_history_growth_shuffles_listings_once(spark, small_data, plan_of):
    plan = plan_of(market.history_growth(spark, small_data))
    assert sum("listing_id" in keys for _, keys in find_shuffle_exchanges(plan)) == 1
    assert "Expand" not in plan


def test_parser_reads_only_required_columns(spark, small_data, plan_of):
    plan = plan_of(parsing.parse_title_specs(spark, small_data))
    assert (
        "ReadSchema: struct<raw_id:bigint,title:string>" in plan
        and not find_shuffle_exchanges(plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        sampling.split_train_test,
        sampling.assign_cv_folds,
        sampling.approx_oversample,
        sampling.feature_vectors,
    ],
)
def test_sampling_queries_do_not_shuffle(spark, small_data, plan_of, query):
    assert not find_shuffle_exchanges(plan_of(query(spark, small_data)))


def test_large_scan_does_not_shuffle_html_column(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(runtime, "has_few_splits", lambda scan: False)
    ((columns, _),) = find_shuffle_exchanges(
        plan_of(harvesting.extract_cards(spark, small_data))
    )
    assert "html" not in columns


def test_broadcast_and_collect_enforce_row_limits(spark, plan_of):
    df = spark.range(10)
    assert "Broadcast" in plan_of(
        spark.range(5).join(runtime.broadcast_if_small(df, 10), "id")
    )
    assert "Broadcast" not in plan_of(df.join(runtime.broadcast_if_small(df, 9), "id"))
    with pytest.raises(ValueError, match="at most 9 numbers"):
        runtime.collect_bounded(df, 9, "numbers")


def test_pending_jobs_do_not_start_after_failure(spark):
    started_jobs = []

    def run_job(job_id):
        started_jobs.append(job_id)
        if job_id == 1:
            raise RuntimeError("made-up stop")
        time.sleep(1)

    with pytest.raises(RuntimeError, match="made-up stop"):
        runtime.run_concurrently(spark, run_job, range(100))
    assert len(started_jobs) < 100


def test_checkpoint_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        runtime.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "shared"})
        )
        == "shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_cluster_session({}))
    assert checkpoint_dirs == ["shared"]


def test_task_retries_do_not_inflate_funnel_counts_or_duplicate_rows(
    spark, small_data, tmp_path, monkeypatch
):
    raw_df = inputs.table(spark, small_data, "raw_listings")
    baseline = clean.clean_history(raw_df, f"{tmp_path}/a", RULES)
    monkeypatch.setattr(
        clean,
        "replace_table",
        lambda df, *args: replace_table(fail_first_task_attempt(df), *args),
    )
    retried = clean.clean_history(raw_df, f"{tmp_path}/b", RULES)
    assert retried.funnel == baseline.funnel
    assert_same_rows(retried.table, baseline.table)


@pytest.mark.parametrize(
    ("value", "count", "is_broadcast"),
    [
        ("'short'", 10, True),
        ("string(NULL)", 10, True),
        ("repeat('é', 100)", 10, False),
        ("array(repeat('x', 200))", 10, False),
        ("'short'", 21, False),
    ],
)
def test_broadcast_enforces_row_and_byte_limits(
    spark, plan_of, value, count, is_broadcast
):
    lookup_df = spark.range(count).selectExpr("id", f"{value} AS value")
    joined_df = spark.range(100).join(
        runtime.broadcast_if_small(lookup_df, 20, byte_limit=2000), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
