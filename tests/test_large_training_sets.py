"""Tests for how learners partition large training sets and limit concurrent fits."""

import time
from dataclasses import replace
from types import SimpleNamespace

import pytest

from resaleworks.learners import boosted, fitting, forest, network
from resaleworks.learners.base import TrainingSets
from resaleworks.learners.catalog import Candidate
from resaleworks.operators.splits import build_labelled_examples
from resaleworks.runtime import run_concurrently
from tests.support import generate_sales, create_table_df

NUM_SALES = 200


@pytest.fixture(scope="module")
def sets(spark):
    examples_df = build_labelled_examples(
        create_table_df(spark, "modeling_rows", generate_sales(NUM_SALES))
    )
    return TrainingSets.of(examples_df.filter("target = 'price'"))


def override_row_count(training_sets, row_count):
    """Return a copy with the same data that learners partition as if it had `row_count` rows."""
    prep = replace(training_sets.preprocessing["price",], rows=row_count)
    return replace(training_sets, preprocessing={("price",): prep})


@pytest.mark.parametrize(
    ("rows", "tasks"), [(48_000, 4), (480_000, 8), (4_800_000, 12)]
)
def test_network_shard_count_scales_sublinearly_with_rows(
    sets, monkeypatch, rows, tasks
):
    original_summed, layouts = network._summed, set()

    def spy_summed(shards, shard_fn):
        layouts.add(
            (shards.tasks, shards.rows.rdd.getNumPartitions(), shards.rows.count())
        )
        return original_summed(shards, shard_fn)

    monkeypatch.setattr(network, "_summed", spy_summed)
    fitting.fit_candidates(
        override_row_count(sets, rows), {"price": [Candidate.of("neural_net", 1)]}
    )
    assert layouts == {(tasks, tasks, NUM_SALES)}


@pytest.mark.parametrize(
    ("rows", "tasks"), [(48_000, 4), (480_000, 8), (4_800_000, 12)]
)
def test_boosting_limits_partition_count_for_large_sets(sets, rows, tasks):
    vectors_df = Candidate.of("boosted").family.prepare(override_row_count(sets, rows))[
        "price",
    ]
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (tasks, NUM_SALES)


@pytest.mark.parametrize(
    ("rows", "at_once"), [(320_000, 4), (2_400_000, 2), (30_000_000, 1)]
)
def test_boosting_limits_concurrent_fits_to_cluster_cache_capacity(
    spark, sets, monkeypatch, rows, at_once
):
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, vectors_df):
        active_fits.append(estimator)
        time.sleep(1)
        concurrency_samples.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(boosted.GBTRegressor, "fit", fake_fit)
    vectors_df = boosted.prepare(sets)["price",]
    prep = override_row_count(sets, rows).preprocessing["price",]
    run_concurrently(
        spark,
        lambda rounds: boosted.fit(vectors_df, prep, rounds, 0.1, 5),
        [1, 2, 3, 4],
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (4, at_once)


@pytest.mark.parametrize(
    ("rows", "depth", "tasks", "checkpoint_rounds"),
    [(480_000, 5, 8, 10), (480_000, 8, 2, 5), (4_800_000, 8, 12, 5)],
)
def test_boosting_fits_deep_trees_on_all_rows_in_larger_partitions(
    sets, monkeypatch, rows, depth, tasks, checkpoint_rounds
):
    original_fit = boosted.GBTRegressor.fit
    fit_calls = []

    def collect_sorted_rows(vectors_df):
        return sorted((row.label, *row.vector) for row in vectors_df.collect())

    def spy_fit(estimator, vectors_df):
        fit_settings = (
            vectors_df.rdd.getNumPartitions(),
            estimator.getCheckpointInterval(),
        )
        fit_calls.append((*fit_settings, collect_sorted_rows(vectors_df)))
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(boosted.GBTRegressor, "fit", spy_fit)
    large_sets = override_row_count(sets, rows)
    vectors_df = boosted.prepare(large_sets)["price",]
    boosted.fit(vectors_df, large_sets.preprocessing["price",], 1, 0.1, depth)
    assert fit_calls == [(tasks, checkpoint_rounds, collect_sorted_rows(vectors_df))]


def test_hyperparameter_search_starts_longest_fits_first(sets, monkeypatch):
    start_order = []

    def fake_fit(vectors_df, prep, rounds, depth, **kwargs):
        start_order.append((rounds, depth))
        return rounds, depth

    monkeypatch.setattr("resaleworks.runtime.CONCURRENT_JOBS", 1)
    monkeypatch.setattr(boosted, "fit", fake_fit)
    hyperparams = [(400, 4), (200, 5), (800, 7), (400, 7)]
    candidates = [
        Candidate.of("boosted", rounds=rounds, depth=depth)
        for rounds, depth in hyperparams
    ]
    fits = fitting.fit_candidates(sets, {"price": candidates})
    assert start_order == [(800, 7), (400, 7), (400, 4), (200, 5)]
    assert [(fit.candidate, fit.model) for fit in fits] == list(
        zip(candidates, hyperparams)
    )


@pytest.mark.parametrize(
    ("rows", "tasks"), [(48_000, 1), (480_000, 2), (4_800_000, 12)]
)
def test_forest_limits_partition_count_and_keeps_all_rows(sets, rows, tasks):
    vectors_df = forest.prepare(override_row_count(sets, rows))["price",]
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (tasks, NUM_SALES)


@pytest.mark.parametrize(
    ("rows", "depth", "sizes"),
    [
        (48_000, None, [3]),
        (480_000, None, [2, 1]),
        (4_800_000, None, [1] * 3),
        (4_800_000, 3, [3]),
    ],
)
def test_forest_fits_larger_trees_in_smaller_groups(sets, rows, depth, sizes):
    vectors_df = forest.prepare(sets)["price",]
    prep = override_row_count(sets, rows).preprocessing["price",]
    model = forest.fit(vectors_df, prep, trees=3, group_trees=25, depth=depth)
    groups = [forest.RandomForestRegressionModel.load(path) for path in model.groups]
    assert [group.getNumTrees for group in groups] == sizes
    # Trees differ only by bootstrap sample, so bootstrapping must apply to single-tree groups too.
    tree_structures = {
        tree.toDebugString.partition("\n")[2]
        for group in groups
        for tree in group.trees
    }
    assert len(tree_structures) == 3


@pytest.mark.parametrize(
    ("rows", "at_once"), [(48_000, 12), (1_250_000, 8), (4_800_000, 2)]
)
def test_forest_fits_share_one_concurrency_limit(
    spark, sets, monkeypatch, rows, at_once
):
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, vectors_df):
        active_fits.append(estimator)
        time.sleep(at_once / 3)
        concurrency_samples.append(len(active_fits))
        return SimpleNamespace(save=lambda path: active_fits.remove(estimator))

    monkeypatch.setattr(forest.RandomForestRegressor, "fit", fake_fit)
    vectors_df = forest.prepare(sets)["price",]
    prep = override_row_count(sets, rows).preprocessing["price",]
    run_concurrently(
        spark,
        lambda num_trees: forest.fit(vectors_df, prep, num_trees, group_trees=1),
        [4, 4, 4],
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (12, at_once)
