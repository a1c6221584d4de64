"""Test ridge against full-matrix least squares, and the other learners on holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from resaleworks.functions.vectors import dense_vector
from resaleworks.learners import fitting, network, ridge
from resaleworks.learners.base import TrainingSets
from resaleworks.learners.boosted import with_feature_vector
from resaleworks.learners.catalog import LEARNERS, Candidate, sample_candidates
from resaleworks.operators.features import compute_numeric_stats
from resaleworks.operators.splits import build_labelled_examples, with_folds, with_split
from resaleworks.runtime import materialize
from resaleworks.schemas import TABLE_SCHEMAS, TARGETS
from resaleworks.sources.models import ModelSet
from tests import brute_force
from tests.support import (
    assert_same_rows,
    generate_sales,
    read_table_records,
    create_table_df,
)

# Maximum log-scale test error, relative to a baseline that predicts the mean.
MAX_RELATIVE_ERROR = {"price": 0.5, "shipping": 0.8}


@pytest.fixture(scope="module")
def usable(data):
    sales = sorted(
        read_table_records(data, "modeling_rows"), key=lambda sale: sale["row_id"]
    )
    return {target: brute_force.label_valid_sales(sales, target) for target in TARGETS}


def group_by_target(predictions_df):
    return predictions_df.toArrow().to_pandas().sort_values("row_id").groupby("target")


def assert_error_within_threshold(target, rows, valid_sales):
    assert list(rows.row_id) == [sale["row_id"] for sale in valid_sales[target]]
    assert np.isfinite(rows.predicted).all()
    actual = np.log1p(rows.actual)
    is_test = rows.split == "test"
    error = np.linalg.norm((np.log1p(rows.predicted) - actual)[is_test])
    assert error <= MAX_RELATIVE_ERROR[target] * np.linalg.norm(
        actual[is_test] - actual[~is_test].mean()
    )


def predict_out_of_fold_prices(sales, alpha=1.0):
    folds = [list(fold) for fold in np.array_split(np.array(sales), 3)]
    train_sets = [sum(folds[:i] + folds[i + 1 :], []) for i in range(3)]
    return [
        np.expm1(brute_force.predict_ridge(train, fold, alpha))
        for train, fold in zip(train_sets, folds)
    ]


def build_price_examples(spark, sales):
    return build_labelled_examples(
        create_table_df(spark, "modeling_rows", sales)
    ).where("target = 'price'")


def test_random_forest_trees_vary_in_bootstrap_sample_and_root_split(spark):
    # Prices are pure noise, so no root split is better than any other.
    noise = np.random.default_rng(1).uniform(20, 4000, 300).tolist()
    sales = [
        sale | {"price_cad": price} for sale, price in zip(generate_sales(300), noise)
    ]
    candidates = {
        "price": [Candidate.of("random_forest", trees=9, group_trees=2, depth=4)]
    }
    examples_df = build_price_examples(spark, sales)
    (fit,) = fitting.fit_candidates(TrainingSets.of(examples_df), candidates)
    forests = [RandomForestRegressionModel.load(path) for path in fit.model.groups]
    trees = [tree for forest in forests for tree in forest.trees]
    descriptions = [tree.toDebugString.splitlines()[1:] for tree in trees]
    assert len(set(map(tuple, descriptions))) == 9
    assert len({lines[0] for lines in descriptions}) >= 5
    nodes_df = spark.read.parquet(*[f"{path}/data" for path in fit.model.groups])
    weights = (
        nodes_df.where("nodeData.id = 0")
        .selectExpr("nodeData.impurityStats[0]")
        .collect()
    )
    assert all(240 < weight < 360 for (weight,) in weights) and len(set(weights)) > 1
    for row in with_feature_vector(
        fit.model.transform(examples_df), fit.model.prep
    ).take(3):
        assert row.score == pytest.approx(
            np.mean([tree.predict(row.vector) for tree in trees])
        )


def test_training_handles_high_cardinality_locations(spark):
    sales = [
        sale | {"location": f"town {n}"}
        for n, sale in enumerate(generate_sales(10_000))
    ]
    sales_df = spark.createDataFrame(sales, TABLE_SCHEMAS["modeling_rows"])
    examples_df = materialize(
        build_labelled_examples(sales_df).where("target = 'price'")
    )
    training_sets = TrainingSets.of(examples_df)
    prep = training_sets.preprocessing["price",]
    assert (
        len(prep.encode(examples_df).select(dense_vector()).first()[0])
        == prep.width
        > 10_000
    )
    assert len(ridge.prepare(training_sets)["price",].cross) < 30
    candidates = {"price": [Candidate.of("ridge"), Candidate.of("boosted", 2)]}
    fits = fitting.fit_candidates(training_sets, candidates)
    assert all(metrics.r2 > 0.8 for metrics in fitting.evaluate_fits(examples_df, fits))
    # Each location has one sale, so at the optimum its residual is alpha times its coefficient.
    location_indices = prep.encoder()["location"]
    for row in fits[0].model.transform(examples_df).take(20):
        weight = fits[0].model.weights[location_indices[row.location]]
        assert math.log1p(row.label) - row.score == pytest.approx(weight, abs=1e-9)


def test_random_forest_predictions_stay_in_label_range_when_trees_agree(spark):
    prices = {"Locked": 20.0, "Unlocked": 4000.0}
    sales = [
        sale | {"price_cad": prices[sale["carrier_status"]]}
        for sale in generate_sales(80)
    ]
    examples_df = build_labelled_examples(
        create_table_df(spark, "modeling_rows", sales)
    ).where("target = 'price'")
    candidates = {"price": [Candidate.of("random_forest", 30)]}
    fits = fitting.fit_candidates(TrainingSets.of(examples_df), candidates)
    for row in fitting.predict_with_fits(examples_df, fits).collect():
        assert row.predicted == pytest.approx(row.actual, rel=1e-9)
        assert 20 <= row.predicted <= 4000


def test_multi_stage_aggregation_yields_same_network_weights(spark, monkeypatch):
    training_sets = TrainingSets.of(build_price_examples(spark, generate_sales(200)))
    candidates = {"price": [Candidate.of("neural_net", 2, shard_rows=40)]}
    (single_stage_fit,) = fitting.fit_candidates(training_sets, candidates)
    monkeypatch.setattr(network, "MAX_RESULTS", 2)
    (multi_stage_fit,) = fitting.fit_candidates(training_sets, candidates)
    assert np.allclose(
        multi_stage_fit.model.weights, single_stage_fit.model.weights, atol=1e-6
    )


@pytest.mark.parametrize("learner", ["ridge", "boosted", "random_forest", "neural_net"])
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, learner):
    sales = generate_sales(150)
    examples_df = build_labelled_examples(
        create_table_df(spark, "modeling_rows", sales)
    ).where("target = 'price'")
    (candidate,) = sample_candidates(learner, draws=1, round_limit=3)
    (fit,) = fitting.fit_candidates(
        TrainingSets.of(examples_df), {"price": [candidate]}
    )
    ModelSet({"price": fit.model}, {}).save(spark, str(tmp_path))
    edge_cases = [
        sales[0] | {"row_id": -1, "location": "Atlantis", "product_stars": None},
        sales[0]
        | {
            "row_id": -2,
            "location": None,
            "product_stars": fit.model.prep.impute_median[3],
        },
    ]
    input_df = create_table_df(spark, "modeling_rows", sales[20:] + edge_cases)
    scores = (
        ModelSet.load(spark, str(tmp_path))
        .score(input_df, "price")
        .select("row_id", "score")
        .collect()
    )
    assert_same_rows(
        fit.model.transform(input_df).select("row_id", "score"), scores, tolerance=1e-14
    )
    assert dict(scores)[-1] == pytest.approx(dict(scores)[-2], rel=1e-14)


def test_preprocessor_encodes_unseen_category_as_zeros(spark):
    sales = generate_sales(40)
    prep = TrainingSets.of(
        build_labelled_examples(create_table_df(spark, "modeling_rows", sales))
    ).preprocessing[
        "price",
    ]
    input_df = create_table_df(
        spark, "modeling_rows", [sales[0], sales[0] | {"location": "Atlantis"}]
    )
    seen, unseen = (
        np.array(row[0])
        for row in prep.encode(input_df).select(dense_vector()).collect()
    )
    assert len(seen) == len(unseen) == prep.width
    assert (seen[7:].sum(), unseen[7:].sum(), np.abs(seen - unseen).sum()) == (4, 3, 1)


def test_numeric_stats_handle_all_missing_single_value_and_constant_columns(spark):
    overrides = {
        "product_stars": math.nan,
        "battery_health_pct": None,
        "seller_feedback_pct": 0.1,
    }
    sales = [sale | overrides for sale in generate_sales(3)]
    sales[0]["battery_health_pct"] = 88.0
    stats_df = compute_numeric_stats(
        build_labelled_examples(create_table_df(spark, "modeling_rows", sales))
    ).drop("rows")
    stats = {
        row.feature: row[2:] for row in stats_df.where("target = 'price'").collect()
    }
    assert stats["product_stars"] == (3, 0, 0, 1, None)
    assert stats["battery_health_pct"] == (2, 88, 88, 1, None)
    assert stats["seller_feedback_pct"] == (0, 0.1, 0.1, 1, 0)


@pytest.mark.parametrize("learner", LEARNERS)
def test_sampled_candidates_are_unique_and_deterministic(learner):
    candidates = sample_candidates(learner, 15)
    assert candidates == sample_candidates(learner, 15)
    assert (
        not pd.Series([str(candidate.settings) for candidate in candidates])
        .duplicated()
        .any()
    )
