"""Test exact and approximate quantiles and cut points; low task limits force hot-key handling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from resaleworks.operators.quantiles import compute_cut_points, compute_exact_quantiles
from resaleworks.queries import evaluation, sampling
from resaleworks.schemas import NUMERICS, TARGETS
from tests import brute_force
from tests.support import read_table_records

QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "p10": 0.1,
    "median": 0.5,
    "p90": 0.9,
    "highest": 1.0,
}


@pytest.mark.parametrize("values_per_task", [20, 1000, 100_000])
def test_quantiles_are_exact_across_group_sizes_and_distributions(
    spark, values_per_task
):
    rng = np.random.default_rng(5)
    groups = {
        "hot": rng.lognormal(0, 3, 60_000),
        "narrow": 1e9 + rng.random(9000) * 1e-3,
        "half ties": np.concatenate([np.zeros(5000), rng.random(5000)]),
        "tied middle": np.concatenate([np.zeros(20_000), rng.normal(size=3001)]),
        "stepped": rng.integers(0, 40, 7000).astype(float),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([-2.5]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    df = spark.createDataFrame(pdf).union(
        spark.sql("SELECT 'hot', NULL FROM range(9000)")
    )
    quantile_specs = {name: ("value", q) for name, q in QUANTILE_PROBABILITIES.items()}
    actual = compute_exact_quantiles(
        df, ["name"], quantile_specs, values_per_task=values_per_task
    )
    actual = {name: quantiles for name, *quantiles in actual.collect()}
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(QUANTILE_PROBABILITIES.values())), rel=1e-13
        )


@pytest.mark.parametrize("values_per_task", [20, 100_000])
def test_cut_points_preserve_bigint_precision(spark, values_per_task):
    ids_df = spark.range(2**60, 2**60 + 90_000, 3).withColumn("name", F.lit("all"))
    cuts = {0.2: lambda size: F.ceil(size / 5), 1.0: lambda size: size}
    result_df = compute_cut_points(ids_df, ["name"], F.col("id"), cuts, values_per_task)
    assert result_df.first().cuts == [2**60 + 3 * 5999, 2**60 + 3 * 29_999]


def test_approx_medians_are_within_rank_tolerance(spark, data):
    sales = read_table_records(data, "modeling_rows")
    estimates = sampling.approx_impute_medians(spark, data).collect()
    assert len(estimates) == len(TARGETS) * len(NUMERICS)
    for target, feature, n, median in estimates:
        column = [row[feature] for row in brute_force.label_valid_sales(sales, target)]
        values = sorted(filter(brute_force.is_present, column))
        assert n == len(values)
        assert (
            values[math.floor(0.499 * (n - 1))]
            <= median
            <= values[math.ceil(0.501 * (n - 1))]
        )


def test_approx_interval_offsets_are_within_rank_tolerance(spark, data):
    rows = pd.DataFrame(read_table_records(data, "tuned_predictions")).drop_duplicates()
    rows = rows[
        (rows.split == "oof") & np.isfinite(rows.predicted) & (rows.actual >= 0)
    ]
    residuals = np.log1p(rows.actual) - np.log1p(rows.predicted.clip(lower=0))
    groups = residuals.groupby([rows.run_id, rows.target])
    estimates = evaluation.approx_band_offsets(spark, data).collect()
    assert len(estimates) == len(groups)
    for run_id, target, n, *offsets in estimates:
        values = np.sort(groups.get_group((run_id, target)))
        assert n == len(values)
        for q, offset in zip((0.1, 0.9), offsets):
            ranks = np.clip(
                [math.floor((q - 0.001) * n - 1), math.ceil((q + 0.001) * n)], 0, n - 1
            )
            assert values[ranks[0]] - 1e-12 <= offset <= values[ranks[1]] + 1e-12
