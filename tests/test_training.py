"""Test model selection and the end-to-end training job."""

import csv
import json
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from resaleworks.operators.evaluation import compute_interval_offsets
from resaleworks.operators.splits import with_folds
from resaleworks.queries import evaluation, evaluation_sql
from resaleworks.schemas import MODELING_COLUMNS, TARGETS
from resaleworks.sources.tables import read_modeling_table
from tests.support import run_sql, create_table_df

# R-squared thresholds that every candidate and the best candidate must exceed, respectively.
MIN_R2_ANY_MODEL = {"price": 0.5, "shipping": 0.0}
MIN_R2_BEST_MODEL = {"price": 0.8, "shipping": 0.3}


def group_results_by_target(result_df):
    groups = dict(iter(result_df.toArrow().to_pandas().groupby("target")))
    assert list(groups) == list(TARGETS)
    return groups.items()


def test_comparison_reports_match_logged_results(spark, data):
    reports = dict(evaluation.comparison_report(spark, data).collect())
    for run_id, _, learner, sampling, _, _, rmse, mae, _ in run_sql(
        data, evaluation_sql.CANDIDATE_ERRORS
    )[1]:
        assert f"| {learner} | {sampling} | {rmse:.3f} | {mae:.3f} |" in reports[run_id]
    for run_id, _, family, _, n, mae, _ in run_sql(data, evaluation_sql.FAMILY_ERRORS)[
        1
    ]:
        assert f"| {family} | {n} | {mae:.2f} |" in reports[run_id]
    for run_id, target, learner, *_, selected_variant, _ in run_sql(
        data, evaluation_sql.FINAL_CHOICE
    )[1]:
        final_model = json.loads(reports[run_id].split("```")[1].removeprefix("json"))[
            target
        ]
        assert (final_model["learner"], final_model["kept"]) == (
            learner,
            selected_variant,
        )


def test_read_modeling_table_generates_missing_row_ids_for_csv_and_parquet(
    spark, tmp_path
):
    record = (
        'Open Box,"Korea, South",13,Locked,128.0,99.5,12.0,,0,1,,410.5,,2026-03-01\n'
    )
    (tmp_path / "sales.csv").write_text(",".join(MODELING_COLUMNS) + "\n" + record * 2)
    csv_df = read_modeling_table(spark, f"{tmp_path}/sales.csv")
    csv_df.drop("row_id").write.parquet(f"{tmp_path}/sales")
    for sales_df in (csv_df, read_modeling_table(spark, f"{tmp_path}/sales")):
        assert sales_df.dtypes == create_table_df(spark, "modeling_rows", []).dtypes
        first, second = sales_df.collect()
        assert first.row_id != second.row_id and first[1:] == second[1:]
        assert first[2:9] == ("Korea, South", "13", "Locked", 128, 99.5, 12, None)
