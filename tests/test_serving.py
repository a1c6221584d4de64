"""Test request validation, parity checks, scoring and export.

Request bodies and releases are synthetic, and many are intentionally invalid.
"""

import json
import math
from dataclasses import replace
from datetime import UTC, date, datetime

import numpy as np
import pytest
from resaleworks.operators.cleaning import clean_listings
from resaleworks.plans.end_to_end import STAGES, PricingPipeline
from resaleworks.queries import harvesting, inputs, serving, serving_sql
from resaleworks.schemas import TARGETS
from tests import brute_force
from tests.support import (
    RULES,
    collect_as_dicts,
    run_sql,
    read_table_records,
    create_table_df,
)

MINIMAL_REQUEST_FIELDS = '"condition": "Open Box", "model": "13", "storage_gb": 128, "carrier_status": "Locked"'


def body(more=""):
    return "{" + ", ".join(filter(None, [MINIMAL_REQUEST_FIELDS, more])) + "}"


def build_request_table(spark, bodies, release_ids=None):
    records = [
        {
            "request_id": i,
            "received_at": datetime(2026, 5, 1, tzinfo=UTC),
            "release_id": release_id,
            "body": payload,
        }
        for i, (payload, release_id) in enumerate(
            zip(bodies, release_ids or [None] * len(bodies))
        )
    ]
    return create_table_df(spark, "price_requests", records)


def build_release(
    release_id, day, predicted_price=100.0, expected=(100.0,), offsets=None
):
    """Build a release whose price model returns `predicted_price` for the minimal request body."""
    price_model = {
        "prep": {
            "numeric": ["sealed", "storage_gb"],
            "categorical": ["model"],
            "impute_median": [0, 128],
            "scale_mean": [0, 64],
            "scale_std": [1, 32],
            "categories": {"model": ["14", "13"]},
        },
        "regressor": {
            "intercept": math.log1p(predicted_price) - 1,
            "weights": [1000, 0.25, 9, 0.5],
        },
        "band_log_offsets": offsets,
        "parity": [{"input": {"model": "13"}, "expected": value} for value in expected],
    }
    serving_json = json.dumps({"targets": {"price": price_model}})
    return {
        "release_id": release_id,
        "trained_on": date(2026, 1, day),
        "serving_json": serving_json,
    }


def load_valid_requests(data_dir):
    columns, rows = run_sql(data_dir, serving_sql.REQUEST_FEATURES)
    return [dict(zip(columns, row)) for row in sorted(rows)]


EXPECTED_ERRORS_BY_BODY = {
    body(): [],
    f" \n{body()}\t": [],
    body(
        '"storage_gb": 2.56e2, "sealed": null, "colour": {"model": 3, "model": 4}'
    ): [],
    body('"model": "Pixel", "model": "Air", "Model": 5'): [],
    body('"model": null'): ["model"],
    body('"model": 13, "storage_gb": "128"'): ["model", "storage_gb"],
    body('"condition": "open box", "carrier_status": true'): [
        "carrier_status",
        "condition",
    ],
    body('"storage_gb": [128]'): ["storage_gb"],
    body('"location": {}, "sealed": 1'): ["location", "sealed"],
    body(
        '"seller_feedback_pct": 100, "product_stars": 0, "battery_health_pct": 50.0'
    ): [],
    body('"product_stars": 5.01, "battery_health_pct": 49.9'): [
        "battery_health_pct",
        "product_stars",
    ],
    body('"seller_feedback_pct": 1e400, "product_stars": true'): [
        "product_stars",
        "seller_feedback_pct",
    ],
    body(
        '"seller_feedback_count": 9223372036854775807, "product_ratings_count": 1.2e1'
    ): [],
    body('"seller_feedback_count": 9223372036854775808'): ["seller_feedback_count"],
    body('"seller_feedback_count": 9.223372036854775808e18'): ["seller_feedback_count"],
    body('"seller_feedback_count": 1.2345678901234567e18'): [],
    body('"seller_feedback_count": 9007199254740993.5'): ["seller_feedback_count"],
    body('"seller_feedback_count": 1e-30'): ["seller_feedback_count"],
    body('"product_ratings_count": -1'): ["product_ratings_count"],
    body('"product_ratings_count": 2.5'): ["product_ratings_count"],
    body('"location": {"a": 1, "a": 2}'): ["location"],
    body('"location": {"a": 1, "a": 2}, "location": "Japan"'): [],
    body(f'"unknown": {"7" * 1200}, "{"n" * 60_000}": 1'): [],
    body(f'"unknown": {"[" * 20_000}{"]" * 20_000}'): [],
    body(f'"unknown": {"[" * 1100}{"]" * 1099}'): ["body"],
    body(
        f'"product_stars": 4.{"0" * 1200}, "product_ratings_count": 3.{"0" * 1200}'
    ): [],
    body(f'"product_stars": {"9" * 1200}, "product_ratings_count": 3.{"0" * 1200}1'): [
        "product_ratings_count",
        "product_stars",
    ],
    "{}": ["carrier_status", "condition", "model", "storage_gb"],
    **dict.fromkeys(
        [None, "", "null", "7", '"text"', f"[{body()}]", body()[:-1]], ["body"]
    ),
    **dict.fromkeys(
        [body() + suffix for suffix in ("x", "}", "]", "{}", ",{}", ',"a":1')], ["body"]
    ),
    **dict.fromkeys(
        map(body, ['"a": NaN', "'a': 1", '"a": 01', '"a": 1,', '"a": "\t"']), ["body"]
    ),
}


@pytest.mark.parametrize(
    "query", [serving.score_with_saved_model, serving.score_with_checked_export]
)
def test_saved_models_score_every_valid_request(spark, data, query):
    predictions = query(spark, data).toArrow().to_pandas().sort_values("request_id")
    requests = load_valid_requests(data)
    assert list(predictions.request_id) == [
        request["request_id"] for request in requests
    ]
    assert (
        predictions.notna().all(axis=None)
        and (predictions.predicted_shipping_cad >= 0).all()
    )
    ridge_scores = brute_force.predict_ridge(
        brute_force.label_valid_sales(
            read_table_records(data, "modeling_rows"), "price"
        ),
        requests,
    )
    assert (
        np.corrcoef(ridge_scores, np.log1p(predictions.predicted_price_cad))[0, 1]
        >= 0.8
    )


def test_pages_to_prices_matches_reference_ridge_on_cleaned_data(spark, data):
    predictions = (
        serving.pages_to_prices(spark, data)
        .toArrow()
        .to_pandas()
        .sort_values("request_id")
    )
    sales = collect_as_dicts(harvesting.pages_to_modeling_table(spark, data))
    for target in TARGETS:
        valid_sales = brute_force.label_valid_sales(sales, target)
        expected = np.expm1(
            brute_force.predict_ridge(valid_sales, load_valid_requests(data))
        ).clip(0)
        assert np.allclose(
            predictions[f"predicted_{target}_cad"], expected, rtol=1e-9, atol=1e-9
        )
        assert set(predictions[f"{target}_rows"]) == {len(valid_sales)}


def test_pipeline_resumes_after_failure(spark, small_data, tmp_path):
    pages_df, requests_df = (
        inputs.table(spark, small_data, name)
        for name in ("search_pages", "price_requests")
    )
    failing_pipeline = PricingPipeline(
        pages_df,
        requests_df.where("boolean(raise_error('made-up stop'))"),
        str(tmp_path),
        RULES,
    )
    with pytest.raises(RuntimeError, match="needs stage clean"):
        failing_pipeline.run_stage("train")
    with pytest.raises(Exception, match="made-up stop"):
        failing_pipeline.run()
    completion_marker = (tmp_path / "receipts/train.txt").read_text()
    pipeline = PricingPipeline(pages_df, requests_df, str(tmp_path), RULES)
    assert pipeline.run().count() == len(load_valid_requests(small_data))
    assert (tmp_path / "receipts/train.txt").read_text() == completion_marker
    pipeline.run_stage("clean")
    assert [pipeline.is_finished(stage) for stage in STAGES] == [
        True,
        True,
        False,
        False,
    ]
