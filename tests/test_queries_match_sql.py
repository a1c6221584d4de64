"""Check every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from resaleworks.queries import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    market,
    market_sql,
    parsing,
    parsing_sql,
    sampling,
    sampling_sql,
    serving,
    serving_sql,
    streams,
)
from tests.support import assert_same_rows, run_sql

CASES = [
    (parsing.parse_title_model, parsing_sql.TITLE_MODELS),
    (parsing.parse_title_specs, parsing_sql.TITLE_SPECS),
    (parsing.parse_title_battery, parsing_sql.TITLE_BATTERIES),
    (parsing.flag_junk_titles, parsing_sql.JUNK_FLAGS),
    (parsing.parse_amounts, parsing_sql.AMOUNTS),
    (parsing.parse_sold_dates, parsing_sql.SOLD_DATES),
    (parsing.normalize_listing_fields, parsing_sql.NORMALIZED_FIELDS),
    (cleaning.clean_listings, cleaning_sql.CLEAN_LISTINGS),
    (cleaning.dedup_first_listing, cleaning_sql.FIRST_OCCURRENCES),
    (cleaning.clean_funnel, cleaning_sql.FUNNEL),
    (cleaning.rejected_listings, cleaning_sql.REJECTED_LISTINGS),
    (cleaning.unknown_vocabulary_values, cleaning_sql.UNKNOWN_TERMS),
    (cleaning.merge_new_snapshots, cleaning_sql.MERGE_CHANGES),
    (cleaning.profile_modeling_table, cleaning_sql.MODELING_PROFILE),
    (market.history_growth, market_sql.HISTORY_GROWTH),
    (market.family_price_trend, market_sql.FAMILY_PRICE_TREND),
    (market.asking_vs_sold_prices, market_sql.ASKING_VS_SOLD),
    (market.listing_sell_through, market_sql.SELL_THROUGH),
    (market.seller_price_effect, market_sql.SELLER_PRICE_EFFECT),
    (market.seller_history_effect, market_sql.SELLER_HISTORY_EFFECT),
    (market.shipping_by_origin, market_sql.SHIPPING_BY_ORIGIN),
    (sampling.assign_cv_folds, sampling_sql.CV_FOLDS),
    (sampling.target_bins, sampling_sql.TARGET_BINS),
    (sampling.numeric_constants, sampling_sql.NUMERIC_CONSTANTS),
    (sampling.category_inventory, sampling_sql.CATEGORY_INVENTORY),
    (sampling.feature_vectors, sampling_sql.FEATURE_VECTORS),
    (evaluation.sweep_metrics, evaluation_sql.CANDIDATE_ERRORS),
    (evaluation.sweep_pivot, evaluation_sql.RMSE_BY_SAMPLING),
    (evaluation.choose_final_model, evaluation_sql.FINAL_CHOICE),
    (evaluation.band_offsets, evaluation_sql.BAND_OFFSETS),
    (evaluation.band_coverage, evaluation_sql.BAND_COVERAGE),
    (evaluation.mae_by_family, evaluation_sql.FAMILY_ERRORS),
    (evaluation.predicted_vs_actual, evaluation_sql.CHART_POINTS),
    (serving.validate_requests, serving_sql.REQUEST_ERRORS),
    (serving.fill_request_defaults, serving_sql.REQUEST_FEATURES),
    (serving.release_constants, serving_sql.RELEASE_CONSTANTS),
    (serving.release_summary, serving_sql.RELEASE_SUMMARY),
    (serving.request_vectors, serving_sql.REQUEST_VECTORS),
    (serving.unseen_request_categories, serving_sql.UNSEEN_CATEGORIES),
    (serving.parity_replay, serving_sql.REPLAYED_CASES),
    (serving.parity_gate, serving_sql.RELEASE_VERDICTS),
    (serving.score_requests, serving_sql.PREDICTIONS_BY_REQUESTED_RELEASE),
    (serving.score_with_gated_release, serving_sql.PREDICTIONS_BY_CURRENT_RELEASE),
    (serving.appraise_active_listings, serving_sql.APPRAISALS),
    (serving.release_backtest, serving_sql.BACKTEST),
    (streams.stream_clean_ingest, cleaning_sql.CLEAN_LISTINGS),
    (streams.stream_funnel, cleaning_sql.FUNNEL_BY_DATE),
    (streams.stream_late_snapshots, cleaning_sql.FIRST_OCCURRENCES),
    (streams.stream_score_requests, serving_sql.PREDICTIONS_BY_REQUESTED_RELEASE),
    (streams.stream_request_outcomes, serving_sql.REQUEST_OUTCOMES),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data, query, sql):
    result_df = query(spark, data)
    columns, expected = run_sql(data, sql)
    assert result_df.columns == columns
    assert expected
    assert_same_rows(result_df, expected)
