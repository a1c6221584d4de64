"""Shared test helpers. All rows generated here are synthetic."""

import math
import random
from datetime import UTC, date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from resaleworks.operators.cleaning import CleaningRules
from resaleworks.runtime import create_small_df
from resaleworks.schemas import TABLE_SCHEMAS
from resaleworks.vocabulary import DEFAULT_VOCABULARY

RULES = CleaningRules(DEFAULT_VOCABULARY, datetime(2026, 10, 1, 12))


def run_sql(data_dir, sql, **table_overrides):
    """Run a DuckDB query and return its column names and rows.

    Tables are read from `data_dir` unless `table_overrides` supplies their records.
    """
    with duckdb.connect() as connection:
        for table_name, records in table_overrides.items():
            connection.register(table_name, pa.Table.from_pylist(records))
        for table_name in TABLE_SCHEMAS.keys() - table_overrides.keys():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_table_records(data_dir, table_name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_table_df(spark, table_name, records):
    """Create a DataFrame from records using the table's declared schema."""
    return create_small_df(spark, records, TABLE_SCHEMAS[table_name])


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two row collections match, ignoring order; floats may differ by `tolerance`."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"


def _sorted_tuples(rows):
    rows = collect_as_dicts(rows) if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(
        tuples,
        key=lambda row: [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row],
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def make_raw_listing(raw_id, listing_id=None, day=1, **overrides):
    """Build a raw listing record with a snapshot date on the given day of March 2026.

    The record passes cleaning unless `overrides` make it invalid.
    """
    return {
        "raw_id": raw_id,
        "snapshot_id": day,
        "crawl_mode": "sold",
        "snapshot_date": date(2026, 3, day),
        "loaded_at": datetime(2026, 3, day, 20, tzinfo=UTC),
        "listing_id": listing_id or f"listing-{raw_id}",
        "title": "iPhone 14 Pro 256GB Purple Unlocked",
        "condition": "Open Box",
        "price": "C $612.50",
        "shipping": "+C $18.25 shipping",
        "seller_name": "corner-shop",
        "seller_feedback_pct": "98.7",
        "seller_feedback_count": "431",
        "sold_date": "27 Feb 2026",
        "page": 1,
    } | overrides


def generate_sales(num_rows, seed=1):
    """Generate modeling rows with skewed prices and frequent free shipping.

    Includes nulls, NaNs and rows that are duplicates apart from `row_id`.
    """
    rng = random.Random(seed)
    sales = []
    for i in range(num_rows):
        generation = rng.randint(11, 16)
        is_international = rng.random() < 0.6
        sale = {
            "condition": rng.choice(["Pre-Owned", "Open Box", "Brand New"]),
            "location": (
                rng.choice(["Japan", "japan", ""]) if is_international else "Canada"
            ),
            "model": str(generation),
            "carrier_status": rng.choice(["Locked", "Unlocked"]),
            "storage_gb": rng.choice([64.0, 128.0, 256.0]),
            "seller_feedback_pct": round(rng.uniform(90, 100), 1),
            "seller_feedback_count": int(rng.lognormvariate(5, 2)),
            "product_stars": rng.choice([None, math.nan, 4.0, 4.5, 5.0]),
            "product_ratings_count": rng.randint(0, 40),
            "sealed": int(rng.random() < 0.1),
            "battery_health_pct": rng.choice([None, None, math.inf, 85.0, 93.0]),
            "price_cad": round(
                90 * 1.5 ** (generation - 11) * rng.lognormvariate(0, 0.2), 2
            ),
            "shipping_cad": (
                round(rng.lognormvariate(3.5, 0.5), 2) if is_international else 0.0
            ),
            "sold_date": date(2026, rng.randint(1, 9), rng.randint(1, 28)),
        }
        if i % 17 == 5:
            sale["shipping_cad"] = rng.choice([None, math.nan, -3.0])
        sales.append((sales[-1] if i % 11 == 10 else sale) | {"row_id": 7 * i - 50})
    return sales
