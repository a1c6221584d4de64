"""Tests for snapshot loading, cleaning and merging. Rows are synthetic, some deliberately invalid."""

import csv
import random
from collections import Counter
from datetime import date

import pytest

from resaleworks.operators import cleaning, profiles
from resaleworks.plans.clean import clean_files, clean_history
from resaleworks.plans.merge import MergedListings, diff_table_versions
from resaleworks.queries import cleaning as queries
from resaleworks.queries.cleaning_sql import clean_rows_sql
from resaleworks.schemas import LISTING_FIELDS, LISTING_TEXT_FIELDS, MODELING_COLUMNS
from resaleworks.sources.snapshots import (
    read_snapshot_files,
    parse_snapshot_records,
    filter_snapshots_by_mode,
)
from resaleworks.sources.tables import read_output
from tests import brute_force
from tests.support import (
    RULES,
    assert_same_rows,
    generate_sales,
    make_raw_listing,
    run_sql,
    read_table_records,
    create_table_df,
)

# One override per cleaning step, starting at step 2. Each makes a listing fail only that step.
INVALID_OVERRIDES = [
    {"title": "Phone / 14 256GB"},
    {"title": "iPhone 14 256GB case"},
    {"title": "iPhone 14 256GB cracked"},
    {"title": "iPhone 14 256GB 3 pcs"},
    {"title": "iPhone 14 Mini 256GB"},
    {"condition": None},
    {"sold_date": "1 Oct 2025"},
    {"title": "iPhone 14"},
    {"price": "C $90 to C $150"},
    {"price": "C $4,000.01"},
    {"seller_feedback_pct": "n/a"},
]

EDGE_CASE_FILES = [
    None,
    "",
    "listing_id,title\n",
    '\ufeff\r\n"title",page,note,listing_id,title\r\n\r\n"a ""b"", c",007,x,1,second\r\n',
    'listing_id,title,page\n1,"two\r\nlines",1234567890\n2\n,,\n3, back\\slash ,-1,surplus\n""\n',
    'listing_id,title,price\n1,6.1" wide,"quoted"tail\n2,"never closed,5\n3,x\n',
]


def create_snapshot_files_table(spark, contents):
    records = [
        {
            "file_id": file_id,
            "folder": "a",
            "file_name": "phones_sold_x.csv",
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    return create_table_df(spark, "snapshot_files", records), records


def expected_records(files):
    return [
        (file["file_id"], file["file_name"], record_no, *record)
        for file in files
        if file["file_name"].startswith("phones_sold_")
        and file["file_name"].endswith(".csv")
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file["content"]), start=1
        )
    ]


def test_stored_file_parsing_matches_csv_module(spark, data):
    expected = expected_records(read_table_records(data, "snapshot_files"))
    assert_same_rows(queries.load_snapshot_files(spark, data), expected)


@pytest.mark.parametrize("splits", [1, 64])
def test_edge_case_file_parsing_matches_csv_module(spark, monkeypatch, splits):
    monkeypatch.setattr("resaleworks.sources.snapshots.LARGE_FILE_BYTES", 80)
    long_fields = (
        "listing_id,title\n" + "1," + '"' + 'a""\n' * 20_000 + '"' + "," * 20_000
    )
    files_df, records = create_snapshot_files_table(
        spark, [*EDGE_CASE_FILES, long_fields]
    )
    assert_same_rows(
        parse_snapshot_records(files_df.repartition(splits)), expected_records(records)
    )


def test_line_by_line_parsing_matches_whole_file_parsing(spark, tmp_path):
    # Random CSV content with quoted fields that span lines and file splits.
    rng = random.Random(1)
    fragments = ['"', '"', '""', ",", "\n", "\r\n", "a", "é"]
    random_csvs = [
        "listing_id,title\n" + "".join(rng.choices(fragments, k=4 * n))
        for n in range(30)
    ]
    contents = dict(
        enumerate(
            [*EDGE_CASE_FILES[1:], *random_csvs, "\ufeff" + random_csvs[9] + '\n,"open']
        )
    )
    for file_id, content in contents.items():
        (tmp_path / f"phones_sold_ +{file_id}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    actual_df = parse_snapshot_records(
        read_snapshot_files(session, str(tmp_path))
    ).drop("file_id")
    whole_file_rows = parse_snapshot_records(
        create_snapshot_files_table(spark, contents.values())[0]
    ).collect()
    assert_same_rows(
        actual_df,
        [(f"phones_sold_ +{row[0]}.csv", *row[2:]) for row in whole_file_rows],
    )


def test_clean_snapshot_files_matches_reference_sql(spark, data):
    records = expected_records(read_table_records(data, "snapshot_files"))
    columns = ("file_id", "snapshot_date", "record_no", *LISTING_FIELDS)
    history = [
        dict(zip(columns, record), raw_id=i, crawl_mode="sold")
        for i, record in enumerate(sorted(records, key=lambda record: record[:3]))
    ]
    sql = f"SELECT file_id, record_no, listing_id, {', '.join(MODELING_COLUMNS)} FROM ({clean_rows_sql()})"
    assert_same_rows(
        queries.clean_snapshot_files(spark, data),
        run_sql(data, sql, raw_listings=history)[1],
    )


def test_cleans_snapshot_directory(spark, tmp_path):
    def write_csv(file_name, rows):
        with open(tmp_path / file_name, "w", newline="") as file:
            writer = csv.DictWriter(file, LISTING_FIELDS, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)

    null_id_listing = make_raw_listing(9) | {"listing_id": None}
    write_csv(
        "phones_sold_2026-03-02.csv",
        [make_raw_listing(1, price="C $1"), make_raw_listing(2), null_id_listing],
    )
    write_csv("phones_sold_2026-03-01.csv", [make_raw_listing(1), null_id_listing])
    write_csv("phones_active_2026-03-01.csv", [make_raw_listing(3)])
    cleaned = clean_files(
        read_snapshot_files(spark, str(tmp_path)), f"{tmp_path}/new/out", RULES
    )
    assert {row.listing_id for row in cleaned.table.collect()} == {
        "listing-1",
        "listing-2",
        None,
    }
    assert [step.rows_left for step in cleaned.funnel[:2]] == [5, 3]
    assert read_output(spark, f"{tmp_path}/new/out", "files_read").count() == 2
    assert len((tmp_path / "new/out/profile.csv").read_text().splitlines()) == 15
    explicit_files_df = read_snapshot_files(
        spark, [f"{tmp_path}/phones_active_2026-03-01.csv"]
    )
    assert [
        row.listing_id for row in parse_snapshot_records(explicit_files_df).collect()
    ] == ["listing-3"]


def test_raises_when_no_snapshot_files_match(spark, tmp_path):
    for source in (str(tmp_path), f"{tmp_path}/absent", []):
        with pytest.raises(FileNotFoundError, match="snapshot"):
            read_snapshot_files(spark, source)
    with pytest.raises(FileNotFoundError, match="phones_active_"):
        filter_snapshots_by_mode(
            create_snapshot_files_table(spark, EDGE_CASE_FILES)[0], "active"
        )


def test_each_cleaning_step_drops_only_its_invalid_row(spark, tmp_path):
    invalid_rows = [
        make_raw_listing(10 + n, **overrides)
        for n, overrides in enumerate(INVALID_OVERRIDES)
    ]
    rows = [
        make_raw_listing(2, "good"),
        make_raw_listing(1, "good", day=2),
        make_raw_listing(3, crawl_mode="active"),
    ]
    raw_df = create_table_df(spark, "raw_listings", rows + invalid_rows)
    for _ in range(2):
        cleaned = clean_history(raw_df, str(tmp_path), RULES)
        assert [step.rows_dropped for step in cleaned.funnel] == [0] + [1] * 12
        assert cleaned.table.columns == ["listing_id", *MODELING_COLUMNS]
        features = (
            "Open Box",
            "Canada",
            "14 Pro",
            "Unlocked",
            256,
            98.7,
            431,
            None,
            0,
            0,
            None,
        )
        assert cleaned.table.collect() == [
            ("good", *features, 612.5, 18.25, date(2026, 2, 27))
        ]
    assert (
        (tmp_path / "funnel.csv").read_text().endswith("12,has seller feedback,1,1\n")
    )
    rejected_rows = (
        cleaning.rejections(cleaning.filter_by_mode(raw_df), RULES)
        .orderBy("raw_id")
        .collect()
    )
    assert [row.failed_steps for row in rejected_rows] == [
        [step] for step in range(1, 13)
    ]
    assert rejected_rows[-1].seller_feedback_pct == "n/a"


def test_no_sold_listings_yields_empty_table_and_complete_funnel(spark, tmp_path):
    raw_df = create_table_df(
        spark, "raw_listings", [make_raw_listing(1, crawl_mode="active")]
    )
    cleaned = clean_history(raw_df, str(tmp_path), RULES)
    assert cleaned.table.isEmpty()
    assert [step.rows_left for step in cleaned.funnel] == [0] * 13


def test_merge_handles_late_arriving_records(spark, tmp_path):
    invalid_fields = {"price": None}
    initial_rows = [
        make_raw_listing(1, "unchanged", day=5),
        make_raw_listing(2, "updated", day=5),
        make_raw_listing(3, "deleted", day=5),
        make_raw_listing(4, "inserted", day=5, **invalid_fields),
        make_raw_listing(5, "stays out", day=5, **invalid_fields),
    ]
    late_rows = [
        make_raw_listing(6, "unchanged", day=5, **invalid_fields),
        make_raw_listing(7, "updated", day=2, price="C $99"),
        make_raw_listing(8, "deleted", day=2, **invalid_fields),
        make_raw_listing(9, "inserted", day=2),
        make_raw_listing(10, "stays out", day=9),
    ]
    listings = MergedListings(spark, str(tmp_path))
    listings.merge(create_table_df(spark, "raw_listings", initial_rows), 0, RULES)

    # Simulate the partial output of a merge that was interrupted mid-write.
    (tmp_path / "first_copies/batch=2").mkdir()
    (tmp_path / "first_copies/batch=2/part-0.parquet").write_text("half a file")
    assert listings.table().count() == 3
    for _ in range(2):
        listings.merge(create_table_df(spark, "raw_listings", late_rows), 2, RULES)
    listings.merge(create_table_df(spark, "raw_listings", late_rows), 3, RULES)
    changes = diff_table_versions(listings.table(before=1), listings.table()).collect()
    assert {
        row.action: row.raw_id for row in changes if row.action == row.listing_id
    } == {
        "unchanged": 1,
        "updated": 7,
        "deleted": 3,
        "inserted": 9,
    }
    assert len(changes) == 4
    with pytest.raises(ValueError, match="can't follow"):
        listings.merge(create_table_df(spark, "raw_listings", late_rows), 1, RULES)


def test_profile_handles_all_null_and_all_nan_columns(spark):
    sales = [
        sale | {"product_stars": float("nan"), "sold_date": None}
        for sale in generate_sales(3)
    ]
    profile = profiles.profile_sales(
        create_table_df(spark, "modeling_rows", sales)
    ).collect()
    empty_columns = {row.column_name for row in profile if row[1:] == (0, *[None] * 8)}
    assert empty_columns == {"product_stars", "sold_date"}
    assert (
        profiles.profile_sales(create_table_df(spark, "modeling_rows", [])).count()
        == 14
    )


def assert_profile_matches_approximately(profile, rows):
    assert sorted(row.column_name for row in profile) == sorted(LISTING_TEXT_FIELDS)
    for column_name, non_empty_count, distinct_count, top_value, top_count in profile:
        counts = Counter(row[column_name] for row in rows if row.get(column_name))
        assert non_empty_count == counts.total()
        assert abs(distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
        assert (top_value in counts) if counts else (top_value is None)
        assert (
            max(counts.values(), default=0) - counts[top_value]
            <= 0.01 * non_empty_count
        )
        assert abs(top_count - counts[top_value]) <= 0.01 * non_empty_count


def test_approx_profile_is_within_tolerance(spark, data):
    profile = queries.approx_raw_profile(spark, data).collect()
    assert_profile_matches_approximately(
        profile, read_table_records(data, "raw_listings")
    )


def test_approx_profile_handles_unique_and_empty_columns(spark):
    rows = [make_raw_listing(raw_id, location="") for raw_id in range(6000)]
    profile = profiles.sketch_raw_listings(
        create_table_df(spark, "raw_listings", rows)
    ).collect()
    assert_profile_matches_approximately(profile, rows)
