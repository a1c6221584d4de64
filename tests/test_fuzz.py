"""Fuzz tests that compare parsers with independent implementations on random, malformed text."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from resaleworks.sources.snapshots import parse_snapshot_records
from tests import brute_force
from tests.support import assert_same_rows, create_table_df

SEPARATORS = [
    "",
    "",
    " ",
    " ",
    " ",
    "  ",
    "\xa0",
    "\n",
    "-",
    "/",
    "_",
    "é",
    ":",
    "\N{FIRE}",
    "\x85",
]
TITLE_TOKENS = """
    iPhone iPhone IPHONE 8 11 12 13 16e 17E 18 X xs XR air Pro PRO max Plus mini 64GB 128 gb
    1TB 2 tb 0256 Gb unlocked Sealed case lot pcs units crack batt battery BH health 87% 100 % 45% 9
""".split()
NUMBER_TOKENS = [
    "1",
    "0",
    "95",
    "500",
    ".",
    ".5",
    ",",
    "-",
    "+",
    "e",
    "E3",
    " ",
    "\xa0",
    "NaN",
    "",
]
AMOUNT_TOKENS = [*NUMBER_TOKENS, "C $", " to ", " TO ", " shipping", "Shipping", "Free"]
DATE_PARTS = [
    ["3", "03", "29", "31", "0", "123"],
    ["Feb", "NOV", "oct", "Sept", "xyz"],
    ["2024", "2025", "2026", "26"],
]
JSON_VALUES = [
    *"null true false 0 -0 -1 5 5.0 5.5 50 1e2 100.5 128 1.28e2 1e19 [] {} 01 .5 NaN".split(),
    *map(
        json.dumps,
        ["", "13", "128", "Locked", "Open Box", "é\n", [128], {"model": "13"}],
    ),
]


def generate_random_text(rng, tokens, max_tokens, separators=("",)):
    return "".join(
        rng.choice(tokens) + rng.choice(separators)
        for _ in range(rng.randint(0, max_tokens))
    )


def test_csv_parsing_matches_csv_module(spark):
    rng = random.Random(12)
    tokens = [
        "a",
        "7",
        " ",
        "\\",
        ",",
        ",",
        ',"',
        '",',
        ',"b""c",',
        "\n",
        "\r\n",
        '"\n',
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "f",
            "content": f"title,page,price\n{generate_random_text(rng, tokens, 14)}",
        }
        for file_id in range(2000)
    ]
    expected = [
        (file["file_id"], "f", record_no, *record)
        for file in files
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file["content"]), start=1
        )
    ]
    assert_same_rows(
        parse_snapshot_records(create_table_df(spark, "snapshot_files", files)),
        expected,
    )
