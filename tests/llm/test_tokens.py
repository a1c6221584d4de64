"""Tests for chunked encoding against the reference library and token attribution to sections."""

import hashlib
import random
import struct
import subprocess
import sys
from itertools import batched

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from resaleworks.llm.byte_pairs import (
    Tokenizer,
    decode_ids,
    encode_documents,
    unpack_ids,
)
from resaleworks.llm.queries import section_token_counts, token_round_trip
from resaleworks.llm.token_counts import (
    SECTIONS_SCHEMA,
    count_field_tokens,
    count_tokens,
    split_sections,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    library_encoding,
    generate_text,
)
from tests.support import collect_as_dicts, read_table_records


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 4), (23, 9)])
def test_chunked_encoding_matches_whole_text_encoding(spark, chunk_chars, overlap):
    # Random text that puts contractions, whitespace runs and long pre-tokens on chunk boundaries.
    fragments = ["'", "s", "ll", "re", "ama", " ", "  ", "\n", "\t", "!", "7"]
    fragments += ["é", "😀", "a" * 40, "\x1c", "\u0558"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 99 + "x",
        generate_text(1, 300),
        generate_text(1, 300),
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, texts), chunk_chars=chunk_chars, overlap=overlap
    )
    packed_ids = F.col("token_ids")
    rows = collect_sorted_by_id(
        encoded_df.withColumns(
            {"ids": unpack_ids(packed_ids), "raw": decode_ids(packed_ids)}
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == library_encoding().encode_ordinary(text or ""), repr(text)
        assert (row["n_tokens"], row["raw"]) == (len(row["ids"]), (text or "").encode())


@pytest.mark.parametrize("context", ["{0}'s ", "1{0}  {0}"])
def test_tokenizer_matches_library_for_all_unicode_characters(context):
    tokenizer = Tokenizer()
    for code_points in batched(
        [*range(0xD800), *range(0xE000, sys.maxunicode + 1)], 2048
    ):
        text = "".join(context.format(chr(code_point)) for code_point in code_points)
        is_equal = tokenizer.encode(
            text
        ).tolist() == library_encoding().encode_ordinary(text)
        assert is_equal, f"from U+{code_points[0]:04X}"


def test_pickled_tokenizer_runs_without_package_installed():
    script = """
import pickle, sys
sys.modules["resaleworks"] = None
print(pickle.load(sys.stdin.buffer).encode("it's 42").tolist())
"""
    pickled = cloudpickle.dumps(Tokenizer())
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, timeout=60
    )
    assert stdout.decode().strip() == str(library_encoding().encode_ordinary("it's 42"))


def test_decoding_preserves_incomplete_utf8_sequences(spark):
    packed_ids = struct.pack("<I", library_encoding().encode_single_token(b"\xf0"))
    df = spark.createDataFrame([(packed_ids,), (None,)], "ids binary")
    assert [row[0] for row in df.select(decode_ids(F.col("ids"))).collect()] == [
        b"\xf0",
        b"",
    ]


def test_stored_document_digests_match_library(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(small_data, "documents")
    }
    counts = collect_sorted_by_id(section_token_counts(spark, small_data))
    assert len(counts) == len(texts)
    for row, count_row in zip(
        collect_sorted_by_id(token_round_trip(spark, small_data)), counts, strict=True
    ):
        text = texts[row["doc_id"]]
        ids = library_encoding().encode_ordinary(text)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        n_assigned = sum(section["n_tokens"] for section in count_row["sections"])
        assert row["n_tokens"] == count_row["n_tokens"] == len(ids)
        assert n_assigned + count_row["n_unassigned"] == len(ids)


def reference_token_attribution(text, sections, rule):
    """Return per-section, cross-section and unassigned token counts using character index sets."""
    byte_to_char_index = [i for i, char in enumerate(text) for _ in char.encode()]
    counts = [0] * len(sections)
    n_crossing = 0
    n_unassigned = 0
    byte_offset = 0
    for token in library_encoding().decode_tokens_bytes(
        library_encoding().encode_ordinary(text)
    ):
        char_indices = set(byte_to_char_index[byte_offset : byte_offset + len(token)])
        byte_offset += len(token)
        overlaps = [
            (i, char_indices & set(range(start, end)))
            for i, (_, start, end) in enumerate(sections)
        ]
        score_fn = {"most": len, "first": lambda overlap: -min(overlap), "last": max}[
            rule
        ]
        scores = [(score_fn(overlap), -i) for i, overlap in overlaps if overlap]
        n_crossing = n_crossing + (len(scores) > 1)
        n_unassigned = n_unassigned + (not scores)
        if scores:
            counts[-max(scores)[1]] += 1
    return counts, n_crossing, n_unassigned


@pytest.mark.parametrize("rule", ["most", "first", "last"])
def test_attribution_matches_brute_force_with_gaps_overlaps_and_ties(spark, rule):
    rng, cases = random.Random(2), []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS[1:], generate_text(2, 12)] * 12):
        spans = [sorted(rng.choices(range(-1, len(text) + 3), k=2)) for _ in range(4)]
        cases.append(
            (doc_id, text, [(f"part {i}", *span) for i, span in enumerate(spans)])
        )
    docs_df = spark.createDataFrame(
        cases, f"doc_id int, text string, sections {SECTIONS_SCHEMA}"
    )
    for (_, text, sections), row in zip(
        cases, collect_sorted_by_id(count_tokens(docs_df, F.col("sections"), rule))
    ):
        counts = [section["n_tokens"] for section in row["sections"]]
        actual = counts, row["n_crossing"], row["n_unassigned"]
        assert actual == reference_token_attribution(text, sections, rule)


def test_null_or_reversed_sections_get_no_tokens(spark):
    cases = [
        (0, "two words", None),
        (1, "two words", [None, ("open", None, 9), ("back", 6, 5)]),
    ]
    docs_df = spark.createDataFrame(
        cases, f"doc_id int, text string, sections {SECTIONS_SCHEMA}"
    )
    rows = collect_sorted_by_id(count_tokens(docs_df, F.col("sections")))
    assert [[section["n_tokens"] for section in row["sections"]] for row in rows] == [
        [],
        [0, 0, 0],
    ]
    assert all(row["n_unassigned"] == row["n_tokens"] > 0 for row in rows)


def test_fields_are_concatenated_before_encoding(spark):
    schema = "title string, body string, tags string"
    df = spark.createDataFrame([(" the", "re is", None)], schema)
    fields = {name: F.col(name) for name in df.columns}
    [row] = collect_as_dicts(count_field_tokens(df, fields, separator=""))
    assert (row["text"], row["n_tokens"], row["n_crossing"]) == (" there is", 2, 1)
    assert [section["n_tokens"] for section in row["sections"]] == [1, 1, 0]


def test_split_sections_returns_lead_and_paragraphs():
    assert split_sections("Hi. You\n\nAll") == [
        ("lead", 0, 4),
        ("paragraph", 4, 7),
        ("paragraph", 9, 12),
    ]
    assert split_sections("\n") == []
