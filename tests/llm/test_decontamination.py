"""Test the FM-index and the sharded search against a brute-force scan."""

import hashlib
import random

import numpy as np
import pytest

from resaleworks.llm.decontamination import find_contamination
from resaleworks.llm.fm_index import FmIndex, suffix_array
from resaleworks.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import read_table_records


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, 1), (63, 2), (200, 1), (500, 3), (700, 70_000)]
)
def test_fm_index_locates_every_occurrence(size, alphabet):
    rng = random.Random(size)
    text = [rng.randint(1, alphabet) for _ in range(size)]
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(size + 1), key=lambda start: terminated_text[start:]
    )
    assert suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    index = FmIndex(np.array(text))
    phrases = [text[i : i + rng.randint(1, 9)] for i in rng.choices(range(size), k=40)]
    for phrase in [*phrases, [2 * alphabet + 1], [1] * 300]:
        [low], [high] = index.search(
            np.array(phrase), np.array([0]), np.array([len(phrase)])
        )
        expected = [i for i in range(size) if text[i : i + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(low, high))) == expected


def reference_contamination_scan(texts, items):
    """Yield (words, matched word positions, sorted IDs of matched items) for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            item_id_str = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(tuple(words[i : i + 13]), set()).add(
                item_id_str
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(plain_words, texts):
        hit_positions, ids = set(), set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions = hit_positions | set(range(i, i + length))
                    ids = ids | matched_ids
        yield words, hit_positions, sorted(ids)


@pytest.mark.parametrize("block_bytes", [16 << 20, 150])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, block_bytes
):
    long_item = plain_words(generate_text(1, 30))
    other_item = plain_words(generate_text(2, 14))
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (9, " ".join(other_item)),
    ]
    items += [(2, "ONE"), (None, "it s"), (3, None), (4, "?!"), (5, "École")]
    texts = [
        *EDGE_CASE_TEXTS,
        "é " + "; ".join(long_item).upper() + " tail",
        " ".join(long_item[:12]),
        " ".join(long_item[12:25] + ["gap"] + other_item + long_item[:13]),
        generate_text(3, 247) + " " + " ".join(other_item[:13]),
        generate_text(3, 248) + " " + " ".join(other_item[:13]),
        " ".join(other_item[:7]),
        " ".join(other_item[7:]),
    ]
    docs = create_documents_df(spark, texts, partitions=1).orderBy("doc_id")
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    )
    for text, row, (words, hit_positions, ids) in zip(
        texts, rows, reference_contamination_scan(texts, items), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            ids,
        )
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
        assert plain_words(row["clean_text"]) == [
            w for i, w in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row["clean_text"] == text
        for word_start, word_end, char_start, char_end in map(
            dict.values, row["hit_spans"]
        ):
            assert plain_words(text[char_start:char_end]) == words[word_start:word_end]
    assert [row["contaminated"] for row in rows[-4:]] == [True, False, False, False]


def test_empty_benchmark_produces_no_matches(spark):
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    rows = collect_sorted_by_id(
        find_contamination(create_documents_df(spark, EDGE_CASE_TEXTS), benchmark_df)
    )
    assert [(row["n_hit"], row["clean_text"]) for row in rows] == [
        (0, t) for t in EDGE_CASE_TEXTS
    ]


def test_contamination_matches_brute_force_on_stored_documents(spark, data):
    texts = [row["text"] for row in read_table_records(data, "documents")]
    items = [tuple(row.values()) for row in read_table_records(data, "benchmark")]
    rows = collect_sorted_by_id(benchmark_contamination(spark, data))
    for row, (words, hit_positions, ids) in zip(
        rows, reference_contamination_scan(texts, items), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            len(words),
            len(hit_positions),
            len(ids),
        )
        assert row["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert any(row["contaminated"] for row in rows)
