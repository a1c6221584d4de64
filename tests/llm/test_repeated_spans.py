"""Removing repeated spans equals looking at every run of sentences."""

import random
import re
from itertools import accumulate, combinations, pairwise

import numpy as np

from resaleworks.llm.arrays import splitmix64
from resaleworks.llm.queries import documents_without_repeats
from resaleworks.llm.repeated_spans import remove_repeated_spans, sentence_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, read_table_records


def split_sentences(text):
    return [text[start:end] for start, end in pairwise(sentence_bounds(text))]


def fragment_starts(words, runs):
    """For each 51-word window containing no run, select the lowest-hash position of the first 12."""

    def hash_at(position):
        return splitmix64(
            np.frombuffer("".join(words[position : position + 4]).encode()[:8], "<u8")
        )[0]

    uncovered_starts = [
        start
        for start in range(len(words) - 50)
        if not any(
            start < run_start and run_end < start + 51 for run_start, run_end in runs
        )
    ]
    return sorted(
        {min(range(start, start + 12), key=hash_at) for start in uncovered_starts}
    )


def reference_remove_repeated_spans(texts):
    """Yield (remaining text, removed sentence count) per text, checking runs of every length."""
    seen = set()
    for text in texts:
        sentences = [
            re.findall(r"\S+\s*", sentence) for sentence in split_sentences(text or "")
        ]
        raw_words, boundaries = sum(sentences, []), [
            0,
            *accumulate(map(len, sentences)),
        ]
        words = [
            word.strip() + " \n"[i + 1 in boundaries]
            for i, word in enumerate(raw_words)
        ]
        runs = [
            (boundaries[start], boundaries[end])
            for start, end in combinations(range(len(boundaries)), 2)
            if boundaries[end] - boundaries[start] >= (20 if end - start >= 3 else 25)
        ]
        fragments, removed_positions = [
            (i, i + 40) for i in fragment_starts(words, runs)
        ], set()
        for kind, spans in (("run", runs), ("fragment", fragments)):
            for start, end in spans:
                span_key = (kind, *words[start:end])
                removed_positions |= (
                    set(range(start, end)) if span_key in seen else set()
                )
                seen.add(span_key)
        remaining_text = "".join(
            word for i, word in enumerate(raw_words) if i not in removed_positions
        )
        n_removed_sentences = sum(
            removed_positions.issuperset(range(*span)) for span in pairwise(boundaries)
        )
        yield text and text[
            : sentence_bounds(text)[0]
        ] + remaining_text, n_removed_sentences


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14. "Is it?" Yes…\nA line\n\n好。好'
    assert split_sentences(text) == [
        "Pi is 3.14. ",
        '"Is it?" ',
        "Yes…\n",
        "A line\n\n",
        "好。",
        "好",
    ]


def test_span_removal_matches_brute_force(spark):
    rng = random.Random(1)
    sentence_pool = [
        " ".join(plain_words(generate_text(n, n))) + "é."
        for n in (1, 2, 5, 9, 13, 24, 25)
    ]
    random_texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(i % 9)
        )
        for i in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "  " + random_texts[8],
        "Ho. " * 30,
        generate_text(99, 200),
    ]
    unpunctuated_words = plain_words(generate_text(98, 300))
    texts += [
        " ".join(unpunctuated_words),
        "好。好\xa0" + "\u2003".join(unpunctuated_words[70:190]),
        "ho " * 90,
    ]
    rows = collect_sorted_by_id(
        remove_repeated_spans(create_documents_df(spark, texts))
    )
    assert [(row["text"], row["n_removed_sentences"]) for row in rows] == [
        *reference_remove_repeated_spans(texts)
    ]
    for text, row in zip(texts, rows):
        n_removed_chars = sum(
            span["end"] - span["start"] for span in row["removed_spans"]
        )
        assert (
            n_removed_chars
            == row["n_removed_chars"]
            == len(text or "") - len(row["text"] or "")
        )


def test_no_duplicate_51_word_passage_remains_regardless_of_sentence_boundaries(spark):
    rng, texts, passages = random.Random(2), [], []
    for passage_id in range(200):
        sentence_end_prob = rng.choice([0, 0.02, 0.05, 0.2])
        length = rng.choice([51, 52, 60, 150])
        passage = [
            f"p{passage_id}w{i}" + "." * (rng.random() < sentence_end_prob)
            for i in range(length)
        ]
        passages.append(passage)
        for prefix in "ab":
            unique_words = [f"{prefix}{passage_id}w{i}" for i in range(60)]
            insert_index = rng.randrange(len(unique_words) + 1)
            texts.append(
                " ".join(
                    unique_words[:insert_index] + passage + unique_words[insert_index:]
                )
            )
    output_texts = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_spans(create_documents_df(spark, texts))
        )
    ]
    assert output_texts[::2] == texts[::2]
    for passage, text in zip(passages, output_texts[1::2]):
        assert not any(
            " ".join(passage[i : i + 51]) in text for i in range(len(passage) - 50)
        )
        assert sum(word.startswith("b") for word in text.split()) == 60


def test_frequent_passage_is_kept_only_in_rows_tied_for_smallest_id(spark):
    passage = generate_text(1, 60)
    docs = create_documents_df(spark, [passage] * 300, [None, 3, 3, *range(4, 301)])
    result_df = remove_repeated_spans(docs).select("doc_id", "text")
    assert_same_rows(
        result_df,
        [(3, passage)] * 2 + [(doc_id, "") for doc_id in (None, *range(4, 301))],
    )


def test_stored_duplicates_are_emptied_and_most_documents_are_unchanged(spark, data):
    texts = [row["text"] for row in read_table_records(data, "documents")]
    output_texts = [
        row["text"]
        for row in collect_sorted_by_id(documents_without_repeats(spark, data))
    ]
    duplicate_indices = [
        i
        for i, text in enumerate(texts)
        if text in texts[:i] and len(text.split()) > 25
    ]
    assert duplicate_indices and not any(output_texts[i] for i in duplicate_indices)
    assert sum(map(str.__eq__, texts, output_texts)) > 0.7 * len(texts)
