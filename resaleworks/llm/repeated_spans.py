"""Deduplicates passages across a corpus using sliding spans of consecutive sentences.

A long passage may contain no such span if it lies within one very long sentence, or starts and ends
in the middle of long ones. Only in that case is a fragment of the passage used instead.

Only span hashes are joined. They are pre-aggregated before the shuffle, and adaptive query execution
can split skewed keys in the join back, so a passage may appear in any fraction of the documents.
"""

import re
from bisect import bisect_left, bisect_right
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.arrays import (
    expand_ranges,
    merge_spans,
    lengths_to_offsets,
    splitmix64,
    word_bounds,
)
from resaleworks.llm.columns import named_struct, unique_column_name, with_fields
from resaleworks.llm.execution import (
    map_arrow_batches,
    materialize_and_release_shuffles,
)

# Matches a newline, a CJK terminator, or a terminator before whitespace, plus trailing whitespace.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*+(?=\s))\s*"""
)
MAX_ID = 2**63 - 1

# A span is keyed by 96 bits of its hash (`high`, `low`); `first` and `end` are word offsets.
SPAN_HASHES_SCHEMA = """struct<high: array<bigint>, low: array<int>, first: array<int>, end: array<int>,
    is_echo: array<boolean>>"""
REMOVED_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
REMOVAL_SCHEMA = f"struct<text: string, sentences: bigint, chars: bigint, spans: {REMOVED_SPANS_SCHEMA}>"


class MinSpanSize(NamedTuple):
    """Size thresholds for a span: at least `sentences` consecutive sentences and `words` words.

    The word minimum is needed because short sentences repeat by chance. Long ones don't, so
    `words_alone` words qualify regardless of sentence count. Words are whitespace-delimited.

    Every passage of `passage_words` words that contains no span is represented by a fragment of
    `fragment_words` words, so duplicates of that length are always detected.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 25
    passage_words: int = 51
    fragment_words: int = 40


def remove_repeated_spans(
    docs: DataFrame, size: MinSpanSize = MinSpanSize()
) -> DataFrame:
    """Remove from `text` every sentence in a span that duplicates an earlier one.

    Occurrences are ordered by integer `doc_id`, then by position in the text. Spans are equal if
    their sentences have the same words. For a duplicate fragment, only the fragment's own words
    are removed. Adds `n_removed_sentences` (complete sentences only), `n_removed_chars` and
    `removed_spans` (half-open code point ranges in the original text).

    Null text stays null and fully duplicated text becomes empty; no rows are dropped. Null ids
    sort last. Rows with the same id, or both with null ids, are not deduplicated against each
    other. Texts are processed in full at any length. Existing columns with the same name as an
    output column are overwritten, and empty input gives empty output.
    """
    rank_col = unique_column_name(docs, "rank")
    text_hash_col = unique_column_name(docs, "version")
    ranges_col = unique_column_name(docs, "cuts")
    removal_col = unique_column_name(docs, "removal")
    keyed_df = docs.withColumns(
        {
            rank_col: F.coalesce("doc_id", F.lit(MAX_ID)),
            text_hash_col: F.xxhash64("text"),
        }
    )

    span_hashes = map_arrow_batches(
        F.col("text"), partial(_hash_spans, size), SPAN_HASHES_SCHEMA
    )
    per_doc_df = materialize_and_release_shuffles(
        keyed_df.select(rank_col, text_hash_col, F.inline(F.array(span_hashes)))
    )
    spans_df = per_doc_df.select(
        rank_col, text_hash_col, F.inline(F.arrays_zip(*per_doc_df.columns[2:]))
    )
    first_in_doc_df = spans_df.filter(~F.col("is_echo"))
    duplicate_hashes_df = materialize_and_release_shuffles(
        first_in_doc_df.groupBy("high", "low")
        .agg(F.min(rank_col).alias("owner"), F.max(rank_col).alias("latest"))
        .filter(F.col("owner") < F.col("latest"))
        .drop("latest")
    )
    cross_doc_duplicates_df = first_in_doc_df.join(
        duplicate_hashes_df, ["high", "low"]
    ).filter(F.col(rank_col) > F.col("owner"))
    removal_ranges_df = materialize_and_release_shuffles(
        cross_doc_duplicates_df.drop("owner")
        .unionByName(spans_df.filter("is_echo"))
        .groupBy(rank_col, text_hash_col)
        .agg(F.collect_set(F.struct("first", "end")).alias(ranges_col))
    )

    # Only texts with spans to remove are sent to the Python workers a second time.
    removal_input = named_struct(
        text=F.when(F.isnotnull(ranges_col), F.col("text")), cuts=F.col(ranges_col)
    )
    df = keyed_df.join(removal_ranges_df, [rank_col, text_hash_col], "left")
    df = with_fields(
        df,
        named_struct(
            **{
                removal_col: map_arrow_batches(
                    removal_input, _remove_spans, REMOVAL_SCHEMA
                )
            }
        ),
    )
    removal = F.col(removal_col)
    results = named_struct(
        text=F.coalesce(removal["text"], "text"),
        n_removed_sentences=removal["sentences"],
        n_removed_chars=removal["chars"],
        removed_spans=removal["spans"],
    )
    return with_fields(df, results).drop(
        rank_col, text_hash_col, ranges_col, removal_col
    )


def sentence_bounds(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last."""
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *[match.end() for match in SENTENCE_END_PATTERN.finditer(text, start)],
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _hash_spans(size: MinSpanSize, texts: pa.Array) -> pa.StructArray:
    """Return the hashes and word ranges of each text's spans and fragments.

    `is_echo` flags those that already occurred earlier in the same text.
    """
    sentences = []
    word_counts = []
    sentence_counts = []
    for text in texts.fill_null("").to_pylist():
        sentence_words = [
            text[start:end].split() for start, end in pairwise(sentence_bounds(text))
        ]
        sentences += [" ".join(words).encode() for words in sentence_words]
        word_counts += map(len, sentence_words)
        sentence_counts.append(len(sentence_words))
    sentence_offsets = lengths_to_offsets(word_counts)
    text_bytes = b"\n".join(sentences)
    doc_starts = sentence_offsets[lengths_to_offsets(sentence_counts)]
    word_starts, word_ends = word_bounds(text_bytes.replace(b"\n", b" "))

    spans = sentence_offsets[np.array(_shortest_spans(sentence_offsets, size))]
    fragments = _select_fragments(
        _hash_word_starts(text_bytes, word_starts), doc_starts, spans, size
    )
    starts, ends = np.hstack([spans, fragments])
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    within_doc = np.flatnonzero(ends <= doc_starts[doc_indices + 1])
    selected = within_doc[np.argsort(starts[within_doc], kind="stable")]
    doc_indices, starts, ends = doc_indices[selected], starts[selected], ends[selected]

    # Fragments use a separate seed so that one identical to a span is not flagged as its duplicate.
    seeds = (selected >= spans.shape[1]).astype(int).tolist()
    hash_inputs = zip(word_starts[starts].tolist(), word_ends[ends - 1].tolist(), seeds)
    hashes = [
        xxhash.xxh3_128_digest(text_bytes[start:end], seed)
        for start, end, seed in hash_inputs
    ]
    high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
    order = np.lexsort((low, high))
    is_duplicate_in_doc = np.zeros(len(order), bool)
    is_duplicate_in_doc[order[1:]] = np.all(
        [np.diff(key[order]) == 0 for key in (doc_indices, high, low)], axis=0
    )

    columns = {
        "high": high,
        "low": low.astype(np.int32),
        "first": (starts - doc_starts[doc_indices]).astype(np.int32),
        "end": (ends - doc_starts[doc_indices]).astype(np.int32),
        "is_echo": is_duplicate_in_doc,
    }
    list_offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets, pa.array(values))
        for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _shortest_spans(
    sentence_offsets: np.ndarray, size: MinSpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest span starting at each sentence and the shortest ending at each, sorted.

    Any longer span is covered by the spans it contains, so it does not need its own hash.
    """

    def search_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_offsets, sentence_offsets + n_words, "left")

    def search_backward(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_offsets, sentence_offsets - n_words, "right") - 1
        )

    min_sentences = size.sentences
    min_words = size.words
    sufficient_words = size.words_alone
    n_bounds = len(sentence_offsets)
    indices = np.arange(n_bounds)
    ends = np.minimum(
        np.maximum(indices + min_sentences, search_forward(min_words)),
        search_forward(sufficient_words),
    )
    starts = np.maximum(
        np.minimum(indices - min_sentences, search_backward(min_words)),
        search_backward(sufficient_words),
    )
    forward_keys = (indices * n_bounds + ends)[ends < n_bounds]
    backward_keys = (starts * n_bounds + indices)[starts >= 0]
    return np.divmod(
        _sorted_unique(np.concatenate([forward_keys, backward_keys])), n_bounds
    )


def _select_fragments(
    word_hashes: np.ndarray,
    doc_starts: np.ndarray,
    spans: np.ndarray,
    size: MinSpanSize,
) -> np.ndarray:
    """Return a fragment's start and end word offsets for each passage with no span strictly inside.

    The fragment starts at the word with the minimum hash, as in winnowing (Schleimer, Wilkerson and
    Aiken, 2003). A passage therefore yields the same fragment wherever it occurs, and neighbouring
    passages usually share it.
    """
    _, passage_starts = expand_ranges(
        doc_starts[:-1], doc_starts[1:] - size.passage_words + 1
    )
    next_span_ends = np.append(spans[1], len(word_hashes))[
        np.searchsorted(spans[0], passage_starts, "right")
    ]
    starts = uncovered_starts = passage_starts[
        next_span_ends >= passage_starts + size.passage_words
    ]
    for shift in range(1, size.passage_words - size.fragment_words + 1):
        starts = np.where(
            word_hashes[uncovered_starts + shift] < word_hashes[starts],
            uncovered_starts + shift,
            starts,
        )
    starts = _sorted_unique(starts)
    return np.array([starts, starts + size.fragment_words])


def _hash_word_starts(text_bytes: bytes, word_starts: np.ndarray) -> np.ndarray:
    """Hash the eight bytes beginning at each word's start offset."""
    byte_windows = np.ndarray(
        len(text_bytes), "<u8", text_bytes + bytes(8), strides=(1,)
    )
    return splitmix64(byte_windows[word_starts])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but faster for non-negative integers that come in a few sorted runs."""
    sorted_values = np.sort(values, kind="stable")
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _remove_spans(batch: pa.StructArray) -> list[tuple]:
    results = []
    for row in batch.to_pylist():
        if row["cuts"] is None:
            results.append((None, 0, 0, []))
            continue
        text, bounds = row["text"], sentence_bounds(row["text"])
        word_ranges = merge_spans(
            [(span["first"], span["end"]) for span in row["cuts"]]
        )
        spans = list(
            map(tuple, _word_offsets(text, bounds)[np.array(word_ranges)].tolist())
        )
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        remaining_text = "".join(
            text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
        )
        n_sentences = sum(
            max(bisect_right(bounds, end) - bisect_left(bounds, start) - 1, 0)
            for start, end in spans
        )
        results.append(
            (remaining_text, n_sentences, len(text) - len(remaining_text), spans)
        )
    return results


def _word_offsets(text: str, bounds: list[int]) -> np.ndarray:
    """Return each word's start offset, given the sentence `bounds`, followed by the text length."""
    is_space = np.strings.isspace(np.frombuffer(f" {text} ".encode("utf-32-le"), "<U1"))
    is_start = is_space[:-1] & ~is_space[1:]
    is_start[bounds] = True
    return np.flatnonzero(is_start)
