"""Detect and remove benchmark passages in training documents.

Each task builds a word-level FM-index for every shard (a few megabytes of documents) that it reads
and searches it for all benchmark n-grams. The corpus is therefore never shuffled, frequent passages
cannot become hot keys, and matches are exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    WordBatch,
    byte_to_char_spans,
    expand_ranges,
    merge_spans,
    split_words,
    word_bounds,
)
from resaleworks.llm.columns import named_struct, unique_column_name, with_fields
from resaleworks.llm.execution import (
    map_arrow_batches,
    materialize_and_release_shuffles,
)
from resaleworks.llm.fm_index import FmIndex

CONTAMINATION_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,
    hit_spans: array<struct<first_word: int, end_word: int, start: int, end: int>>, rest: string>"""
# Separator symbol between the documents of a shard; word symbols start above this value.
BORDER = 1


class BenchmarkBlock(NamedTuple):
    """The ids and words of a block of benchmark items."""

    ids: list[str]
    words: WordBatch


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_percent: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `hit_spans`, `clean_text` and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Documents are searched for every n-gram of `window` words in `benchmark` (item_id, text);
    shorter items are matched in full. A word inside any match is a hit, and a document is
    contaminated if at least `threshold_percent` of its words are hits. `hit_spans` holds the
    merged matches as half-open word and code point ranges, which are removed from `clean_text`.
    `item_ids` are sorted as strings.

    A null text has no words and stays null, and an item without words matches nothing. Item ids
    are deduplicated, and a null id is treated as "". A document that exceeds the shard size gets
    its own shard. A benchmark over `block_bytes` is searched in blocks, with one pass per block.
    All rows are preserved, including duplicates. Existing output columns are overwritten, and
    empty input returns an empty DataFrame.
    """
    state_col = unique_column_name(docs, "findings")
    df = docs.withColumn(state_col, F.lit(None).cast(CONTAMINATION_SCHEMA))
    state = F.col(state_col)
    for block_index, items in enumerate(_split_benchmark(benchmark, block_bytes)):
        df = materialize_and_release_shuffles(df) if block_index else df
        # Broadcast a plain tuple so that executors can deserialize it without this package.
        block = docs.sparkSession.sparkContext.broadcast((items.ids, *items.words))
        shard = named_struct(
            text=F.col("text"), spans=state["hit_spans"], ids=state["item_ids"]
        )
        new_state = map_arrow_batches(
            shard, partial(_search_shard, block, window), CONTAMINATION_SCHEMA
        )
        df = with_fields(df, named_struct(**{state_col: new_state}))
    results = named_struct(
        **{name: state[name] for name in ("n_words", "n_hit", "item_ids", "hit_spans")},
        clean_text=F.coalesce(state["rest"], "text"),
        contaminated=(state["n_hit"] > 0)
        & (100 * state["n_hit"] >= threshold_percent * state["n_words"]),
    )
    return with_fields(df, results).drop(state_col)


def _split_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Hash-partition items so that each block fits in `block_bytes`, excluding its largest item."""
    items = benchmark.filter(F.isnotnull("text")).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text"
    )
    items = items.distinct().withColumn(
        "size", F.octet_length("id") + F.octet_length("text") + 8
    )
    n_blocks = 1
    while True:
        block = F.pmod(F.xxhash64("id", "text"), n_blocks)
        sizes = items.groupBy(block).agg((F.sum("size") - F.max("size")).alias("size"))
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            break
        n_blocks = n_blocks * max_size // block_bytes + 1
    for block_index in range(n_blocks):
        table = items.filter(block == block_index).toArrow()
        words = split_words(table["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        yield BenchmarkBlock(table["id"].to_pylist(), words)


def _search_shard(block: Broadcast, window: int, shard: pa.StructArray) -> list[tuple]:
    """Return each document's matches for this block, merged with those from earlier blocks."""
    texts, prev_spans, prev_ids = shard.flatten()
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    spans, item_ids = _find_window_matches(
        words, BenchmarkBlock(block.value[0], WordBatch(*block.value[1:])), window
    )
    results = []
    prev_results = zip(
        np.diff(words.first).tolist(), prev_spans.to_pylist(), prev_ids.to_pylist()
    )
    for doc, (n_words, prev_hits, ids) in enumerate(prev_results):
        hits = merge_spans(
            spans[doc] + [(s["first_word"], s["end_word"]) for s in prev_hits or []]
        )
        hit_spans, clean_text = (
            _remove_hit_spans(texts[doc].as_py(), hits) if hits else ([], None)
        )
        n_hit = sum(end - start for start, end in hits)
        results.append(
            (
                n_words,
                n_hit,
                sorted(item_ids[doc].union(ids or [])),
                hit_spans,
                clean_text,
            )
        )
    return results


def _find_window_matches(
    words: WordBatch, items: BenchmarkBlock, window: int
) -> tuple[dict, dict]:
    """Return the word spans and item ids of matching n-grams, both keyed by document index."""
    index = FmIndex(np.insert(words.ids + BORDER + 1, words.first[1:], BORDER))
    doc_starts = words.first + np.arange(len(words.first))

    shard_word_ids = pc.index_in(items.words.vocabulary, value_set=words.vocabulary)
    symbols = (
        pc.add(shard_word_ids, BORDER + 1).fill_null(-1).to_numpy()[items.words.ids]
    )
    item_starts = items.words.first[:-1]
    item_ends = items.words.first[1:]
    item_indices, starts = expand_ranges(
        item_starts,
        np.maximum(item_ends - window + 1, np.minimum(item_starts + 1, item_ends)),
    )
    ends = np.minimum(starts + window, item_ends[item_indices])
    # Skip windows containing a word that is not in the shard's vocabulary; they cannot match.
    missing_counts = np.cumulative_sum(symbols < 0, include_initial=True)
    in_vocab = missing_counts[starts] == missing_counts[ends]
    item_indices = item_indices[in_vocab]
    starts = starts[in_vocab]
    ends = ends[in_vocab]
    lows, highs = index.search(symbols, starts, ends)

    # Identical windows share an index row range, so deduplicate them to locate each only once.
    has_match = lows < highs
    ranges = np.column_stack([lows, highs, ends - starts])[has_match]
    phrases, window_to_phrase = np.unique(ranges, axis=0, return_inverse=True)
    item_ids_by_phrase = defaultdict(set)
    for phrase, item in zip(
        window_to_phrase.ravel().tolist(), item_indices[has_match].tolist()
    ):
        item_ids_by_phrase[phrase].add(items.ids[item])
    phrase_indices, rows = expand_ranges(phrases[:, 0], phrases[:, 1])
    positions = index.locate(rows)
    docs = np.searchsorted(doc_starts, positions, "right") - 1
    offsets = positions - doc_starts[docs]
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for doc, offset, length in zip(
        docs.tolist(), offsets.tolist(), phrases[phrase_indices, 2].tolist()
    ):
        spans[doc].append((offset, offset + length))
    for doc, phrase in set(zip(docs.tolist(), phrase_indices.tolist())):
        item_ids[doc] |= item_ids_by_phrase[phrase]
    return spans, item_ids


def _remove_hit_spans(
    text: str, hits: list[tuple[int, int]]
) -> tuple[list[tuple], str]:
    """Return the word spans with code point offsets appended, and the text with them removed."""
    text_bytes = text.encode()
    word_starts, word_ends = word_bounds(text_bytes.translate(PUNCTUATION_SPLIT_TABLE))
    first_word, end_word = np.array(hits).T
    starts, ends = np.array(
        byte_to_char_spans(text_bytes, word_starts[first_word], word_ends[end_word - 1])
    ).tolist()
    clean_text = "".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, None])
    )
    return [(*hit, *span) for hit, span in zip(hits, zip(starts, ends))], clean_text
