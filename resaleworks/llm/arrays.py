"""Executor-side NumPy helpers shared by several operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


# Tables for `bytes.translate` that lowercase A-Z and replace word separators with spaces.
# All separators are ASCII, so UTF-8 input needs no decoding.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts; text i spans `ids[first[i]:first[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Split texts into words using one of the translation tables above. Nulls yield no words."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = b" ".join(raw_texts).translate(translation_table)
    starts, ends = word_bounds(normalized)
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), normalized.translate(None, b" ")),
        ),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
    )
    return WordBatch(words.dictionary, words.indices.to_numpy(), text_offsets)


def word_bounds(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes."""
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def byte_to_char_spans(
    utf8_bytes: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert UTF-8 byte spans to spans of the code points they overlap."""
    if utf8_bytes.isascii():
        return starts, ends
    continuation_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes, np.uint8) & 0xC0 == 0x80
    )
    return (
        starts - np.searchsorted(continuation_offsets, starts, "right"),
        ends - np.searchsorted(continuation_offsets, ends, "left"),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
