"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding). A text is encoded by summing its trigram vectors
(bundling), weighted by the square root of their counts so that frequent trigrams don't dominate.
A language's prototype encodes all of its training texts, and each text is assigned the language
whose prototype has the highest cosine similarity.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.arrays import SPACE_BYTE, splitmix64
from resaleworks.llm.columns import with_fields
from resaleworks.llm.execution import (
    limit_batch_size,
    map_arrow_batches,
    set_default_arrow_batch_size,
)
from resaleworks.runtime import collect_bounded

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 languages. Capped because the prototypes are sent to every task.
MAX_LANGUAGES = 10_000
CODE_POINT_BITS = 21
WORD_BITS = 64


class LanguagePrototypes(NamedTuple):
    """Language labels in alphabetical order, each with an L2-normalized prototype vector."""

    languages: list[str]
    vectors: np.ndarray


def fit_language_prototypes(
    docs: DataFrame, dimensions: int = 2048
) -> LanguagePrototypes:
    """Fit one prototype per `lang` from `text`, ignoring rows where either column is null.

    Trigram counts are pre-aggregated within each task to avoid skew from a dominant language. All
    sums use integers, so the prototypes are independent of partitioning.
    """
    if dimensions % WORD_BITS or dimensions < 3 * WORD_BITS:
        raise ValueError(
            f"There must be {3 * WORD_BITS} dimensions or more, in {WORD_BITS}s."
        )
    set_default_arrow_batch_size(docs.sparkSession)
    language_vectors = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(
            _count_trigrams_by_language, "lang string, trigram bigint, n bigint"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_sum_vectors_by_language, dimensions),
            "lang string, axis bigint, n bigint",
        )
        .groupBy("lang", "axis")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "n")))["n"].alias("vector"))
    )
    rows = sorted(collect_bounded(language_vectors, MAX_LANGUAGES, "languages"))
    vectors = np.array([row.vector for row in rows], np.float64).reshape(-1, dimensions)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguagePrototypes([row.lang for row in rows], vectors / norms)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to its prototype clipped to [0, 1].

    Only `text` is read, and it is never truncated. The result is "und" with score 0 if the text is
    null or has no letters, or if there are no prototypes. Ties are broken alphabetically by
    language. All rows are preserved, including duplicates. Existing columns with the output names
    are overwritten, and empty input produces empty output.
    """
    predict = partial(_predict, prototypes)
    schema = "struct<lang_pred: string, score: double>"
    return with_fields(docs, map_arrow_batches(F.col("text"), predict, schema))


def count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lowercase trigrams centered on a letter, and their counts.

    Non-letters are treated as spaces. Each trigram's code points are packed into one integer.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, SPACE_BYTE).astype(np.int64)
    packed = (
        code_points[:-2] << 2 * CODE_POINT_BITS
        | code_points[1:-1] << CODE_POINT_BITS
        | code_points[2:]
    )
    return np.unique(packed[is_letter[1:-1]], return_counts=True)


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each code point to a bit-packed vector in which a set bit represents -1."""
    word_indices = np.arange(dimensions // WORD_BITS, dtype=np.uint64)
    return splitmix64(splitmix64(code_points.astype(np.uint64))[:, None] + word_indices)


def sum_trigram_vectors(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors, weighting each by the rounded square root of its count."""
    code_points = (trigrams >> np.arange(3)[:, None] * CODE_POINT_BITS) & (
        (1 << CODE_POINT_BITS) - 1
    )
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    unrotated = letter_vectors(alphabet, dimensions)
    rotated_once = np.roll(unrotated, 1, axis=1)
    rotated_twice = np.roll(unrotated, 2, axis=1)
    weights = np.rint(np.sqrt(counts)).astype(np.int64)
    negative_counts = np.zeros(dimensions, np.int64)
    # Summing in uint8 is fastest, so apply weights bit by bit, 255 rows at a time to avoid overflow.
    for bit in range(int(weights.max(initial=0)).bit_length()):
        selected = letter_indices.compress((weights >> bit) & 1, axis=1)
        for start in range(0, selected.shape[1], 255):
            last, middle, first = selected[:, start : start + 255]
            trigram_vectors = (
                rotated_twice.take(first, 0)
                ^ rotated_once.take(middle, 0)
                ^ unrotated.take(last, 0)
            )
            sign_bits = np.unpackbits(trigram_vectors.view(np.uint8), axis=1)
            negative_counts += (
                sign_bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << bit
            )
    return weights.sum() - 2 * negative_counts


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in limit_batch_size(batches):
        for language in pc.unique(batch["lang"]):
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        trigrams, counts = count_trigrams(" ".join(batch["text"].to_pylist()))
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(counts)), "trigram": trigrams, "n": counts}
        )


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        vector = sum_trigram_vectors(
            batch["trigram"].to_numpy(), batch["n"].to_numpy(), dimensions
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, dimensions),
                "axis": np.arange(dimensions),
                "n": vector,
            }
        )


def _predict(
    prototypes: LanguagePrototypes, texts: pa.Array
) -> list[tuple[str, float]]:
    predictions = []
    for text in texts.to_pylist():
        trigrams, counts = count_trigrams(text or "")
        if len(trigrams) and prototypes.languages:
            vector = sum_trigram_vectors(
                trigrams, counts, prototypes.vectors.shape[1]
            ).astype(np.float64)
            similarities = np.vecdot(prototypes.vectors, vector) / np.linalg.norm(
                vector
            )
            best_index = similarities.argmax()
            predictions.append(
                (
                    prototypes.languages[best_index],
                    min(max(similarities[best_index], 0.0), 1.0),
                )
            )
        else:
            predictions.append((UNDETERMINED, 0.0))
    return predictions
