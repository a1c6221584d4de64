"""Detect license statements in documents using prioritized signatures.

Text is tokenized into words, so comment markers, line breaks and punctuation are ignored. A keyword
prefilter runs only the signatures whose keyword occurs in the text, so most documents skip regex
matching entirely.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.arrays import PUNCTUATION_SPLIT_TABLE
from resaleworks.llm.columns import with_fields
from resaleworks.llm.execution import map_arrow_batches
from resaleworks.llm.license_signatures import CONFIDENCE, SIGNATURES, Signature

LICENSE_SCAN_SCHEMA = """struct<n_words: bigint, labels: array<string>, score: double,
    detections: array<struct<
        first_word: bigint, end_word: bigint, label: string, priority: int, is_base: boolean
    >>>"""


class Detection(NamedTuple):
    """A signature match spanning the half-open word range [first_word, end_word)."""

    first_word: int
    end_word: int
    label: str
    priority: int
    is_base: bool


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add `n_words`, `detections` in text order, their sorted distinct `labels`, and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A match is suppressed if it overlaps a higher-priority match or is contained in one of equal
    priority; ties on identical spans are broken by signature order. Base phrase matches are never
    suppressed. The score is the highest detection confidence, or 0 if there are no detections.

    Null text is treated as empty. Texts are scanned without truncation or a shuffle. All rows are
    preserved, including duplicates. Existing columns with the output names are overwritten, and
    empty input produces empty output.
    """
    by_keyword = defaultdict(list)
    for index, signature in enumerate(signatures):
        by_keyword[signature.keyword.encode()].append((index, signature))
    return with_fields(
        docs,
        map_arrow_batches(
            F.col("text"),
            partial(_scan_licenses, dict(by_keyword)),
            LICENSE_SCAN_SCHEMA,
        ),
    )


def match_signatures(
    words: list[bytes], signatures: Sequence[Signature]
) -> list[Detection]:
    """Return all whole-word matches, in signature order."""
    normalized_text = b" " + b" ".join(words) + b" "
    matches = [
        (match.span(), signature)
        for signature in signatures
        for match in re.finditer(
            f" (?:{signature.pattern})(?= )".encode(), normalized_text
        )
    ]
    space_offsets = (
        list(accumulate((len(word) + 1 for word in words), initial=0))
        if matches
        else []
    )
    return [
        Detection(
            bisect_left(space_offsets, start),
            bisect_left(space_offsets, end),
            label,
            priority,
            is_base,
        )
        for (start, end), (label, priority, _, _, is_base) in matches
    ]


def resolve_overlaps(matches: list[Detection]) -> list[Detection]:
    """Return unsuppressed matches. Denials suppress others but are unlabeled and not returned."""
    accepted = []
    matches_by_position = defaultdict(list)
    for match in sorted(
        matches, key=lambda m: (-m.priority, m.first_word - m.end_word)
    ):
        positions = range(match.first_word, match.end_word)
        is_suppressed = any(
            other.priority > match.priority
            or (
                other.first_word <= match.first_word
                and match.end_word <= other.end_word
            )
            for position in positions
            for other in matches_by_position[position]
        )
        if match.is_base or not is_suppressed:
            accepted.append(match)
            for position in positions:
                matches_by_position[position].append(match)
    return sorted(match for match in accepted if match.label)


def _scan_licenses(
    by_keyword: dict[bytes, list[tuple[int, Signature]]], texts: pa.Array
) -> list[tuple]:
    keywords, results = frozenset(by_keyword), []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words = text.translate(PUNCTUATION_SPLIT_TABLE).split()
        candidates = sorted(
            entry for word in keywords.intersection(words) for entry in by_keyword[word]
        )
        detections = (
            resolve_overlaps(match_signatures(words, [s for _, s in candidates]))
            if candidates
            else []
        )
        score = max(
            (CONFIDENCE[detection.priority] for detection in detections), default=0.0
        )
        results.append(
            (len(words), sorted({d.label for d in detections}), score, detections)
        )
    return results
