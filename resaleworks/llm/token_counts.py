"""Token counts per document field or section, computed by tokenizing the full text once.

Tokenizing sections separately gives counts that don't sum to the total, because a token can cross
a section boundary. Instead, token character spans are range-joined with section spans, and an
attribution rule assigns each token to at most one section. Both sides of the join are in the same
row, so no shuffle is needed.
"""

import re
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.arrays import byte_to_char_spans, expand_ranges
from resaleworks.llm.byte_pairs import Tokenizer
from resaleworks.llm.columns import named_struct, with_fields
from resaleworks.llm.execution import map_arrow_batches

Section = tuple[str | None, int | None, int | None]

SECTIONS_SCHEMA = "array<struct<name: string, start: int, end: int>>"
TOKEN_COUNTS_SCHEMA = """struct<n_tokens: bigint, n_crossing: bigint, n_unassigned: bigint,
    sections: array<struct<name: string, start: int, end: int, n_tokens: bigint>>>"""

# Each rule scores a section from the start and end of its overlap with a token; the highest wins.
ATTRIBUTION_RULES = {
    "most": lambda start, end: end - start,
    "first": lambda start, end: -start,
    "last": lambda start, end: end,
}

LINE_PATTERN = re.compile(r"[^\n]+")
SENTENCE_END_PATTERN = re.compile(r"[.!?]\s+")


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: str = "most",
    ranks_file: str | None = None,
) -> DataFrame:
    """Add `n_tokens`, `sections` (each with its own `n_tokens`), `n_crossing` and `n_unassigned`.

    `sections` is an array of (name, start, end) with zero-based, end-exclusive code point offsets,
    and defaults to the result of `split_sections`. A token that overlaps several sections counts
    as crossing and is assigned by `rule` to the section containing "most" of its characters, or
    the "first" or "last" of them. Ties, such as between nested sections, go to the section listed
    first. A token that overlaps no section is unassigned, so the section counts and `n_unassigned`
    sum to `n_tokens`.

    Null text and null section arrays are treated as empty. Sections that are null, empty, out of
    range or missing a bound get no tokens. Each text is tokenized whole, regardless of length.
    All rows are preserved, including duplicates. Existing columns with the same name as an output
    column are overwritten, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    fields = {"text": F.coalesce("text", F.lit(""))}
    if sections is not None:
        fields["sections"] = sections.cast(SECTIONS_SCHEMA)
    count_batch = partial(_count_batch_tokens, Tokenizer(ranks_file), rule)
    return with_fields(
        docs,
        map_arrow_batches(named_struct(**fields), count_batch, TOKEN_COUNTS_SCHEMA),
    )


def count_field_tokens(
    docs: DataFrame, fields: Mapping[str, Column], separator: str = "\n", **options: str
) -> DataFrame:
    """Concatenate fields into `text` and count tokens per field, treating nulls as empty."""
    values = [F.coalesce(value.cast("string"), F.lit("")) for value in fields.values()]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(
            named_struct(name=F.lit(name), start=start, end=start + F.length(value))
        )
        start = start + F.length(value) + len(separator)
    doc_struct = named_struct(
        text=F.concat_ws(separator, *values), sections=F.array(*sections)
    )
    return count_tokens(with_fields(docs, doc_struct), F.col("sections"), **options)


def split_sections(text: str) -> list[Section]:
    """Split into a "lead" (first sentence and trailing space) and a "paragraph" per line after it."""
    sections = [("paragraph", *line.span()) for line in LINE_PATTERN.finditer(text)]
    if sections:
        _, start, end = sections[0]
        terminator = SENTENCE_END_PATTERN.search(text, start, end)
        lead_end = terminator.end() if terminator else end
        sections[:1] = [("lead", start, lead_end)] + [("paragraph", lead_end, end)] * (
            lead_end < end
        )
    return sections


def _count_batch_tokens(
    tokenizer: Tokenizer, rule: str, batch: pa.StructArray
) -> list[tuple]:
    counts = []
    for row in batch.to_pylist():
        if "sections" in row:
            input_sections = row["sections"] or []
            sections = [
                tuple(section.values()) if section else (None,) * 3
                for section in input_sections
            ]
        else:
            sections = split_sections(row["text"])
        text_bytes, offsets = tokenizer.decode(tokenizer.encode(row["text"]))
        counts.append(
            _attribute_tokens(
                *byte_to_char_spans(text_bytes, offsets[:-1], offsets[1:]),
                sections,
                rule,
            )
        )
    return counts


def _attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: list[Section], rule: str
) -> tuple:
    """Range-join sorted token spans to sections and count each token in its top-scoring section."""
    spans = [
        (0, 0) if None in span or span[0] >= span[1] else span for _, *span in sections
    ]
    section_starts, section_ends = np.array(spans, np.int64).reshape(-1, 2).T
    section_idx, token_idx = expand_ranges(
        np.searchsorted(ends, section_starts, "right"),
        np.searchsorted(starts, section_ends, "left"),
    )
    is_crossing = np.bincount(token_idx, minlength=len(starts))[token_idx] > 1
    candidates = section_idx[is_crossing]
    crossing_idx = token_idx[is_crossing]
    scores = ATTRIBUTION_RULES[rule](
        np.maximum(starts[crossing_idx], section_starts[candidates]),
        np.minimum(ends[crossing_idx], section_ends[candidates]),
    )
    order = np.lexsort((candidates, -scores, crossing_idx))
    best_sections = candidates[order][np.diff(crossing_idx[order], prepend=-1) > 0]
    counts = np.bincount(
        np.concatenate([section_idx[~is_crossing], best_sections]),
        minlength=len(sections),
    )
    sections_with_counts = [
        (*section, count) for section, count in zip(sections, counts.tolist())
    ]
    return (
        len(starts),
        len(best_sections),
        len(starts) - int(counts.sum()),
        sections_with_counts,
    )
