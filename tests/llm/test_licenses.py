"""Test license signatures, the keyword prefilter and overlap resolution on synthetic notices."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from resaleworks.llm.license_signatures import SIGNATURES
from resaleworks.llm.licenses import (
    Detection,
    match_signatures,
    resolve_overlaps,
    scan_licenses,
)
from resaleworks.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    plain_words,
)
from tests.support import read_table_records

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Apache License,\n * Version 2.0; all rights reserved": [
        "apache-2",
        "proprietary",
    ],
    "under the GNU Lesser General Public Licence, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "the GNU General Public License, version 3.": ["gpl-3"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "This picture is not in the public domain.": [],
    "Tous droits RÉSERVÉS": ["proprietary"],
    "Er kam mit dem Zug; submit license plates, gplus": [],
}


def test_assigns_most_specific_label_and_matches_scan_without_prefilter(spark):
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(scan_licenses(create_documents_df(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        words = [word.encode() for word in plain_words(text)]
        expected_detections = resolve_overlaps(match_signatures(words, SIGNATURES))
        assert (row["n_words"], row["labels"]) == (len(words), NOTICES.get(text, []))
        assert row["detections"] == [
            detection._asdict() for detection in expected_detections
        ]
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_signature_match_contains_its_keyword(hypothesis_data):
    for signature in SIGNATURES:
        pattern = re.compile(signature.pattern.encode())
        example = hypothesis_data.draw(st.from_regex(pattern, fullmatch=True))
        assert signature.keyword.encode() in example.split(), signature


def test_resolves_overlaps_by_priority_then_containment():
    high_priority = Detection(2, 4, "strong", 3, False)
    low_priority = Detection(0, 9, "weak", 1, False)
    outer = Detection(10, 15, "outer", 1, False)
    same_span = Detection(10, 15, "a twin", 1, False)
    inner = Detection(11, 13, "inner", 1, False)
    partial_overlap = Detection(14, 17, "beside", 1, False)
    base = Detection(3, 4, "base", 0, True)
    resolved = resolve_overlaps(
        [low_priority, high_priority, inner, outer, same_span, partial_overlap, base]
    )
    assert resolved == [high_priority, base, outer, partial_overlap]


def test_base_phrases_match_brute_force_on_stored_documents(spark, data):
    phrases = {
        "mit": ["under", "the", "mit", "license"],
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
    }
    rows = collect_sorted_by_id(document_licenses(spark, data))
    for document, row in zip(read_table_records(data, "documents"), rows, strict=True):
        words = plain_words(document["text"])
        labels_by_position = {
            i: label
            for label, phrase in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
    assert {"mit", "gpl-3", "proprietary"} <= {row["labels"] for row in rows}
