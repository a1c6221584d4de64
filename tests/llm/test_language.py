"""Test hyperdimensional language profiles against their definition and on held-out documents."""

import zlib

import numpy as np
import pytest

from resaleworks.llm.language import (
    sum_trigram_vectors,
    count_trigrams,
    identify_languages,
    fit_language_prototypes,
    letter_vectors,
)
from resaleworks.llm.queries import document_languages
from tests.llm.corpus import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import read_table_records


def test_profile_is_weighted_sum_of_products_of_rotated_letter_vectors():
    def rotated_vector(code_point, rotations):
        bits = np.unpackbits(letter_vectors(np.array([code_point]), 256).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    trigrams, counts = count_trigrams(generate_text(1, 3000) + " Ünï 字")
    expected = np.zeros(256, int)
    for trigram, count in zip(trigrams.tolist(), counts.tolist()):
        first = trigram // 2**42
        middle = trigram // 2**21 % 2**21
        last = trigram % 2**21
        expected += (
            round(count**0.5)
            * rotated_vector(first, 2)
            * rotated_vector(middle, 1)
            * rotated_vector(last, 0)
        )
    assert len(trigrams) > 600
    assert sum_trigram_vectors(trigrams, counts, 256).tolist() == expected.tolist()


def test_trigram_counts_ignore_case_and_non_letters():
    actual = count_trigrams("Abc, ÄBC 12 abc")
    expected = count_trigrams("äbc abc\nabc")
    assert np.array_equal(actual, expected) and actual[1].sum() == 9


def test_identifies_languages_of_held_out_documents(spark, data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_records(data, "documents")
    }
    rows = collect_sorted_by_id(document_languages(spark, data))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_handles_texts_without_letters_ties_and_empty_model(spark):
    labelled_rows = [
        ("b", "same text"),
        ("a", "same text"),
        (None, "other"),
        ("c", None),
        ("d", "42"),
    ]
    training_df = spark.createDataFrame(labelled_rows, "lang string, text string")
    prototypes = fit_language_prototypes(training_df)
    assert prototypes.languages == ["a", "b"]
    docs = create_documents_df(spark, [None, "", "12 ½ !", "Same, TEXT."])
    rows = collect_sorted_by_id(identify_languages(docs, prototypes))
    predictions = [(row["lang_pred"], row["score"]) for row in rows]
    assert predictions == [("und", 0)] * 3 + [("a", pytest.approx(1))]
    untrained_result_df = identify_languages(
        docs, fit_language_prototypes(training_df.limit(0))
    )
    assert {row["lang_pred"] for row in collect_sorted_by_id(untrained_result_df)} == {
        "und"
    }


def test_prototypes_do_not_depend_on_partitioning(spark):
    labelled_rows = [("xy"[seed % 2], generate_text(seed, 40)) for seed in range(30)]
    training_df = spark.createDataFrame(labelled_rows, "lang string, text string")
    expected, actual = (
        fit_language_prototypes(training_df.repartition(n_partitions)).vectors
        for n_partitions in (1, 7)
    )
    assert np.array_equal(expected, actual)
