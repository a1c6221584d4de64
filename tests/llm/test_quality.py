"""Test quality metrics against their definitions, plus rule ordering and short-circuiting."""

from collections import Counter

from pyspark.sql import functions as F

from resaleworks.llm.quality import (
    QualityRule,
    RuleProfile,
    apply_quality_rules,
    order_rules,
    profile_rules,
)
from resaleworks.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    spaced_words,
)
from tests.support import read_table_records

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_by_hand(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx\r\nx",
        "#*$%&|<> @",
    ]
    texts += [generate_text(seed, 5 * seed, vocabulary=2) for seed in range(40)]
    rows = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, texts), report=METRIC_COLUMNS)
    )
    assert [tuple(map(row.get, METRIC_COLUMNS)) for row in rows] == list(
        map(measure_by_hand, texts)
    )


def test_each_rule_rejects_documents_that_violate_it(spark):
    # Synthetic low-quality documents.
    words = generate_text(1, 100).split()
    cases = {
        None: " ".join(words[:20]),
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:20]),
        "repeated_lines": " ".join(words) + "\nagain" * 4,
        "symbols": " ".join(f"{word}#" for word in words),
        "shouting": " ".join(words).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1050))),
        "word_length": " ".join(word * 5 for word in words),
        "undecodable": " ".join(words) + "�" * 10,
        "placeholder": "Lorem ipsum dolor " + " ".join(words),
    }
    rows = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, list(cases.values())))
    )
    assert [(row["rejected_by"], row["kept"]) for row in rows] == [
        (name, name is None) for name in cases
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("slow", "twin", "cheap", "rare", "idle")
    ]
    costs = {"slow": 100, "twin": 11, "cheap": 10, "rare": 5, "idle": 1}
    rejections = {
        frozenset({"cheap", "twin"}): 30,
        frozenset({"slow"}): 50,
        frozenset({"rare"}): 5,
    }
    ordered_rules = order_rules(rules, RuleProfile(costs, rejections))
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "rare",
        "slow",
        "idle",
        "twin",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    docs = create_documents_df(
        spark, [generate_text(seed, 10 + seed) for seed in range(100)]
    )
    slow_rule = QualityRule(
        "slow",
        lambda m: (F.sha2(F.repeat(m["text"], 5000), 512) > "") & (m["n_words"] < 60),
    )
    cheap_rule = QualityRule("cheap", lambda m: m["n_words"] < 50)
    profile = profile_rules(docs, [slow_rule, cheap_rule])
    assert {tuple(sorted(names)): n for names, n in profile.rejections.items()} == {
        ("cheap", "slow"): 40,
        ("slow",): 10,
        (): 50,
    }
    assert order_rules([slow_rule, cheap_rule], profile) == [cheap_rule, slow_rule]


def test_rules_short_circuit_after_first_rejection(spark):
    empty_text_rule = QualityRule("empty", lambda m: m["n_words"] == 0)
    raising_rule = QualityRule(
        "fragile", lambda m: F.when(m["n_words"] == 0, F.raise_error("reached")) == 1
    )
    result_df = apply_quality_rules(
        create_documents_df(spark, ["", "some words"]),
        [empty_text_rule, raising_rule],
        sample_rows=0,
    )
    assert [row["rejected_by"] for row in collect_sorted_by_id(result_df)] == [
        "empty",
        None,
    ]


def test_filter_results_match_quality_labels(spark, data):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(document_quality(spark, data))
    }
    for document in read_table_records(data, "documents"):
        row, expected = rows_by_id[document["doc_id"]], measure_by_hand(
            document["text"]
        )
        assert tuple(map(row.get, METRIC_COLUMNS)) == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_table_records(data, "labels")
    ]
    is_correct = [
        row["kept"] == quality_label
        for row, quality_label in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
