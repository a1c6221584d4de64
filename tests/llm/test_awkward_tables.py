"""Contract tests for all document operators, covering edge-case inputs and query plans."""

import re

import pytest
from pyspark.sql import functions as F

from resaleworks.llm import queries
from resaleworks.llm.byte_pairs import encode_documents
from resaleworks.llm.decontamination import find_contamination
from resaleworks.llm.language import identify_languages, fit_language_prototypes
from resaleworks.llm.licenses import scan_licenses
from resaleworks.llm.near_duplicates import group_near_duplicates
from resaleworks.llm.pseudonyms import pseudonymise
from resaleworks.llm.quality import apply_quality_rules
from resaleworks.llm.repeated_spans import remove_repeated_spans
from resaleworks.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_encoding,
    generate_text,
)
from tests.support import collect_as_dicts

# Synthetic text. The content that operators should detect is placed at the very end.
TEXT_PREFIX = "A first sentence. " + "Then comes a long one" + " and on" * 12 + ".\n"
TEXT_SUFFIX = f"\n{TEXT_PREFIX}Write to a@example.com about the final question, under the MIT license"
LONG_TEXT = (
    TEXT_PREFIX
    + generate_text(1, 60_000)
    + " "
    + "x😀" * 20_000
    + "y" * 40_000
    + TEXT_SUFFIX
)


def contamination(docs):
    benchmark_df = docs.sparkSession.createDataFrame(
        [(1, "the final question")], ["item_id", "text"]
    )
    return find_contamination(docs, benchmark_df)


def languages(docs):
    return identify_languages(
        docs, fit_language_prototypes(docs.withColumn("lang", F.lit("xx")))
    )


def is_fully_encoded(row):
    return row["n_tokens"] == len(library_encoding().encode_ordinary(LONG_TEXT))


OPERATORS = {
    "token counts": (count_tokens, is_fully_encoded),
    "languages": (
        languages,
        lambda row: row["lang_pred"] == "xx" and row["score"] > 0.99,
    ),
    "contamination": (contamination, lambda row: row["n_hit"] == 3),
    "quality": (
        lambda docs: apply_quality_rules(docs, report=["n_repeat_words"]),
        lambda row: row["n_repeat_words"] == 2 * len(TEXT_PREFIX.split()),
    ),
    "encoding": (encode_documents, is_fully_encoded),
    "licenses": (scan_licenses, lambda row: row["labels"] == ["mit"]),
    "pseudonyms": (
        lambda docs: pseudonymise(docs, "made up"),
        lambda row: row["n_pii"] == 1,
    ),
    "near duplicates": (group_near_duplicates, lambda row: row["n_shingles"] > 60_000),
    "repeated spans": (
        remove_repeated_spans,
        lambda row: row["n_removed_chars"] == len(TEXT_PREFIX),
    ),
}
# Intermediate column names used by the operators, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "_digest",
    "_ids",
    "_words",
    "_findings",
    "_rank",
    "_group",
    "size",
    "a.b `c`",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(
    spark, name
):
    operator, check_long_text_row = OPERATORS[name]
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id", LONG_TEXT]
    docs = create_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 30]
    )
    empty_df = operator(docs.where(F.col("doc_id") < 0))
    assert empty_df.count() == 0

    added_columns = [
        column for column in empty_df.columns if column not in docs.columns
    ]
    colliding_columns = {
        column: F.lit("mine")
        for column in [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_columns)]
    }
    result_df = operator(docs.withColumns(colliding_columns))
    assert sorted(result_df.dtypes) == sorted(
        empty_df.dtypes + [(n, "string") for n in INTERNAL_COLUMN_NAMES]
    )
    rows = collect_as_dicts(result_df)
    assert len(rows) == len(texts)
    assert all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    first, second = [row for row in rows if row["doc_id"] == 20]
    assert first == second
    [long_text_row] = [row for row in rows if row["doc_id"] == 30]
    assert check_long_text_row(long_text_row)


@pytest.mark.filterwarnings("ignore:Set spark")
@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (queries.document_quality, 0),
        (queries.pseudonymised_documents, 0),
        (queries.section_token_counts, 1),
        (queries.benchmark_contamination, 1),
        (queries.document_licenses, 1),
    ],
)
def test_plans_prune_columns_and_have_at_most_one_python_step(
    spark, small_data, query, python_steps, capsys
):
    query(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert len(re.findall("EvalPython|InArrow|InPandas", plan)) == python_steps
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "hashpartitioning" not in plan and "Join" not in plan
