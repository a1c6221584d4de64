"""Test that each corpus pipeline stage is applied. All documents and addresses are synthetic."""

import struct

import corpus_pipeline
from resaleworks.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_sorted_by_id,
    library_encoding,
    plain_words,
    generate_text,
)

BENCHMARK_QUESTION = " ".join(plain_words(generate_text(0, 15)))


def write_corpus(spark, data_dir, rows):
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200) + " and more",
        3: None,
        4: "too short",
        # Quality filtering runs first, so deduplication can't keep this over its clean near duplicate.
        5: generate_text(6, 200).upper(),
        6: generate_text(6, 200),
        7: f"{generate_text(7, 50)} {BENCHMARK_QUESTION}",
        8: f"{generate_text(8, 500)} {BENCHMARK_QUESTION}",
        9: f"{generate_text(9, 100)} ann@example.com",
        10: generate_text(10, 8000),
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    output_rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows + rows[:1]))
    )
    assert [row["doc_id"] for row in output_rows] == [1, 6, 8, 9, 10]
    output_texts = {row["doc_id"]: row["text"] for row in output_rows}
    assert all(output_texts[doc_id] == texts[doc_id] for doc_id in (1, 6, 10))
    assert output_texts[8] == texts[8].removesuffix(BENCHMARK_QUESTION)
    assert (
        output_texts[9].startswith(generate_text(9, 100))
        and "ann@example.com" not in output_texts[9]
    )
    for row in output_rows:
        token_ids = struct.unpack(f"<{row['n_tokens']}I", row["token_ids"])
        assert list(token_ids) == library_encoding().encode_ordinary(row["text"])
        assert row["n_chars"] == len(row["text"])


def test_each_stage_handles_nulls_column_collisions_and_empty_input(spark, tmp_path):
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        (None, generate_text(1, 50), None, None, None),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = source_df.selectExpr(
        "*", "false AS kept", "true AS contaminated", "7 AS token_ids"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes[:5] == source_df.dtypes
        assert result_df.count() == (1 if name == "quality_rules" else 3)
        assert stage(spark, docs.filter("doc_id < 0"), data_dir).count() == 0
