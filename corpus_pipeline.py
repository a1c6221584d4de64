"""Build training tokens from a corpus: filter, deduplicate, decontaminate, mask PII, tokenize.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <output>

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` schema and ignore extra columns. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.llm.byte_pairs import encode_documents
from resaleworks.llm.decontamination import find_contamination
from resaleworks.llm.near_duplicates import drop_near_duplicates
from resaleworks.llm.pseudonyms import pseudonymise, get_session_secret
from resaleworks.llm.quality import apply_quality_rules
from resaleworks.llm.tables import read_corpus_table
from resaleworks.runtime import build_session, new_scratch_path, repartition_if_small

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(docs).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of near duplicates and repeated rows keep one, with the smallest id; null ids come last."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest; keep null texts."""
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    n_chars = F.when(F.col("n_hit") > 0, F.length("clean_text")).otherwise(
        F.col("n_chars")
    )
    cleaned_df = flagged_df.withColumns(
        {"text": F.col("clean_text"), "n_chars": n_chars}
    )
    return cleaned_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, without dropping any rows."""
    return pseudonymise(docs, get_session_secret(spark)).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row; null text produces no tokens."""
    return encode_documents(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("pseudonyms", replace_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
            f"{scratch_dir}/{name}"
        )
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
