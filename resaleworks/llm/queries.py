"""Predefined corpus queries, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.llm.byte_pairs import decode_ids, encode_documents
from resaleworks.llm.chat import format_conversations, read_conversations
from resaleworks.llm.decontamination import find_contamination
from resaleworks.llm.language import identify_languages, fit_language_prototypes
from resaleworks.llm.licenses import scan_licenses
from resaleworks.llm.near_duplicates import group_near_duplicates
from resaleworks.llm.pseudonyms import pseudonymise, get_session_secret
from resaleworks.llm.quality import REPETITIVE, TOO_SHORT, apply_quality_rules
from resaleworks.llm.repeated_spans import remove_repeated_spans
from resaleworks.llm.tables import read_corpus_table
from resaleworks.llm.token_counts import count_tokens
from resaleworks.runtime import repartition_if_small


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, in total and per section (lead and paragraphs)."""
    counts_df = count_tokens(_read_documents(spark, folder))
    return counts_df.select(
        "doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest `held_out`."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, folder).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    prototypes = fit_language_prototypes(docs.filter(~F.col("held_out")))
    return identify_languages(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: its size, the matched items and the matched spans."""
    benchmark_df = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_documents(spark, folder), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and `kept`."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics = {name: F.col(name) for name in report}
    base_failed = TOO_SHORT.rejects(metrics) | REPETITIVE.rejects(metrics)
    quality_df = apply_quality_rules(_read_documents(spark, folder), report=report)
    return quality_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    return encode_documents(
        _read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with the positions of the base phrases."""
    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII replaced."""
    pseudonymised_df = pseudonymise(
        _read_documents(spark, folder), get_session_secret(spark)
    )
    return pseudonymised_df.select("doc_id", "text", "n_pii", "pii_kinds")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    grouped_df = group_near_duplicates(_read_documents(spark, folder))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without duplicate passages, plus removal counts and spans."""
    return remove_repeated_spans(_read_documents(spark, folder)).select(
        "doc_id", "text", "n_removed_sentences", "n_removed_chars", "removed_spans"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as trees, read them back as a trainer would, and hash the results."""
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, folder, "documents"))
