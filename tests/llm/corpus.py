"""Helpers for building small test corpora. All texts are synthetic."""

import base64
import functools
import os
import random
import re

import pyarrow as pa
import tiktoken

from resaleworks.llm.byte_pairs import DEFAULT_RANKS_FILE
from tests.support import collect_as_dicts

# The published pre-tokenization regex for the BPE rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Covers null and blank texts, unusual whitespace, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\n\nÉcole  ÉCOLE école\x1c İstanbul\x85ß x\x00y\n",
    "数据处理。很好！ 👩‍👩‍👧 é 𝔘𝔫𝔦 it's we'll <|endoftext|> 12,345.6  \n",
    "123 ... 456 !!!",
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrt")
    return "".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def create_documents_df(spark, texts, ids=None, partitions=3):
    """Create a (doc_id, text) DataFrame. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted_by_id(df):
    """Collect the rows as dicts sorted by `doc_id`."""
    return sorted(collect_as_dicts(df), key=lambda row: row["doc_id"])


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@functools.cache
def library_encoding():
    """Return a reference tiktoken encoding with the default ranks and its own pre-tokenization."""
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
