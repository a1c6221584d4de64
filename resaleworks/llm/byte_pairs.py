"""Byte-level BPE encoding and decoding, with long texts distributed as overlapping chunks.

Token ids are stored in the format that training jobs read: a binary value of little-endian
unsigned 32-bit integers. Use `unpack_ids` to convert it to an array.
"""

import base64
import os
from array import array
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleworks.llm.columns import (
    digest,
    let,
    named_struct,
    unique_column_name,
    with_fields,
)
from resaleworks.llm.execution import (
    map_arrow_batches,
    materialize_and_release_shuffles,
)
from resaleworks.llm.pre_tokens import PreTokenizer

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Number of characters after a pre-token that can affect its end boundary.
LOOKAHEAD = 2
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_PRE_TOKENS = 250_000
MAX_CACHED_PRE_TOKEN_LENGTH = 64


class Tokenizer:
    """Byte-level BPE tokenizer that loads its vocabulary from a ranks file.

    The file is read on the driver, and the vocabulary is serialized with the tasks. The path
    defaults to `DEFAULT_RANKS_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, ranks_file: str | None = None):
        path = ranks_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE
        )
        with open(path, "rb") as lines:
            self.ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self._splitter = PreTokenizer()

    @cached_property
    def _merged(self) -> dict[str, bytes]:
        return _MergeCache(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return _unpack_to_numpy(
            b"".join(map(self._merged.__getitem__, self._splitter.split(text)))
        )

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the tokens' concatenated raw bytes and the byte offsets of their boundaries."""
        _, offsets, data = self._tokens.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        return data[: offsets[-1]].to_pybytes(), offsets


class _MergeCache(dict):
    """Bounded cache that maps pre-tokens to packed token ids, encoding them on a miss."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern matches the whole input, so tiktoken only applies the BPE merges.
        self._merger = tiktoken.Encoding(
            "merges", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, pre_token: str) -> bytes:
        packed = array("I", self._merger.encode_ordinary(pre_token)).tobytes()
        if len(self) >= MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = packed
        return packed


def encode_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, identical to encoding each text without chunking.

    Texts that fit in one chunk are encoded without a shuffle. Longer texts are deduplicated and
    split into overlapping chunks that are processed in parallel. Null is treated as empty text
    and yields no tokens. Special token strings are encoded as ordinary text. All rows are
    preserved, including duplicates. Existing output columns are overwritten, and empty input
    returns an empty DataFrame.
    """
    if not 2 * LOOKAHEAD <= overlap <= chunk_chars:
        raise ValueError(
            f"The overlap must lie between {2 * LOOKAHEAD} and the chunk size."
        )
    tokenizer = Tokenizer(ranks_file)

    def encode_batch(texts: pa.Array) -> list[bytes]:
        return [tokenizer.encode(text).tobytes() for text in texts.to_pylist()]

    text = F.coalesce("text", F.lit(""))
    encoded = map_arrow_batches(text, encode_batch, "binary")
    is_long = (F.octet_length(text) > chunk_chars) & (F.length(text) > chunk_chars)
    result = with_fields(docs.filter(~is_long), named_struct(token_ids=encoded))

    key_col = unique_column_name(docs, "digest")
    ids_col = unique_column_name(docs, "ids")
    long_docs = materialize_and_release_shuffles(
        docs.filter(is_long).withColumn(key_col, digest(text))
    )
    long_texts = long_docs.select(
        F.col(key_col).alias("digest"), "text"
    ).dropDuplicates(["digest"])
    long_ids = (
        _realign_chunks(_pre_tokenize_chunks(long_texts, chunk_chars, overlap))
        .select("digest", "piece", encoded.alias("ids"))
        .groupBy(F.col("digest").alias(key_col))
        .agg(F.unhex(_concat_in_order(F.hex("ids"), order="piece")).alias(ids_col))
    )
    long_result = with_fields(
        long_docs.join(long_ids, key_col), named_struct(token_ids=F.col(ids_col))
    )
    result = result.union(long_result.drop(key_col, ids_col))
    n_tokens = (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    return with_fields(result, named_struct(n_tokens=n_tokens))


def decode_ids(token_ids: Column, ranks_file: str | None = None) -> Column:
    """Decode packed token ids to raw bytes, which may be invalid UTF-8. Null yields empty bytes."""
    tokenizer = Tokenizer(ranks_file)

    def decode_batch(batch: pa.Array) -> list[bytes]:
        return [
            tokenizer.decode(_unpack_to_numpy(packed))[0]
            for packed in batch.to_pylist()
        ]

    return map_arrow_batches(token_ids, decode_batch, "binary")


def unpack_ids(token_ids: Column) -> Column:
    """Convert packed token ids to an integer array. Null yields an empty array."""

    def unpack_batch(batch: pa.Array) -> list[np.ndarray]:
        return [
            _unpack_to_numpy(packed).astype(np.int32) for packed in batch.to_pylist()
        ]

    return map_arrow_batches(token_ids, unpack_batch, "array<int>")


def _unpack_to_numpy(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", TOKEN_ID_DTYPE)


def _pre_tokenize_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return each chunk's non-overlapping `body` and the pre-token boundaries in both overlaps."""

    def add_overlaps(bodies: Column) -> Column:
        return F.transform(
            bodies,
            lambda body, i: F.concat_ws(
                "", body, F.substring(F.get(bodies, i + 1), 1, overlap)
            ),
        )

    # Split in a single pass; one substring call per chunk would rescan the text from the start.
    bodies = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = texts.select(
        "digest", F.posexplode(let(bodies, add_overlaps)).alias("chunk", "text")
    )
    boundaries = map_arrow_batches(
        F.col("text"),
        partial(_find_overlap_boundaries, PreTokenizer(), chunk_chars, overlap),
        "struct<head: array<int>, tail: array<int>>",
    )
    return chunks.repartition("digest", "chunk").select(
        "digest",
        "chunk",
        F.substring("text", 1, chunk_chars).alias("body"),
        F.inline(F.array(boundaries)),
    )


def _find_overlap_boundaries(
    splitter: PreTokenizer, chunk_chars: int, overlap: int, chunks: pa.Array
) -> list[tuple]:
    """Return the pre-token end offsets in each chunk's overlaps with the previous and next chunk.

    Excludes offsets that truncation may have shifted. Also excludes offsets that follow
    whitespace, which is split differently at the end of the input.
    """
    boundaries = []
    for chunk in chunks.to_pylist():
        stable_ends = [
            end
            for end in accumulate(map(len, splitter.split(chunk)))
            if (end <= overlap or chunk_chars < end <= len(chunk) - LOOKAHEAD)
            and not chunk[end - 1].isspace()
        ]
        head = [end for end in stable_ends if end <= overlap]
        boundaries.append(
            (head, [end - chunk_chars for end in stable_ends if end > chunk_chars])
        )
    return boundaries


def _realign_chunks(chunks: DataFrame) -> DataFrame:
    """Regroup chunks into pieces that start and end at pre-token boundaries of the full text.

    The pattern has no lookbehind, so two scans stay in sync after their first common boundary.
    If a single pre-token spans the overlap, there is no such boundary and the chunks are merged.
    """
    chunk_window = Window.partitionBy("digest").orderBy("chunk")
    boundary = F.array_min(F.array_intersect(F.lag("tail").over(chunk_window), "head"))
    numbered = chunks.withColumn("seam", boundary).withColumn(
        "piece", F.count("seam").over(chunk_window)
    )
    split_offset = F.coalesce("seam", F.lit(0))
    segments = F.array(
        named_struct(piece=F.col("piece") - 1, text=F.left("body", split_offset)),
        named_struct(piece=F.col("piece"), text=F.substr("body", split_offset + 1)),
    )
    return (
        numbered.select("digest", "chunk", F.inline(segments))
        .repartition("digest", "piece")
        .groupBy("digest", "piece")
        .agg(_concat_in_order(F.col("text"), order="chunk").alias("text"))
    )


def _concat_in_order(parts: Column, order: str) -> Column:
    """Concatenate the `parts` of each group, sorted by the `order` column."""
    collected = F.collect_list(named_struct(place=F.col(order), part=parts))
    return F.array_join(F.sort_array(collected)["part"], "")
