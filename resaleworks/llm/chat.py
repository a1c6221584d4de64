"""Format conversations for training as prefix trees, so that shared prefixes are stored once.

A turn is serialized as `### role:`, a newline, the text, `</turn>` and a newline. Control strings
and backslashes in a role or text are backslash-escaped, so content can never open or close a turn
and round-trips exactly.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleworks.llm.arrays import merge_spans
from resaleworks.llm.byte_pairs import Tokenizer
from resaleworks.llm.columns import named_struct
from resaleworks.llm.execution import (
    arrow_type,
    limit_batch_size,
    set_default_arrow_batch_size,
    materialize_and_release_shuffles,
)
from resaleworks.runtime import get_fixed_partition_count

TREE_SCHEMA = """tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start: int, end: int, n_conversations: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: bigint, last_turn: int>>"""
CONVERSATION_SCHEMA = """conv_id bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string"""
ROWS_PER_BATCH = 64

HEADER, FOOTER = "### {role}:\n", "</turn>\n"
TURN_PATTERN = re.compile(r"### ((?:[^\\:]|\\.)*+):\n(.*?)</turn>\n", re.DOTALL)
# Matches a backslash, the third and later "#" in a run, and the slash in "</turn>".
ESCAPE_PATTERN = re.compile(r"[\\#/](?:(?<=\\)|(?<=###)|(?<=</)(?=turn>))")
UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def format_conversations(
    turns: DataFrame,
    ranks_file: str | None = None,
    trained_role: str = "assistant",
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one row per conversation prefix tree.

    `input_ids` holds each turn of a tree once, in depth-first order. `position_ids` count from
    the start of the conversation, and `loss_mask` covers the texts of `trained_role`, excluding
    turn markers. A token attends to its turn's `ancestors` intervals and to earlier tokens in
    that turn; `n_conversations` is the turn's loss weight. `conversations` records the last turn
    of each conversation, and the first conversation's id is used as the `tree_id`.

    Sorting conversations by their turns puts them in depth-first order. Most are sorted within
    their partition: those with no shared prefix, or only prefixes frequent enough to fill trees
    in every task. Only the rest are shuffled again, using range partitioning. A tree is emitted
    at `max_tokens` or `max_conversations`, and the next tree repeats any shared prefix. A
    conversation over `max_tokens` is never split, and its tree contains no other turns. The input
    is scanned twice.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become repeated turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    message = named_struct(
        **{name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    )
    sortable_turn = named_struct(
        is_last=F.isnull("turn"), turn=F.col("turn"), said=message
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = named_struct(conv_id=F.col("conv_id").cast("bigint"))
    keyed_turns = turns.select(join_key.alias("key"), sortable_turn.alias("placed"))
    max_frequency = max_conversations * get_fixed_partition_count(turns.sparkSession)
    rare_prefix_keys = _find_rare_prefix_keys(keyed_turns, max_frequency)
    conversations = (
        keyed_turns.groupBy("key")
        .agg(F.sort_array(F.collect_list("placed"))["said"].alias("turns"))
        .join(rare_prefix_keys.withColumn("moves", F.lit(True)), "key", "left")
        .select("key.conv_id", "turns", "moves")
        .withColumn("path", F.transform("turns", lambda turn: F.xxhash64(turn)))
    )
    locally_sorted = conversations.filter(F.isnull("moves")).sortWithinPartitions(
        "path", "conv_id"
    )
    globally_sorted = conversations.filter("moves").orderBy("path", "conv_id")
    build_trees = partial(
        _build_trees, Tokenizer(ranks_file), trained_role, max_tokens, max_conversations
    )
    return _map_records(
        locally_sorted.union(globally_sorted).select("conv_id", "turns"),
        build_trees,
        TREE_SCHEMA,
    )


def read_conversations(trees: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, its `turns` (role, text), and `loss_text`, the
    unescaped text covered by the loss mask.
    """
    projected = trees.select("input_ids", "loss_mask", "turns", "conversations")
    return _map_records(
        projected, partial(_decode_trees, Tokenizer(ranks_file)), CONVERSATION_SCHEMA
    )


def escape(text: str) -> str:
    """Escape control strings and backslashes in the text."""
    return ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return UNESCAPE_PATTERN.sub(r"\1", text)


def _find_rare_prefix_keys(keyed_turns: DataFrame, max_frequency: int) -> DataFrame:
    """Return the `key` of each conversation with a prefix that occurs 2 to `max_frequency` times.

    Only hashes are shuffled. A collision can affect a conversation's partition, but never its
    content.
    """
    turn_window = Window.partitionBy("key").orderBy("is_last", "turn", "said")
    prefix_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes = materialize_and_release_shuffles(
        keyed_turns.select(
            "key",
            "placed.is_last",
            "placed.turn",
            F.xxhash64("placed.said").alias("said"),
        )
        .withColumn("step", F.xxhash64(F.row_number().over(turn_window), "said"))
        .select("key", F.bit_xor("step").over(prefix_window).alias("opening"))
    )
    # Materialize before joining back so that adaptive query execution can split skewed prefixes.
    rare_prefixes = materialize_and_release_shuffles(
        prefixes.groupBy("opening")
        .count()
        .filter(F.col("count").between(2, max_frequency))
    )
    return materialize_and_release_shuffles(
        prefixes.join(rare_prefixes, "opening", "left_semi").select("key").distinct()
    )


class _ConversationTree:
    """Prefix tree built from sorted conversations, each branching off the previous one."""

    def __init__(self) -> None:
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[tuple[int | None, int]] = []
        self._path: list[int] = []

    def shared_turns(self, messages: list[dict]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (ids, loss mask) for each leading turn shared with the previous conversation."""
        shared_tokens = []
        for index, message in zip(self._path, messages):
            if self.turns[index]["said"] != message:
                break
            shared_tokens.append(self.turns[index]["tokens"])
        return shared_tokens

    def add(
        self, conv_id: int | None, messages: list[dict], tokens: list[tuple]
    ) -> None:
        """Add a conversation, given the token ids and loss mask of each of its turns."""
        n_shared = len(self.shared_turns(messages))
        del self._path[n_shared:]
        for message, (ids, mask) in zip(messages[n_shared:], tokens[n_shared:]):
            ancestors = []
            if self._path:
                parent = self.turns[self._path[-1]]
                ancestors = merge_spans(
                    [*parent["ancestors"], (parent["start"], parent["end"])]
                )
            self._path.append(len(self.turns))
            node = {
                "start": self.size,
                "end": self.size + len(ids),
                "ancestors": ancestors,
            }
            self.turns.append(
                node | {"n_conversations": 0, "said": message, "tokens": (ids, mask)}
            )
            self.size += len(ids)
        for index in self._path:
            self.turns[index]["n_conversations"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def as_row(self) -> tuple:
        """Return the tree as a tuple matching `TREE_SCHEMA`."""
        ids, masks = zip(*[turn["tokens"] for turn in self.turns])
        positions = [
            np.arange(len(token_ids))
            + sum(end - start for start, end in turn["ancestors"])
            for turn, token_ids in zip(self.turns, ids)
        ]
        id_arrays = [
            np.concatenate(parts).astype(np.int32) for parts in (ids, positions)
        ]
        tree_id = self.conversations[0][0]
        return (
            tree_id,
            *id_arrays,
            np.concatenate(masks),
            self.turns,
            self.conversations,
        )


def _map_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which yields output rows as tuples, to each partition's Arrow batches."""
    set_default_arrow_batch_size(df.sparkSession)
    row_type = arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(func(limit_batch_size(batches)), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_partition, schema)


def _build_trees(
    tokenizer: Tokenizer,
    trained_role: str,
    max_tokens: int,
    max_conversations: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    def encode_turn(role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode markers and text separately so that no token crosses a loss mask boundary."""
        header = HEADER.format(role=escape(role).replace(":", r"\:"))
        parts = [tokenizer.encode(part) for part in (header, escape(text), FOOTER)]
        mask = np.repeat([False, role == trained_role, False], list(map(len, parts)))
        return np.concatenate(parts), mask

    tree = _ConversationTree()
    for batch in batches:
        for conv_id, messages in zip(
            batch["conv_id"].to_pylist(), batch["turns"].to_pylist()
        ):
            shared_turns = tree.shared_turns(messages)
            new_turns = [
                encode_turn(**message) for message in messages[len(shared_turns) :]
            ]
            is_too_long = (
                new_turns
                and tree.size + sum(len(ids) for ids, _ in new_turns) > max_tokens
            )
            if tree.size and (
                is_too_long or len(tree.conversations) >= max_conversations
            ):
                yield tree.as_row()
                tree = _ConversationTree()
            tree.add(conv_id, messages, shared_turns + new_turns)
    if tree.size:
        yield tree.as_row()


def _decode_trees(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    def decode(ids: np.ndarray) -> str:
        return tokenizer.decode(ids)[0].decode()

    for batch in batches:
        for ids, mask, turns, conversations in zip(*batch.columns):
            ids, mask = (
                column.values.to_numpy(zero_copy_only=False) for column in (ids, mask)
            )
            for conversation in conversations.as_py():
                last_turn = turns[conversation["last_turn"]].as_py()
                spans = [*last_turn["ancestors"], last_turn]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted, loss_text = decode(ids[indices]), decode(
                    ids[indices[mask[indices]]]
                )
                messages = [
                    tuple(map(unescape, turn))
                    for turn in TURN_PATTERN.findall(formatted)
                ]
                yield conversation["conv_id"], formatted, messages, unescape(loss_text)
