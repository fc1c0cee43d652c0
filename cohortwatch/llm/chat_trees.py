"""Merge conversations into prefix trees so that shared leading turns are stored and computed once.

A tree is one training sequence, with its turns in depth-first order. A token attends to the intervals of its
turn's ancestors and causally within its own turn, and keeps the position id it has in the unmerged conversation.

Sorting conversations by their turns makes those with a common prefix adjacent, in depth-first order.
A tree ends when the first turn changes or its token budget is exhausted. Conversations with the same first turn
go to one task unless they would fill many trees: a hot key, such as a widely shared system prompt, is split across
tasks by cumulative size. A conversation that is too long to share a tree is itself distributed: its turns are
tokenized in range-sorted blocks, and their offsets are computed from running totals.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cohortwatch.llm.batches import (
    Texts,
    to_record_batches,
    lengths_to_offsets,
    concat_ranges,
)
from cohortwatch.llm.chat_template import ChatTemplate, escape
from cohortwatch.llm.frames import SPANS_TYPE, iter_text_slices
from cohortwatch.llm.tokens import Encoder, read_vocabulary
from cohortwatch.operators.ordering import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    apply_window_across_blocks,
    next_row,
    number_rows,
    running_total,
    with_running_values,
)
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint, stage

MAX_TOKENS = 32_768

# Bytes of text with the same first turn assigned to one task, per token of the budget: about eight full trees.
_BLOCK_BYTES_PER_TOKEN = 32

# Upper bound on the byte length of a token in common vocabularies.
_MAX_TOKEN_LENGTH = 128

_TOKEN_SCHEMA = "token_ids array<int>, n_learnt int"
_NODE_SCHEMA = f"tree_id bigint, start bigint, depth bigint, position bigint, ancestors {SPANS_TYPE}, conv_ids array<bigint>, {_TOKEN_SCHEMA}"


class _Turn(NamedTuple):
    """A formatted turn. The loss mask covers the ``n_learnt`` tokens before the closing marker."""

    token_ids: np.ndarray
    n_learnt: int


def build_chat_trees(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | PathLike | None = None,
    max_tokens: int | None = MAX_TOKENS,
    in_order: bool = False,
) -> DataFrame:
    """Format and merge ``conversations(conv_id, turn, role, text)`` into prefix trees, one row per node (turn).

    A node's ``token_ids``, ``position_ids`` and ``loss_mask`` begin at offset ``start`` of sequence ``tree_id``.
    ``ancestors`` lists the intervals of that sequence it may attend to, and ``conv_ids`` the conversations
    that end at it. A tree has one root turn and at most ``max_tokens`` tokens; the next tree repeats any shared
    turns it needs. A longer conversation gets its own tree and is not truncated. With ``max_tokens=None``,
    every shared turn appears exactly once, and each distinct first turn yields one sequence, built by one task.

    The nodes of a tree are contiguous and in depth-first order, except that those of an oversized conversation,
    whose ``tree_id`` is negative, stay spread across partitions unless ``in_order`` is set.

    Turns are ordered by ``turn`` (nulls last), role and text; duplicate rows become repeated turns. A null role or
    text is treated as empty, and all rows with a null id form one conversation. Other columns are dropped.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    schema = to_arrow_schema(DataType.fromDDL(_NODE_SCHEMA))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("id")).alias(
        "conversation"
    )
    turn_order = [F.asc_nulls_last("turn"), "role", "text"]
    turns, oversized_turns = _split_oversized_conversations(
        conversations.select(conversation_key, "turn", role, text), template, max_tokens
    )

    control_strings = template.control_strings(vocabulary)
    tokenize = partial(_format_turns, template, vocabulary)
    escaped_columns = [
        escape(F.col(name), control_strings).alias(name) for name in ("role", "text")
    ]
    turn_columns = [
        "conversation.id",
        (F.col("role") == template.learnt_role).alias("learnt"),
        *escaped_columns,
    ]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _merge_into_trees(_iter_turns(tokenize(batches)), max_tokens or math.inf),
            schema,
        )

    ranked = skew_aware_join(
        turns, _rank_conversations(turns, max_tokens), "conversation"
    )
    blocks = ranked.repartition("block").sortWithinPartitions("rank", *turn_order)
    nodes = blocks.select("block", "rank", *turn_columns).mapInArrow(
        merge_partition, _NODE_SCHEMA
    )
    if oversized_turns is not None:
        numbered = number_rows(
            oversized_turns, ["tree_id", *turn_order]
        ).withColumnRenamed("row_no", POSITION_COLUMN)
        blocks = numbered.select(
            "tree_id",
            F.spark_partition_id().alias(BLOCK_COLUMN),
            POSITION_COLUMN,
            *turn_columns,
        )
        tokenized = blocks.mapInArrow(
            tokenize,
            f"tree_id bigint, {BLOCK_COLUMN} int, {POSITION_COLUMN} bigint, id bigint, {_TOKEN_SCHEMA}",
        )
        linear_trees = _build_linear_trees(stage(tokenized))
        nodes = nodes.unionByName(
            sort_depth_first(linear_trees) if in_order else linear_trees
        )
    return _with_positions_and_masks(nodes)


def sort_depth_first(nodes: DataFrame) -> DataFrame:
    """Repartition nodes by tree and sort them depth-first, so that readers can stream whole sequences."""
    return nodes.repartition("tree_id").sortWithinPartitions("tree_id", "start")


def _split_oversized_conversations(
    turns: DataFrame, template: ChatTemplate, max_tokens: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return turns of conversations that may fit a tree, and of any oversized ones with a negative ``tree_id`` each."""
    if max_tokens is None:
        return turns, None
    min_tokens = sum(
        F.ceil(F.octet_length(name) / _MAX_TOKEN_LENGTH) for name in ("role", "text")
    )
    sizes = turns.groupBy("conversation").agg(
        F.sum(min_tokens + len(template.markers)).alias("least_tokens")
    )
    oversized = checkpoint(
        sizes.where(F.col("least_tokens") > max_tokens).select("conversation")
    )
    if oversized.isEmpty():
        return turns, None
    tree_ids = number_rows(oversized, ["conversation"]).selectExpr(
        "conversation", "-row_no AS tree_id"
    )
    return skew_aware_join(
        turns, oversized, "conversation", "left_anti"
    ), skew_aware_join(turns, tree_ids, "conversation")


def _rank_conversations(turns: DataFrame, max_tokens: int | None) -> DataFrame:
    """Assign each conversation a 0-based ``rank`` by its turn hashes and a task ``block``, without shuffling text."""
    turn_key = F.struct(
        F.isnull("turn"), "turn", F.xxhash64("role", "text").alias("hash")
    )
    n_bytes = F.expr("sum(octet_length(role) + octet_length(text) + 1) AS n_bytes")
    paths = turns.groupBy("conversation").agg(
        F.sort_array(F.collect_list(turn_key))["hash"].alias("path"), n_bytes
    )
    ranked = number_rows(checkpoint(paths), ["path", "conversation"])
    ranked = ranked.selectExpr(
        "conversation", "row_no - 1 AS rank", "path[0] AS block", "n_bytes"
    )
    if max_tokens is not None:
        with_totals = with_running_values(
            ranked, ["rank"], ["block"], so_far=running_total(F.col("n_bytes"))
        )
        sub_block = F.expr(
            f"(so_far - n_bytes) div {_BLOCK_BYTES_PER_TOKEN * max_tokens}"
        )
        ranked = checkpoint(
            with_totals.withColumn("block", F.xxhash64("block", sub_block))
        )
    return ranked.select("conversation", "rank", "block")


def _format_turns(
    template: ChatTemplate, vocabulary: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize turns, replacing the ``learnt``, ``role`` and ``text`` columns with the :class:`_Turn` fields."""
    tokenizer = template.tokenizer(vocabulary)
    marker_ids = [tokenizer.token_to_id(marker) for marker in template.markers]
    role_encoder = Encoder(tokenizer)
    text_encoder = Encoder(tokenizer)
    for batch, texts in iter_text_slices(batches):
        role_ids, role_offsets = role_encoder.encode(Texts.of(batch["role"]))
        text_ids, text_offsets = text_encoder.encode(texts)
        role_lengths = np.diff(role_offsets)
        text_lengths = np.diff(text_offsets)
        offsets = lengths_to_offsets(role_lengths + text_lengths + len(marker_ids))
        opening_idx = offsets[:-1]
        separator_idx = offsets[:-1] + 1 + role_lengths
        ids = np.empty(offsets[-1], np.int32)
        ids[opening_idx], ids[separator_idx], ids[offsets[1:] - 1] = marker_ids
        (
            ids[concat_ranges(opening_idx + 1, role_lengths)],
            ids[concat_ranges(separator_idx + 1, text_lengths)],
        ) = (role_ids, text_ids)
        n_loss_tokens = pa.array(
            text_lengths * batch["learnt"].to_numpy(zero_copy_only=False), pa.int32()
        )
        batch = batch.drop_columns(["learnt", "role", "text"])
        batch = batch.append_column(
            "token_ids", pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        )
        yield batch.append_column("n_learnt", n_loss_tokens)


def _iter_turns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, int | None, _Turn]]:
    for batch in batches:
        ids, offsets = (
            batch["token_ids"].values.to_numpy(),
            batch["token_ids"].offsets.to_pylist(),
        )
        ids_per_turn = (ids[start:end] for start, end in itertools.pairwise(offsets))
        turns = map(_Turn, ids_per_turn, batch["n_learnt"].to_pylist())
        yield from zip(
            *(batch[name].to_pylist() for name in ("block", "rank", "id")), turns
        )


def _merge_into_trees(
    turns: Iterator[tuple[int, int, int | None, _Turn]], max_tokens: float
) -> Iterator[dict]:
    """Merge sorted conversations into trees. Each can only share a prefix with the previous conversation's ``path``."""
    tree: list[dict] = []
    path: list[dict] = []
    current_block = None
    for (block, rank, conv_id), rows in itertools.groupby(turns, itemgetter(0, 1, 2)):
        conv_turns = [turn for *_, turn in rows]
        matches = (
            np.array_equal(node["token_ids"], turn.token_ids)
            for node, turn in zip(path, conv_turns)
        )
        path = path[: sum(itertools.takewhile(bool, matches))]
        n_new_tokens = sum(len(turn.token_ids) for turn in conv_turns[len(path) :])
        if (
            not path
            or block != current_block
            or _node_end(tree[-1]) + n_new_tokens > max_tokens
        ):
            yield from tree
            tree, path, current_block = [], [], block
        for turn in conv_turns[len(path) :]:
            tree.append(
                _make_node(
                    turn,
                    path[-1] if path else None,
                    _node_end(tree[-1]) if tree else 0,
                    rank,
                )
            )
            path.append(tree[-1])
        path[-1]["conv_ids"].append(conv_id)
    yield from tree


def _make_node(turn: _Turn, parent: dict | None, start: int, rank: int) -> dict:
    position, ancestors = 0, []
    if parent:
        position = parent["position"] + len(parent["token_ids"])
        ancestors = [*parent["ancestors"], (parent["start"], _node_end(parent))]
        if len(ancestors) > 1 and ancestors[-2][1] == parent["start"]:
            ancestors[-2:] = [(ancestors[-2][0], _node_end(parent))]
    return {
        "tree_id": parent["tree_id"] if parent else rank,
        "start": start,
        "depth": parent["depth"] + 1 if parent else 0,
        "position": position,
        "ancestors": ancestors,
        "conv_ids": [],
        **turn._asdict(),
    }


def _node_end(node: dict) -> int:
    return node["start"] + len(node["token_ids"])


def _build_linear_trees(blocks: DataFrame) -> DataFrame:
    """Build the nodes of non-branching trees, where each turn attends to all preceding turns."""
    n_tokens = F.size("token_ids")
    window_exprs = {
        "end": running_total(n_tokens),
        "n_turns": running_total(F.lit(1)),
        "following": next_row(POSITION_COLUMN),
    }
    with_offsets = apply_window_across_blocks(
        blocks, ["tree_id"], **window_exprs
    ).withColumn("start", F.col("end") - n_tokens)
    return with_offsets.selectExpr(
        "tree_id",
        "start",
        "n_turns - 1 AS depth",
        "start AS position",
        "IF(start = 0, array(), array(named_struct('start', 0L, 'end', start))) AS ancestors",
        "IF(following IS NULL, array(id), array()) AS conv_ids",
        *_Turn._fields,
    )


def _with_positions_and_masks(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "tree_id",
        "start",
        "depth",
        "token_ids",
        "sequence(int(position), int(position) + size(token_ids) - 1) AS position_ids",
        "array_repeat(false, size(token_ids) - n_learnt - 1) || array_repeat(true, n_learnt) || array(false) loss_mask",
        "ancestors",
        "conv_ids",
    )
