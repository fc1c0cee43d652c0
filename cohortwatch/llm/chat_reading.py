"""Decode conversations from prefix trees using only the model inputs: ids, masks and attention intervals."""

import hashlib
import itertools
from collections import deque
from collections.abc import Iterator
from operator import attrgetter
from os import PathLike
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cohortwatch.llm.batches import (
    to_record_batches,
    lengths_to_offsets,
    slice_by_size,
    to_struct_array,
)
from cohortwatch.llm.chat_template import ChatTemplate, unescape
from cohortwatch.llm.tokens import Decoder, read_vocabulary
from cohortwatch.operators.skew import skew_aware_join

_DECODED_SCHEMA = "role string, text string, learnt_text string, formatted string"
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TOKENS_AT_ONCE = 1_000_000


class _DecodedNode(NamedTuple):
    """A decoded turn. It attends to ``n_attended`` earlier tokens, which end at ``parent_end`` (exclusive)."""

    tree_id: int
    start: int
    n_tokens: int
    parent_end: int
    n_attended: int
    first_position: int | None
    conv_ids: list[int | None]
    role: str
    text: str
    learnt_text: str
    formatted_chars: int


class _Beginning(NamedTuple):
    """Cumulative sizes and digests of the conversation prefix from the root to offset ``end``. Empty by default."""

    end: int = 0
    n_tokens: int = 0
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    spoken: Any = None
    learnt: Any = None

    def followed_by(self, node: _DecodedNode) -> "_Beginning":
        return _Beginning(
            node.start + node.n_tokens,
            self.n_tokens + node.n_tokens,
            self.n_turns + 1,
            self.loss_chars + len(node.learnt_text),
            self.formatted_chars + node.formatted_chars,
            _extend_digest(self.spoken, f"{node.role}\n{node.text}\n"),
            _extend_digest(self.learnt, node.learnt_text),
        )


def read_turns(
    nodes: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | PathLike | None = None,
) -> DataFrame:
    """Reconstruct conversations from stored trees by decoding the tokens that each final turn attends to.

    Returns ``(conv_id, turn, role, text, learnt_text, formatted)``, with turns numbered from 0. The nodes
    do not need to be sorted.
    """
    vocabulary = read_vocabulary(tokenizer_file)

    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decoder = Decoder(template.tokenizer(vocabulary))
        yield from (
            to_struct_array(**_decode_turns(decoder, template, token_ids, masks))
            for token_ids, masks in batches
        )

    decoded = F.arrow_udf(decode, _DECODED_SCHEMA)("token_ids", "loss_mask")
    turns = nodes.select(
        "tree_id", "start", F.col("depth").alias("turn"), decoded.alias("decoded")
    )
    final_turns = nodes.select(
        "tree_id",
        "ancestors",
        F.col("start").alias("last"),
        F.explode("conv_ids").alias("conv_id"),
    )
    start = F.col("start")
    is_attended = (start == F.col("last")) | F.exists(
        "ancestors", lambda span: (span.start <= start) & (start < span.end)
    )
    return (
        skew_aware_join(turns, final_turns, "tree_id")
        .where(is_attended)
        .select("conv_id", "turn", "decoded.*")
    )


def digest_conversations(
    nodes: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | PathLike | None = None,
) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation decoded from ``nodes``, for auditing the trees.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline, and ``loss_sha256`` covers the
    text selected by the loss mask. Each tree is traversed once, so a shared turn is decoded and hashed once, no
    shuffle is needed, and conversations can be of any length.

    The nodes must be built with ``in_order`` or sorted with ``sort_depth_first``. The job fails if a node's ancestor
    intervals do not form a path to the root through earlier nodes, or its position ids do not continue that path.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    schema = to_arrow_schema(DataType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _traverse_trees(
                _iter_nodes(batches, Decoder(template.tokenizer(vocabulary)), template)
            ),
            schema,
        )

    first_pos = "get(position_ids, 0)"
    return nodes.selectExpr(
        *("tree_id", "start", "conv_ids", "token_ids", "loss_mask"),
        "size(token_ids) AS n_tokens",
        "coalesce(array_max(ancestors.end), 0) AS parent_end",
        "aggregate(ancestors, 0L, (n, span) -> n + span.end - span.start) AS n_attended",
        f"IF(position_ids = sequence({first_pos}, {first_pos} + size(token_ids) - 1), {first_pos}, NULL) AS first_position",
    ).mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _decode_turns(
    decoder: Decoder, template: ChatTemplate, token_ids: pa.Array, masks: pa.Array
) -> dict[str, pa.Array]:
    ids = token_ids.flatten().to_numpy()
    mask = masks.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
    formatted = decoder.decode(ids, offsets)
    loss_text = decoder.decode(
        ids[mask], np.searchsorted(np.flatnonzero(mask), offsets)
    )
    role, text = template.parse(formatted)
    return {
        "role": role,
        "text": text,
        "learnt_text": unescape(loss_text),
        "formatted": formatted,
    }


def _iter_nodes(
    batches: Iterator[pa.RecordBatch], decoder: Decoder, template: ChatTemplate
) -> Iterator[_DecodedNode]:
    for batch in batches:
        for row_slice in slice_by_size(batch["n_tokens"].to_numpy(), _TOKENS_AT_ONCE):
            columns = dict(zip(batch.schema.names, batch[row_slice].columns))
            columns |= _decode_turns(
                decoder, template, columns["token_ids"], columns["loss_mask"]
            )
            columns["formatted_chars"] = pc.utf8_length(columns["formatted"])
            yield from map(
                _DecodedNode,
                *(columns[name].to_pylist() for name in _DecodedNode._fields),
            )


def _traverse_trees(nodes: Iterator[_DecodedNode]) -> Iterator[dict]:
    for tree_id, tree_nodes in itertools.groupby(nodes, attrgetter("tree_id")):
        # An oversized conversation (negative tree_id) never backtracks, so keep only its latest prefix.
        path = deque([_Beginning()], maxlen=1 if tree_id < 0 else None)
        for node in tree_nodes:
            while path and path[-1].end != node.parent_end:
                path.pop()
            if not path or path[-1].n_tokens != node.n_attended:
                raise ValueError(
                    f"The turn at {node.start} of tree {tree_id} does not come after its ancestors."
                )
            if node.first_position != node.n_attended:
                raise ValueError(
                    f"The turn at {node.start} of tree {tree_id} has wrong position ids."
                )
            path.append(prefix := path[-1].followed_by(node))
            for conv_id in node.conv_ids:
                digests = {
                    "turns_sha256": prefix.spoken.hexdigest(),
                    "loss_sha256": prefix.learnt.hexdigest(),
                }
                yield {"conv_id": conv_id, **prefix._asdict(), **digests}


def _extend_digest(digest, text: str):
    """Return a copy of the running SHA-256 ``digest`` (or a new one if it is None) updated with ``text``."""
    digest = digest.copy() if digest else hashlib.sha256()
    digest.update(text.encode())
    return digest
