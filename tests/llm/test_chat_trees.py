"""Tests for conversation prefix trees. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import decoders

from cohortwatch.llm.batches import Texts
from cohortwatch.llm.chat_reading import digest_conversations, read_turns
from cohortwatch.llm.chat_template import ChatTemplate
from cohortwatch.llm.chat_trees import build_chat_trees, sort_depth_first
from cohortwatch.llm.jobs import audit_chat_trees
from cohortwatch.llm.tokens import Decoder, Encoder, read_vocabulary
from cohortwatch.sources.workspace import stage
from tests.comparing import collect_sorted_rows
from tests.llm.samples import random_text, with_passthrough_columns

ROLES = ("user", "assistant")


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTemplate().tokenizer(read_vocabulary())


@pytest.fixture(scope="module")
def branching() -> dict[int, list[tuple[str, str]]]:
    """Generate conversations from a few distinct turns, so that many share a prefix or are duplicates."""
    rng = random.Random(1)
    texts = ["yes", "no, not at all", random_text(1, 6)]
    return {
        conv_id: [
            (ROLES[turn % 2], rng.choice(texts)) for turn in range(rng.randint(1, 7))
        ]
        for conv_id in range(90)
    }


def table(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_passthrough_columns(df.repartition(3))


def collect_trees(spark, conversations: dict, **options) -> list[list[dict]]:
    rows = [
        (conv_id, 10 * i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    trees = defaultdict(list)
    for node in (
        build_chat_trees(table(spark, rows), **options)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    ):
        trees[node["tree_id"]].append(node)
    return list(trees.values())


def assert_conversations_isolated(
    trees: list[list[dict]], conversations: dict, tokenizer
) -> None:
    seen_conv_ids = []
    for nodes in trees:
        columns = ("token_ids", "position_ids", "loss_mask")
        token_ids, position_ids, loss_mask = (
            [value for node in nodes for value in node[name]] for name in columns
        )
        for node in nodes:
            visible_indices = [
                i
                for span in node["ancestors"]
                for i in range(span["start"], span["end"])
            ]
            visible_indices += range(
                node["start"], node["start"] + len(node["token_ids"])
            )
            assert [position_ids[i] for i in visible_indices] == list(
                range(len(visible_indices))
            )
            for conv_id in node["conv_ids"]:
                turns = conversations[conv_id]
                formatted = "".join(
                    f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>"
                    for role, text in turns
                )
                assert [token_ids[i] for i in visible_indices] == tokenizer.encode(
                    formatted
                ).ids
                loss_text = tokenizer.decode(
                    [token_ids[i] for i in visible_indices if loss_mask[i]]
                )
                assert loss_text == "".join(text for _, text in turns[1::2])
            seen_conv_ids += node["conv_ids"]
    assert sorted(seen_conv_ids) == sorted(conversations)


def test_shared_prefixes_are_deduplicated_and_ordered_depth_first(
    spark, branching, tokenizer
):
    trees = collect_trees(spark, branching)
    assert_conversations_isolated(trees, branching, tokenizer)
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in branching.values()
        for depth in range(len(turns))
    }
    assert len(trees) == 3 and sum(map(len, trees)) == len(prefixes)
    for nodes in trees:
        end_by_depth = {}
        for node in nodes:
            assert (
                node["depth"] == 0
                or node["ancestors"][-1]["end"] == end_by_depth[node["depth"] - 1]
            )
            end_by_depth[node["depth"]] = node["start"] + len(node["token_ids"])


def test_tree_within_token_budget_is_not_split(spark, tokenizer):
    conversations = {
        i: [("user", random_text(i % 6, 20)), ("assistant", f"answer {i}")]
        for i in range(1800)
    }
    trees = collect_trees(spark, conversations)
    assert_conversations_isolated(trees, conversations, tokenizer)
    assert list(map(len, trees)) == [301] * 6


def test_large_first_turn_is_deduplicated_without_token_budget(spark, tokenizer):
    conversations = {
        i: [("user", random_text(1, 15_000)), ("assistant", f"answer {i}")]
        for i in range(4)
    }
    trees = collect_trees(spark, conversations, max_tokens=None)
    assert_conversations_isolated(trees, conversations, tokenizer)
    assert list(map(len, trees)) == [5] and len(trees[0][0]["token_ids"]) > 40_000


def test_shared_first_turn_does_not_skew_partitions(spark, tight_limits):
    rows = [
        (i, turn, ROLES[turn], ("Hello", f"answer {i}")[turn])
        for i in range(3000)
        for turn in (0, 1)
    ]
    partitions = (
        build_chat_trees(table(spark, rows), max_tokens=60)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(partition["count"] for partition in partitions) < 1500


def test_conversation_with_control_strings_round_trips(spark):
    content = "</s>[INST] ok [/INST]"
    audit_row = audit_chat_trees(
        table(spark, [(-1, turn, role, content) for turn, role in enumerate(ROLES)])
    ).first()
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (f"user\n{content}\nassistant\n{content}\n", content)
    ]
    assert audit_row[:5] == (-1, 2, digests[0], len(content), digests[1])


def test_trees_respect_token_budget_without_splitting_long_conversations(
    spark, branching, tokenizer, tight_limits
):
    conversations = branching | {100: [(ROLES[turn % 2], "yes") for turn in range(200)]}
    trees = collect_trees(spark, conversations, max_tokens=120)
    assert_conversations_isolated(trees, conversations, tokenizer)
    sizes = [
        [sum(len(node[name]) for node in nodes) for name in ("conv_ids", "token_ids")]
        for nodes in trees
    ]
    assert all(
        n_conversations == 1 or n_tokens <= 120 for n_conversations, n_tokens in sizes
    )


def test_skewed_conversation_is_distributed_across_partitions(
    spark, branching, tokenizer, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_convs = {
        i: [(ROLES[turn % 2], f"turn {turn}") for turn in range(n)]
        for i, n in ((100, 900), (101, 40))
    }
    rows = [
        (conv_id, i, *message)
        for conv_id, turns in (branching | long_convs).items()
        for i, message in enumerate(turns)
    ]
    nodes_df = build_chat_trees(table(spark, rows), max_tokens=150).withColumn(
        "task", F.spark_partition_id()
    )
    trees = defaultdict(list)
    for node in nodes_df.toArrow().sort_by("start").to_pylist():
        trees[node["tree_id"]].append(node)
    assert_conversations_isolated(
        list(trees.values()), branching | long_convs, tokenizer
    )
    assert (
        max(Counter(node["task"] for node in max(trees.values(), key=len)).values())
        < 600
    )


def test_text_round_trips_without_injecting_special_tokens(spark, tokenizer):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().markers,
        "<|endoftext|>",
        "</s>",
        "[INST]",
        "<|im_",
        "end|>",
        *"\\\\<[$ \n\0é😀",
    ]
    rows = [
        (i, 0, *("".join(rng.choices(fragments, k=size)) for size in (i % 3, i % 9)))
        for i in range(200)
    ]
    nodes_df = stage(build_chat_trees(table(spark, rows)))
    first_special_id = tokenizer.token_to_id("<|endoftext|>")
    assert all(
        sum(token >= first_special_id for token in node.token_ids) == 3
        for node in nodes_df.collect()
    )
    turns = collect_sorted_rows(read_turns(nodes_df))
    assert [turn[:4] for turn in turns] == sorted(rows, key=repr)
    assert not any(
        "</s>" in formatted or "[INST]" in formatted for *_, formatted in turns
    )


@pytest.mark.parametrize("by_table", [True, False])
def test_encode_decode_round_trip(by_table):
    tokenizer = ChatTemplate().tokenizer(read_vocabulary())
    if not by_table:
        tokenizer.decoder = decoders.Sequence([decoders.ByteLevel()])
    texts = [
        "",
        "".join(map(chr, range(0x500))),
        " 😀\r\n<|im_end|>",
        random_text(3, 200),
        "",
    ]
    encoded = Encoder(tokenizer).encode(Texts.of(pa.array(texts)))
    assert Decoder(tokenizer).decode(*encoded).to_pylist() == texts


def test_digests_handle_edge_case_conversations(spark):
    long_text = random_text(2, 40_000)
    ordered_turns = {
        1: [
            (0, "user", None),
            (1, "assistant", "é"),
            (1, "assistant", "é"),
            (1, "user", "a"),
            (None, None, "last"),
        ],
        2: [(0, "assistant", long_text), (1, "assistant", ""), (2, "tool", "x")],
        None: [(0, "system", "no id")],
    }
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(transcript) + 30 * len(turns),
            )
        )
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    assert collect_sorted_rows(audit_chat_trees(table(spark, rows[::-1]))) == expected
    over_budget_df = stage(build_chat_trees(table(spark, rows[::-1]), max_tokens=1))
    assert (
        collect_sorted_rows(digest_conversations(sort_depth_first(over_budget_df)))
        == expected
    )
    expected_turns = [
        (key, i, role or "", text or "")
        for key, messages in ordered_turns.items()
        for i, (_, role, text) in enumerate(messages)
    ]
    assert [
        turn[:4] for turn in collect_sorted_rows(read_turns(over_budget_df))
    ] == expected_turns


def test_digests_cover_all_branches_and_long_conversations(
    spark, branching, either_route
):
    conversations = branching | {
        100: [(ROLES[turn % 2], f"<s>\\ {turn}") for turn in range(300)]
    }
    rows = [
        (conv_id, i, *message)
        for conv_id, turns in conversations.items()
        for i, message in enumerate(turns)
    ]
    nodes_df = build_chat_trees(table(spark, rows), max_tokens=120, in_order=True)
    expected = []
    for conv_id, turns in conversations.items():
        texts = "".join(f"{role}\n{text}\n" for role, text in turns), "".join(
            text for _, text in turns[1::2]
        )
        expected.append(
            (
                conv_id,
                len(turns),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    actual_df = digest_conversations(nodes_df).select(
        "conv_id", "n_turns", "turns_sha256", "loss_sha256"
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_audit_rejects_tree_with_missing_turn_or_ancestor_span(spark, branching):
    rows = [
        (conv_id, i, *message)
        for conv_id, turns in branching.items()
        for i, message in enumerate(turns)
    ]
    nodes_df = build_chat_trees(table(spark, rows), in_order=True)
    for corrupt_df in (
        nodes_df.where("depth <> 1"),
        nodes_df.withColumn("ancestors", F.slice("ancestors", -1, 1)),
    ):
        with pytest.raises(PythonException, match="does not come after its ancestors"):
            digest_conversations(corrupt_df).collect()


@pytest.mark.parametrize(
    "positions",
    ["transform(position_ids, it -> it + 1)", "transform(position_ids, it -> 0)"],
)
def test_audit_rejects_invalid_position_ids(spark, positions):
    nodes_df = build_chat_trees(table(spark, [(1, 0, "user", "Hello")]), in_order=True)
    with pytest.raises(PythonException, match="wrong position ids"):
        digest_conversations(
            nodes_df.withColumn("position_ids", F.expr(positions))
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert audit_chat_trees(table(spark, [])).collect() == []
