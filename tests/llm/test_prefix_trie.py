"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank.llm import queries, radix_tree
from shelfrank.llm.prefix_trie import (
    TRIE_BLOCK_BYTES,
    TURN_BYTES,
    build_conversation_keys,
    build_prefix_trie,
)
from tests.helpers import assert_rows_equal
from tests.llm.tries import TURNS_SCHEMA, group_turns_by_conversation, reference_trie

ID_COLUMNS = ["node_id", "parent_id"]


@pytest.fixture(params=["one block", "many blocks"])
def any_blocks(request, configured):
    small_block_conf = {
        TRIE_BLOCK_BYTES.key: 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(small_block_conf if request.param == "many blocks" else {}):
        yield


def make_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


def walk(node):
    yield node
    for _, child in node.children.items():
        yield from walk(child)


@given(
    st.lists(
        st.binary(max_size=5)
        | st.lists(st.sampled_from(b"\x00\x01\xff"), max_size=8).map(bytes)
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    root = radix_tree.Node(b"", 0)
    for key in keys:
        radix_tree.insert(root, key + b"rest", len(key), key)
    entries = [
        (node.key[: node.depth], key) for node in walk(root) for key in node.values
    ]
    assert entries == [(k, k) for k in sorted(keys)]
    assert all(
        node.values or len([*node.children.items()]) > 1
        for node in walk(root)
        if node is not root
    )


def test_node_uses_smallest_capacity_that_fits_its_children():
    root = radix_tree.Node(b"", 0)
    labels = random.Random(0).sample(range(256), 256)
    for count, label in enumerate(labels, 1):
        for suffix in (b"abc", b"abd"):
            radix_tree.insert(root, bytes([label]) + suffix, 4, None)
        assert root.children.capacity == min(
            size for size in (4, 16, 48, 256) if size >= count
        )
        depths = [(byte, child.depth) for byte, child in root.children.items()]
        assert depths == [(b, 3) for b in sorted(labels[:count])]


def test_builds_expected_trie_for_small_example(table):
    hello = ("user", "héllo🧦")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    turns_df = table(
        make_turn_rows(
            {9: [hello, yes], 10: [hello, yes], 5: [hello, no], 7: [hello], 8: [no]}
        ),
        TURNS_SCHEMA,
    )
    expected = [
        (3, 0, None, 6, 2, 3, 21, "3"),
        (5, 1, 3, 4, 2, 2, 21, "7"),
        (9, 2, 5, 2, 0, 1, 3, "9,10"),
        (5, 2, 5, 1, 0, 1, 0, "5"),
        (8, 1, 3, 1, 0, 1, 0, "8"),
    ]
    result_df = build_prefix_trie(
        turns_df, table([(3,), (3,), (5,), (None,)], "conv_id int")
    ).drop(*ID_COLUMNS)
    assert_rows_equal(
        result_df,
        [
            (*row, sha256(terminal_ids.encode()).hexdigest())
            for *row, terminal_ids in expected
        ],
    )


def test_handles_high_fanout_hot_prefix_and_duplicate_conversations(table, any_blocks):
    rng = random.Random(1)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("", "a", "bé")
    ]
    ids = iter(rng.sample(range(-(2**62), 2**62 - 1), 700))
    conversations = {
        next(ids): rng.choices(messages[: rng.randint(1, 6)], k=rng.randint(1, 7))
        for _ in range(300)
    }
    conversations |= {
        next(ids): [("system", "be kind"), ("user", str(i))] for i in range(200)
    }
    conversations |= {next(ids): messages[:3] for _ in range(150)}
    conversations |= {
        next(ids): [("user", "again")] * length for length in range(1, 41)
    }
    nodes = build_prefix_trie(
        table(make_turn_rows(conversations), TURNS_SCHEMA).repartition(3)
    ).collect()
    assert_rows_equal([node[:-2] for node in nodes], reference_trie(conversations))
    position_by_id = {node.node_id: (node.conv_id, node.depth) for node in nodes}
    assert len(position_by_id) == len(nodes)
    assert all(
        position_by_id[node.parent_id] == (node.parent_conv_id, node.depth - 1)
        for node in nodes
        if node.depth
    )


def test_handles_nulls_ties_duplicate_rows_and_column_name_collisions(table):
    rng = random.Random(2)
    texts = [None, "", "b", "a:b", ":", "x" * 70_000]
    rows = [
        (
            rng.choice([None, *range(40)]),
            *map(rng.choice, ([None, -1, 0, 5], [None, "", "a", "a:"], texts)),
        )
        for _ in range(120)
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("key", "place", "entry", "depth", "n_tied", "a.b")
    }
    result_df = build_prefix_trie(
        table(rows + rows[:20], TURNS_SCHEMA).withColumns(colliding_columns)
    )
    assert_rows_equal(
        result_df.drop(*ID_COLUMNS),
        reference_trie(group_turns_by_conversation(rows + rows[:20])),
    )


def test_handles_conversations_deeper_than_recursion_limit(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"
    )
    stats_df = build_prefix_trie(turns_df).agg(
        F.count("*"), F.max("depth"), F.max("saved_tokens"), F.max("n_leaves")
    )
    assert stats_df.first() == (20_001, 20_000, 40_000, 1)


def test_empty_input_returns_no_rows(table):
    result_df = build_prefix_trie(table([], TURNS_SCHEMA))
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        *["bigint"] * 7,
        *["string"] * 3,
    ]


def test_conversation_key_has_one_big_endian_id_per_turn(table):
    key = (
        build_conversation_keys(
            table([(1, 1, "user", "é" * 258), (1, 0, "user", "a")], TURNS_SCHEMA)
        )
        .first()
        .key
    )
    assert (len(key), key[TURN_BYTES - 4 : TURN_BYTES], key[-4:]) == (
        2 * TURN_BYTES,
        b"\0\0\0\1",
        b"\0\0\1\2",
    )


def test_query_matches_reference_trie(spark, medium_dir):
    rows = (
        queries.read_input(spark, medium_dir, "conversations")
        .select("conv_id", "turn", "role", "text")
        .collect()
    )
    assert_rows_equal(
        queries.conversation_prefixes(spark, medium_dir).drop(*ID_COLUMNS),
        reference_trie(group_turns_by_conversation(rows)),
    )
