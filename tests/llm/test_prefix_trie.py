"""Test the prefix trie against a pure-Python reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from kerbstone.llm.prefix_trie import SplitterTrie, TrieLayout, build_prefix_trie
from tests.builders import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, add_conflicting_columns

TURNS_DDL = "conv_id long, turn long, role string, text string"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_prefix_trie(rows, empty_conv_ids=()):
    turns = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            role, text = role or "", text or ""
            turn_hash = hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()
            turns[conv_id].append((turn is not None, turn, turn_hash, role, text))
    paths = {
        c: tuple(turn[3:] for turn in sorted(conv_turns))
        for c, conv_turns in turns.items()
    }
    ids_by_node = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_node[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_node if node]

    def build_node_row(node):
        subtree = [other for other in ids_by_node if other[: len(node)] == node]
        return (
            min(ids_by_node[node]),
            len(node),
            min(ids_by_node[node[:-1]]) if node else None,
            len(ids_by_node[node]),
            parents.count(node),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_node[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            len(node[-1][1]) if node else 0,
            hash_ids(c for c in ids_by_node[node] if paths[c] == node),
        )

    return sorted(map(build_node_row, ids_by_node))


def test_trie_matches_hand_computed_example(spark):
    chats = {
        7: ["hi", "hello", "bye"],
        3: ["hi", "hello"],
        10: ["hi", "hello"],
        5: ["hi", "yes?"],
    }
    rows = [
        (c, i, "user", text)
        for c, texts in chats.items()
        for i, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        create_df(spark, rows, TURNS_DDL), create_df(spark, [(1,)], "conv_id long")
    )
    assert collect_rows(trie.with_ending_digests()) == [
        (1, 0, None, 5, 1, 2, 16, 0, hash_ids([1])),
        (3, 1, 1, 4, 2, 2, 16, 2, hash_ids([])),
        (3, 2, 3, 3, 1, 1, 10, 5, hashlib.sha256(b"3,10").hexdigest()),
        (5, 2, 3, 1, 0, 1, 0, 4, hash_ids([5])),
        (7, 3, 3, 1, 0, 1, 0, 3, hash_ids([7])),
    ]


def test_trie_matches_brute_force_with_small_shards_and_segments(spark, tiny_slices):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user"] * 9 + [None]),
            rng.choice(["a", "a", "a", "bé😀"]),
        )
        for conv_id in rng.sample(range(-50, 500), 150)
        for turn in range(rng.choice([1, 2, 3, 3, 4, 6, 6, 7, 10]))
    ]
    edge_case_rows = [
        (600 + i, None, "", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tied_rows = [(700, 1, "user", text) for text in "baab"] + [(None, 0, "user", "a")]
    delimiter_rows = [(701, 0, "a:", "b"), (702, 0, "a", ":b")]
    rows += edge_case_rows * 2 + tied_rows + delimiter_rows
    conversations = create_df(spark, [(900,), (900,), (None,), (700,)], "conv_id long")
    layout = TrieLayout(stretch_turns=3, shard_paths=4)
    trie = build_prefix_trie(
        add_conflicting_columns(create_df(spark, rows, TURNS_DDL)),
        conversations,
        layout=layout,
    )
    assert collect_rows(trie.with_ending_digests()) == brute_force_prefix_trie(
        rows, [900]
    )


def test_large_duplicate_group_is_distributed_across_shards(spark):
    duplicates = spark.range(3000).selectExpr(
        "id AS conv_id", "0 AS turn", "'' AS role", "'a' AS text"
    )
    trie = build_prefix_trie(
        duplicates, tokens=lit(10), layout=TrieLayout(shard_paths=100)
    )
    assert trie.endings.agg(F.max(size("ends"))).first()[0] < 400
    assert collect_rows(
        trie.with_ending_digests(), "depth", "saved_tokens", "ends_sha256"
    ) == [
        (0, 29_990, hash_ids([])),
        (1, 29_990, hash_ids(range(3000))),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(create_df(spark, [], TURNS_DDL)).with_ending_digests().count()
        == 0
    )


def test_boundary_node_is_assigned_to_last_shard_containing_its_prefix():
    a, b, c = (letter * 16 for letter in (b"a", b"b", b"c"))
    splitter_trie = SplitterTrie.of([(a + b, 5), (a + b, 9), (a + c, 1)])
    assert splitter_trie.children == {(0, a): 1, (1, b): 2, (1, c): 3}
    assert splitter_trie.homes == {1: 3, 2: 2, 3: 3}
    assert [splitter_trie.shard_of(a + b, conv_id) for conv_id in (4, 5, 9)] == [
        0,
        1,
        2,
    ]


def test_rejects_layout_if_splitter_trie_could_exceed_broadcast_limit():
    with pytest.raises(ValueError, match="skeleton"):
        TrieLayout(stretch_turns=1000)
