"""Compare the prefix trie with a brute-force enumeration of prefixes. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size

from lagledger.llm.prefix_trie import build_prefix_trie
from lagledger.llm.queries import describe_trie
from lagledger.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose
from tests.support import sorted_tuples


def brute_force(conversations: dict[int, list[tuple]]) -> list[tuple]:
    paths = {
        conv_id: tuple((role or "", text or "") for role, text in turns)
        for conv_id, turns in conversations.items()
    }
    members = defaultdict(list)
    children = defaultdict(set)
    subtrees = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
            subtrees[path[:depth]].update(
                path[:end] for end in range(depth, len(path) + 1)
            )
    return sorted(
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[prefix] for prefix in subtrees[node]),
            sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1].encode().split())
                for prefix in subtrees[node]
                if prefix
            ),
            sha256(
                ",".join(
                    str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
                ).encode()
            ).hexdigest(),
        )
        for node, conv_ids in members.items()
    )


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "conv_id long, turn int, role string, text string"
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("path", "depth", "key", "step", "n_words", "shard")
        }
    )


def make_trie(spark, conversations: dict[int, list[tuple]], **options):
    rows = [
        (conv_id, 2 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(make_turns_df(spark, rows), ids_df, **options)


def test_inserting_medians_first_keeps_siblings_balanced():
    def height(node: int) -> int:
        return (
            0
            if node < 0
            else 1 + max(height(tree.lower[node]), height(tree.higher[node]))
        )

    tree = TernaryTree()
    nodes = tree.insert_sorted([[symbol, 5] for symbol in range(1023)])
    assert (len(tree), height(tree.equal[ROOT])) == (1 + 2 * 1023, 10)
    assert (tree.insert([7, 5]), tree.insert([])) == (nodes[7], ROOT)
    assert sorted(node for node, _ in tree.top_down()) == list(range(1, len(tree)))


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello there")
    yes = ("assistant", "yes")
    no = ("assistant", "no no no")
    trie = make_trie(
        spark, {4: [hello, yes], 2: [hello, no], 9: [hello, no], 7: [hello], 8: []}
    )
    assert trie.nodes.columns[:4] == ["conv_id", "depth", "parent_conv_id", "n_words"]
    assert sorted_tuples(trie.nodes) == [
        (2, 0, None, 0, 5, 1, 2, 9),
        (2, 1, 2, 2, 4, 2, 2, 9),
        (2, 2, 2, 3, 2, 0, 1, 3),
        (4, 2, 2, 1, 1, 0, 1, 0),
    ]
    ends_df = trie.ends.withColumn("members", explode("members"))
    assert sorted_tuples(ends_df) == [
        (2, 0, 8),
        (2, 1, 7),
        (2, 2, 2),
        (2, 2, 9),
        (4, 2, 4),
    ]


@pytest.mark.parametrize(
    ("per_shard", "per_segment"), [(1, 100), (9, 100), (100_000, 100), (9, 1), (20, 2)]
)
def test_edge_case_and_skewed_conversations_match_brute_force(
    spark, spread_out, per_shard, per_segment
):
    rng = random.Random(per_shard)
    common_turns = [
        ("user", "a b"),
        ("assistant", "a b"),
        (None, "c"),
        ("", "c"),
        ("user", None),
        ("a:b", ""),
        ("a", "b:"),
    ]
    paths = [
        rng.choices(common_turns[: rng.randint(1, 7)], k=rng.randrange(6))
        for _ in range(200)
    ]
    paths += [common_turns[:3]] * 100 + [
        [("user", text)] for text in [*EDGE_CASE_TEXTS, random_prose(1, 50_000)] * 2
    ]
    conversations = dict(zip(rng.sample(range(-50, 2000), len(paths)), paths))
    trie = make_trie(
        spark, conversations, turns_per_shard=per_shard, turns_per_segment=per_segment
    )
    assert sorted_tuples(describe_trie(trie)) == brute_force(conversations)
    assert trie.ends.agg(F.max(size("members"))).first()[0] < 100


@pytest.mark.parametrize("per_segment", [1000, 10_000])
def test_long_conversations_build_without_recursion_or_single_task_bottleneck(
    spark, per_segment
):
    turns = [("user", f"turn {index}") for index in range(5000)]
    options = {"turns_per_shard": 6000, "turns_per_segment": per_segment}
    nodes_df = make_trie(spark, {1: turns, 2: turns[:-1], 3: turns}, **options).nodes
    assert nodes_df.count() == 5001
    assert sorted_tuples(nodes_df.filter("depth = 0")) == [
        (1, 0, None, 0, 3, 1, 1, 2 * (2 * 4999 + 1))
    ]


def test_null_turns_sort_first_and_tied_or_duplicate_rows_are_kept(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "user", "b"),
        (None, 0, "", "x"),
    ]
    rows += [(3, 0, "user", text) for text in "ccd"] + [
        (4, 7, "user", text) for text in "dcc"
    ]
    ends_df = build_prefix_trie(make_turns_df(spark, rows)).ends
    assert sorted_tuples(ends_df.withColumn("members", explode("members"))) == [
        (1, 2, 1),
        (1, 2, 2),
        (3, 3, 3),
        (3, 3, 4),
    ]


def test_trie_without_turns_has_at_most_a_root_node(spark):
    assert describe_trie(make_trie(spark, {})).count() == 0
    ends_hash = sha256(b"9,10").hexdigest()
    assert sorted_tuples(describe_trie(make_trie(spark, {10: [], 9: []}))) == [
        (9, 0, None, 2, 0, 1, 0, ends_hash)
    ]
