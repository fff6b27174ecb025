"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured batching.

Each conversation becomes a path of turn digests, and the paths are sorted and range-partitioned into shards of
bounded size. Each shard dictionary-encodes its turns, builds a ternary search tree, and aggregates members, leaves
and savings in one traversal. A node's members are contiguous in sort order, so only the nodes on a shard's first and
last path can span shards. Only these *boundary* nodes are merged afterwards. No text is shuffled, and a prefix shared
by most conversations is spread over as many shards as needed.

Very long conversations are split into *segments*. Each segment after the first starts from an *anchor*, a digest of
all preceding turns, and segments with the same anchor form a separate trie. The totals of these tries are propagated
to their ancestor nodes.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128

from lagledger.functions.numbers import floor_to_multiple
from lagledger.llm.arrays import lengths_to_offsets, rows_of
from lagledger.llm.batches import Batches, map_batches, runs
from lagledger.llm.long_groups import split_by_group_size
from lagledger.llm.ternary_tree import ROOT, TernaryTree
from lagledger.llm.words import as_list, word_count
from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize

TURNS_PER_SHARD = 100_000
TURNS_PER_SEGMENT = 10_000

_DIGEST_BYTES = 16
_DIGESTS_PER_BATCH = 10_000
_DESCENDANT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", *_DESCENDANT_COLUMNS)
_LONG_COLUMNS = (
    "shard",
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_words",
    *_SUM_COLUMNS,
)
# ``key`` (the prefix digest) is set only on boundary nodes, and ``parent_key`` only on their children.
_OTHER_COLUMN_TYPES = {
    "is_leaf": "boolean",
    "key": "binary",
    "parent_key": "binary",
    "members": "array<long>",
}
_SHARD_NODES_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in (
        dict.fromkeys(_LONG_COLUMNS, "long") | _OTHER_COLUMN_TYPES
    ).items()
)


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Both identify a node by ``conv_id`` (its smallest member) and ``depth``.

    ``nodes`` adds ``parent_conv_id`` (null for the root), ``n_words`` in the node's last turn, its member count
    ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``, the latter being the sum of
    ``n_words * (n_convs - 1)``. ``ends`` lists the conversations that end at a node in ``members``, sorted ascending.
    Very large member lists are split across rows with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    turns_per_shard: int = TURNS_PER_SHARD,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a trie from the ``conv_id``, ``turn``, ``role`` and ``text`` of ``turns``; extra columns are ignored.

    Every distinct prefix of turns is a node, starting with the empty prefix at depth 0. A node's members are the
    conversations with that prefix. Turns are compared by a 128-bit digest of role and text. ``conversations`` may
    supply additional ``conv_id`` values; those without turns end at the root.

    A null role or text is treated as empty. A null ``turn`` sorts first, ties on ``turn`` are broken by digest, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. With no conversations the result
    has no rows, not even a root. The two size limits bound memory per task and do not affect the result.
    """
    if min(turns_per_shard, turns_per_segment) < 1:
        raise ValueError("turns_per_shard and turns_per_segment must be positive")
    segments, has_long_convs = _build_segments(
        _steps(turns, conversations), turns_per_segment
    )
    with_zero_sums = segments.withColumns(
        dict.fromkeys(_DESCENDANT_COLUMNS, lit(0).cast("long"))
    )
    if has_long_convs:
        subtrie_nodes = _build_forest(
            with_zero_sums.filter(col("start") > 0), turns_per_shard
        ).nodes
        segments = _with_descendant_sums(
            segments, subtrie_nodes.filter(isnull("parent_conv_id"))
        )
    nodes, ends = _build_forest(
        segments if has_long_convs else with_zero_sums, turns_per_shard
    )
    # Drop the roots of anchored subtries, which duplicate the last node of the preceding segments.
    return PrefixTrie(
        nodes.filter(isnotnull("parent_conv_id") | (col("depth") == 0)), ends
    )


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each node in ``ends``: the SHA-256 of its comma-separated decimal member ids.

    SHA-256 does not support partial aggregation, so each node's rows are streamed through a single task, row by row.
    """

    def iter_digests(batches: Batches) -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        for node, node_rows in groupby(rows, lambda row: row[:2]):
            digest = sha256(next(node_rows)[2].encode())
            for *_, members_csv in node_rows:
                digest.update(f",{members_csv}".encode())
            yield *node, digest.hexdigest()

    def iter_digest_batches(batches: Batches) -> Batches:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), ["conv_id", "depth", "ends_sha256"]
            )

    sorted_ends = ends.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", col("members")[0]
    )
    serialized = sorted_ends.select(
        "conv_id", "depth", array_join(col("members").cast("array<string>"), ",")
    )
    return map_batches(
        serialized, iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _build_forest(segments: DataFrame, turns_per_shard: int) -> PrefixTrie:
    """Build one trie per anchor."""

    def build_partition(batches: Batches) -> Batches:
        for shard_id, shard in enumerate(
            _split_into_shards(batches, turns_per_shard),
            TaskContext.get().partitionId() << 32,
        ):
            yield _build_shard_nodes(shard, shard_id)

    sort_keys = ["anchor", "path", "conv_id"]
    paths = segments.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range partition bounds are sampled, so materialize the nodes to give every consumer the same shards.
    shard_nodes = materialize(map_batches(paths, build_partition, _SHARD_NODES_SCHEMA))
    is_boundary = col("key").isNotNull()
    merged = materialize(_merge_boundary_nodes(shard_nodes.filter(is_boundary)))
    boundary_ids = merged.select("key", "conv_id")

    columns = ["conv_id", "depth", "parent_conv_id", "n_words", *_SUM_COLUMNS]
    nodes = shard_nodes.filter(~is_boundary).unionByName(
        merged, allowMissingColumns=True
    )
    boundary_children = nodes.filter(col("parent_key").isNotNull()).drop(
        "parent_conv_id"
    )
    boundary_children = lookup(
        boundary_children,
        boundary_ids.toDF("parent_key", "parent_conv_id"),
        ["parent_key"],
    )
    nodes = (
        nodes.filter(col("parent_key").isNull())
        .select(columns)
        .union(boundary_children.select(columns))
    )

    columns = ["conv_id", "depth", "members"]
    ends = shard_nodes.filter(size("members") > 0)
    boundary_ends = lookup(
        ends.filter(is_boundary).drop("conv_id"), boundary_ids, ["key"]
    )
    return PrefixTrie(
        nodes,
        ends.filter(~is_boundary).select(columns).union(boundary_ends.select(columns)),
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's ``conv_id`` and a ``numbered`` struct with its turn number, digest and word count.

    Each distinct id in ``conversations`` adds a placeholder row with a null ``numbered``.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = concat_ws(":", octet_length(role), role, text)
    digest = unhex(substring(sha2(content, 256), 1, 2 * _DIGEST_BYTES))
    step = struct(digest.alias("digest"), word_count(text).alias("n_words"))
    steps = turns.select(
        col("conv_id").cast("long"),
        struct("turn", step.alias("step")).alias("numbered"),
    )
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).distinct()
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    return materialize(steps.filter(col("conv_id").isNotNull()))


def _build_segments(steps: DataFrame, turns_per_segment: int) -> tuple[DataFrame, bool]:
    """Split conversations into paths that ``start`` every ``turns_per_segment`` turns.

    Only a conversation's last path, flagged ``is_last``, is shorter than that, and it may be empty. Returns the
    segments and whether any conversation may have needed more than one.
    """
    short_convs, long_convs = split_by_group_size(
        steps, "conv_id", [asc_nulls_last("numbered")], turns_per_segment
    )
    segments = short_convs.groupBy("conv_id").agg(
        _collect_path(), lit(0).cast("long").alias("start"), lit("").alias("anchor")
    )
    if long_convs is not None:
        segments = materialize(
            segments.unionByName(
                _split_long_conversations(long_convs, turns_per_segment)
            )
        )
    return (
        segments.withColumn("is_last", size("path") < turns_per_segment),
        long_convs is not None,
    )


def _split_long_conversations(steps: DataFrame, turns_per_segment: int) -> DataFrame:
    """Split long conversations into segments. ``place`` must hold each step's position in its conversation."""
    keys = ["conv_id", "start"]
    hash_columns = ("high", "low")
    turns = steps.select(
        "conv_id",
        floor_to_multiple(col("place"), turns_per_segment).alias("start"),
        "numbered",
    )
    next_positions = (
        steps.dropna(subset="numbered").select("conv_id", col("place") + 1).toDF(*keys)
    )
    segment_rows = turns.unionByName(
        next_positions.filter(col("start") % turns_per_segment == 0),
        allowMissingColumns=True,
    )
    paths = materialize(segment_rows.groupBy(keys).agg(_collect_path()))

    digests = paths.select(
        *keys,
        *(xxhash64(lit(name), "start", "path").alias(name) for name in hash_columns),
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor = concat_ws(
        ":", *(bit_xor(name).over(preceding_window) for name in hash_columns)
    )
    return paths.join(digests.select(*keys, anchor.alias("anchor")), keys)


def _collect_path() -> Column:
    return sort_array(collect_list("numbered"))["step"].alias("path")


def _with_descendant_sums(segments: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the totals of each anchored subtrie to the last node of each of its ancestor segments.

    Totals are propagated through the subtrie's smallest member, whose segments pass through exactly its ancestors.
    """
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    descendant_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    descendant_sums = {
        "n_children": lag("n_children").over(bottom_up_window),
        "n_leaves": F.sum(col("n_leaves") - 1).over(descendant_window),
        "saved_tokens": F.sum("saved_tokens").over(descendant_window),
    }
    keys = ["conv_id", "start"]
    root_stats = segments.select(keys).join(
        roots.withColumnRenamed("depth", "start"), keys, "left"
    )
    return segments.join(
        root_stats.select(
            *keys, *(expr.alias(name) for name, expr in descendant_sums.items())
        ).fillna(0),
        keys,
    )


def _split_into_shards(batches: Batches, turns_per_shard: int) -> Batches:
    """Slice sorted segments into shards, each with a single anchor and a bounded number of turns."""
    for batch in batches:
        sizes = pc.list_value_length(batch["path"]).to_numpy().clip(min=1)
        anchor_ids = batch["anchor"].dictionary_encode().indices.to_numpy()
        for start, end in runs(
            anchor_ids + lengths_to_offsets(sizes)[:-1] // turns_per_shard
        ):
            yield batch.slice(start, end - start)


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build the trie nodes for one shard's sorted paths, with shard-local aggregates."""
    conv_ids = shard["conv_id"].to_numpy()
    turns = shard["path"].flatten()
    # Sort the dictionary so that turn ids follow digest order and the encoded paths stay sorted.
    dictionary = pc.unique(turns.field("digest")).sort()
    turn_ids = pc.index_in(turns.field("digest"), dictionary).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(shard["path"]).to_numpy())
    tree = TernaryTree()
    last_nodes = np.array(
        tree.insert_sorted([path.tolist() for path in rows_of(turn_ids, offsets)])
    )

    word_counts_by_id = np.zeros(len(dictionary), np.int64)
    word_counts_by_id[turn_ids] = turns.field("n_words").to_numpy()
    n_words = np.append(0, word_counts_by_id[tree.symbols[1:]])
    initial_stats = {name: np.zeros(len(tree), np.int64) for name in _SUM_COLUMNS} | {
        "conv_id": np.full(len(tree), conv_ids.max())
    }
    np.minimum.at(initial_stats["conv_id"], last_nodes, conv_ids)
    for name in _SUM_COLUMNS:
        np.add.at(
            initial_stats[name],
            last_nodes,
            shard[name].to_numpy() if name in _DESCENDANT_COLUMNS else 1,
        )
    parents, node_stats = _accumulate_node_stats(
        tree, shard["start"][0].as_py(), n_words.tolist(), initial_stats
    )
    is_last = shard["is_last"].to_numpy(zero_copy_only=False)
    members = conv_ids[is_last][np.argsort(last_nodes[is_last], kind="stable")]
    n_members = np.bincount(last_nodes[is_last], minlength=len(tree))

    keys = [None] * len(tree)
    for last_node in (last_nodes[0], last_nodes[-1]):
        for node, key in _iter_prefix_keys(
            shard["anchor"][0].as_py(), last_node, parents, tree.symbols, dictionary
        ):
            keys[node] = key
    keys = pa.array(keys, pa.binary())
    parent_indices = pa.array(parents, pa.int64())
    columns = {
        **node_stats,
        "shard": np.full(len(tree), shard_id),
        "parent_conv_id": node_stats["conv_id"].take(parent_indices),
        "n_words": n_words,
        "is_leaf": list(map(tree.is_leaf, range(len(tree)))),
        "key": keys,
        "parent_key": keys.take(parent_indices),
        "members": pa.ListArray.from_arrays(lengths_to_offsets(n_members), members),
    }
    return pa.record_batch(columns).select([*_LONG_COLUMNS, *_OTHER_COLUMN_TYPES])


def _accumulate_node_stats(
    tree: TernaryTree,
    root_depth: int,
    n_words: list[int],
    initial_stats: dict[str, np.ndarray],
) -> tuple[list[int | None], dict[str, pa.Array]]:
    """Return each node's parent and aggregated stats, given the ``initial_stats`` of the paths that end at it."""
    min_conv_id, n_convs, n_children, n_leaves, saved_tokens = (
        initial_stats[name].tolist() for name in ("conv_id", *_SUM_COLUMNS)
    )
    parents = [None] * len(tree)
    depth = [root_depth] * len(tree)
    visit_order = [ROOT]
    for node, parent in tree.top_down():
        parents[node], depth[node] = parent, depth[parent] + 1
        visit_order.append(node)
    for node in reversed(visit_order):
        n_leaves[node] += tree.is_leaf(node)
        saved_tokens[node] += (n_convs[node] - 1) * n_words[node]
        if (parent := parents[node]) is not None:
            min_conv_id[parent] = min(min_conv_id[parent], min_conv_id[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]
    node_stats = zip(
        ("conv_id", "depth", *_SUM_COLUMNS),
        (min_conv_id, depth, n_convs, n_children, n_leaves, saved_tokens),
    )
    return parents, {name: pa.array(values, pa.int64()) for name, values in node_stats}


def _iter_prefix_keys(
    anchor: str,
    last_node: int,
    parents: list[int | None],
    symbols: list[int],
    dictionary: pa.Array,
) -> Iterator[tuple[int, bytes]]:
    """Yield each node from the root to ``last_node`` with a prefix digest that is consistent across shards."""
    path = [last_node]
    while path[-1] != ROOT:
        path.append(parents[path[-1]])
    prefix_hash = xxh3_128(anchor.encode())
    for node in reversed(path):
        if node != ROOT:
            prefix_hash.update(dictionary[symbols[node]].as_py())
        yield node, prefix_hash.digest()


def _merge_boundary_nodes(partials: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each boundary node (at most one per shard), correcting for shard overlap.

    A node that also appears in an earlier shard is *inherited*, and a shard's inherited nodes form a chain from the
    root. The shard counted each as a new child of its parent, and again excluded one member from its savings. A node
    that was a leaf in the previous shard is also overcounted: it is either the same leaf or no longer a leaf.
    """
    was_leaf = lag("is_leaf").over(Window.partitionBy("key").orderBy("shard"))
    partials = partials.withColumns(
        {"was_leaf": was_leaf, "inherited": was_leaf.isNotNull()}
    )
    chain_window = Window.partitionBy("shard", "inherited").orderBy(desc("depth"))
    corrections = {
        "n_children": -(row_number().over(chain_window) > 1).cast("long"),
        "n_leaves": -count_if("was_leaf").over(chain_window),
        "saved_tokens": F.sum("n_words").over(chain_window),
    }
    corrected = partials.withColumns(
        {
            name: col(name) + when(col("inherited"), delta).otherwise(0)
            for name, delta in corrections.items()
        }
    )
    return corrected.groupBy("key", "parent_key", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
