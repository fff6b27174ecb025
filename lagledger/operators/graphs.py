"""Graph traversal by pointer jumping, with an iteration count logarithmic in the path length."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
)

from lagledger.operators.lookups import lookup
from lagledger.operators.sieve import Sieve
from lagledger.sinks.scratch import materialize, materialize_with_total


def find_chain_roots(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` pointers.

    ``edges`` has one row per non-root node, with no nulls or cycles. Edges never cross keys.
    Returns the keys, ``node``, its ``root``, and ``depth``, the number of edges to the root.

    Each iteration points every unresolved node at its current ancestor's ancestor, doubling the distance
    covered. Resolved nodes are materialized only once.
    """
    columns = [*keys, "node", "root", "depth"]
    pending_df = materialize(_compress_paths_locally(edges, keys))
    resolved_dfs: list[DataFrame] = []
    while True:
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, pending_df)
        next_hop_df = all_nodes_df.toDF(*keys, "root", "next_root", "next_depth")
        updated_df = materialize(
            lookup(pending_df, next_hop_df, [*keys, "root"], "left").select(
                *keys,
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                col("next_root").isNull().alias("settled"),
            )
        )
        resolved_dfs.append(updated_df.where("settled").select(columns))
        pending_df = updated_df.where(~col("settled")).select(columns)
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)


def mark_paths(nodes: DataFrame, origins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``nodes`` reachable from ``origins`` by following ``parent`` pointers.

    ``nodes`` has the keys, an integer ``node``, a ``parent`` that is larger or null, and any other columns.
    ``origins`` has the keys and one ``node`` per key. Consecutive nodes are grouped into blocks of one Arrow batch.
    Pointer jumping between blocks finds where each path enters them, then each block is traversed independently.
    """
    node_keys = [*keys, "node"]

    def find_parent_indices(block: pa.Table | pa.RecordBatch) -> np.ndarray:
        nodes_pdf = block.select(node_keys).to_pandas()
        parents_pdf = nodes_pdf.assign(
            node=block["parent"].fill_null(np.iinfo(np.int64).min).to_numpy()
        )
        return pd.MultiIndex.from_frame(nodes_pdf).get_indexer(
            pd.MultiIndex.from_frame(parents_pdf)
        )

    def find_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            parent_idx = find_parent_indices(batch)
            last_idx = np.where(parent_idx < 0, np.arange(len(batch)), parent_idx)
            while (last_idx[last_idx] != last_idx).any():
                last_idx = last_idx[last_idx]
            block_ids = pa.array(np.full(len(batch), batch_idx))
            yield batch.append_column(
                "exit", batch["parent"].take(last_idx)
            ).append_column("block", block_ids)

    def filter_reachable(block: pa.Table) -> pa.Table:
        ancestor_idx = find_parent_indices(block)
        is_reachable = block["entered"].is_valid().to_numpy().copy()
        while (in_block := ancestor_idx >= 0).any():
            is_reachable[ancestor_idx[in_block & is_reachable]] = True
            ancestor_idx[in_block] = ancestor_idx[ancestor_idx[in_block]]
        return block.filter(is_reachable).select(columns)

    columns = nodes.columns
    sorted_df = (
        materialize(nodes)
        .repartitionByRange(*node_keys)
        .sortWithinPartitions(*node_keys)
    )
    blocks_df = sorted_df.mapInArrow(
        find_exits, f"{sorted_df.schema.toDDL()}, exit bigint, block bigint"
    )
    blocks_df = materialize(blocks_df.withColumn("slice", spark_partition_id()))
    entries_df = _find_block_entries(
        blocks_df.dropna(subset="exit").select(*node_keys, "exit"),
        materialize(origins.select(node_keys)),
        keys,
    )
    flagged_df = blocks_df.join(
        entries_df.withColumn("entered", lit(True)), node_keys, "left"
    )
    return flagged_df.groupBy("slice", "block").applyInArrow(
        filter_reachable, sorted_df.schema
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the smallest node reachable from it.

    ``edges`` has the non-null columns ``one`` and ``other``. Each iteration attaches every node to its smallest
    neighbour, if smaller than itself, and contracts the resulting trees until no edges remain. A component is
    never collected into a single task.
    """
    src, dst = col("one"), col("other")
    remaining_df = materialize(_merge_components_locally(edges.hint("rebalance")))
    # Return early if all batches assign the same component label to each node.
    by_node = remaining_df.select(explode(array(src, dst)).alias("node"), dst).groupBy(
        "node"
    )
    labels_df = by_node.agg(F.min(dst).alias("component"), F.max(dst).alias("rival"))
    labels_df, n_conflicts = materialize_with_total(
        labels_df, count_if(col("component") != col("rival"))
    )
    if not n_conflicts:
        return labels_df.drop("rival")

    contraction_dfs = []
    while True:
        parents_df = remaining_df.groupBy(greatest(src, dst).alias("node")).agg(
            F.min(least(src, dst)).alias("parent")
        )
        roots_df = find_chain_roots(parents_df).select("node", "root")
        contraction_dfs.append(roots_df)
        contracted_df = remaining_df
        for endpoint in ("one", "other"):
            contracted_df = lookup(
                contracted_df,
                roots_df.toDF(endpoint, "root"),
                [endpoint],
                "left",
                origin=remaining_df,
            )
            contracted_df = contracted_df.withColumn(
                endpoint, coalesce("root", endpoint)
            ).drop("root")
        remaining_df = materialize(contracted_df.where(src != dst).distinct())
        if remaining_df.isEmpty():
            break

    if len(contraction_dfs) > 1:
        roots_df = find_chain_roots(
            reduce(DataFrame.unionByName, contraction_dfs).toDF("node", "parent")
        )
    members_df = roots_df.select("node", col("root").alias("component"))
    return members_df.unionByName(
        members_df.withColumn("node", col("component")).distinct()
    )


def _find_block_entries(
    jumps: DataFrame, origins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the origins and every ``node`` reachable from them via ``node``-to-``exit`` jumps."""
    node_keys = [*keys, "node"]
    exit_keys = [*keys, "exit"]
    # A path enters a block only at its origin or at a jump target, so pointer jumping can skip all other nodes.
    candidates_df = origins.union(jumps.select(exit_keys)).to(
        jumps.select(node_keys).schema
    )
    jumps = materialize(Sieve(candidates_df, *node_keys).passing(jumps, *node_keys))
    # Encode visited nodes as jumps from null, so that one join both extends the paths and doubles the jumps.
    state_df = jumps.unionByName(
        origins.join(jumps, node_keys).select(exit_keys), allowMissingColumns=True
    )
    while True:
        state_df, n_jumps = materialize_with_total(state_df, count("node"))
        if not n_jumps:
            return origins.union(state_df.select(exit_keys))
        next_hop_df = state_df.dropna(subset="node").toDF(*exit_keys, "beyond")
        targets = when(isnull("node"), array("exit", "beyond")).otherwise(
            array("beyond")
        )
        state_df = lookup(state_df, next_hop_df, exit_keys, "left").select(
            *node_keys, explode(targets).alias("exit")
        )
        state_df = state_df.dropna(subset="exit")


def _compress_paths_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compress paths within each Arrow batch of consecutive nodes. This fully resolves most chains."""

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = pd.MultiIndex.from_frame(batch[[*keys, "node"]])
            ancestor_idx = nodes.get_indexer(
                pd.MultiIndex.from_frame(batch[[*keys, "root"]])
            )
            root = batch["root"].to_numpy(copy=True)
            depth = batch["depth"].to_numpy(copy=True)
            while (in_batch := ancestor_idx >= 0).any():
                hop_idx = ancestor_idx[in_batch]
                root[in_batch], depth[in_batch], ancestor_idx[in_batch] = (
                    root[hop_idx],
                    depth[in_batch] + depth[hop_idx],
                    ancestor_idx[hop_idx],
                )
            yield batch.assign(root=root, depth=depth)

    paths_df = edges.select(
        *keys, "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
    )
    sorted_df = paths_df.repartitionByRange(*keys, "node").sortWithinPartitions(
        *keys, "node"
    )
    return sorted_df.mapInPandas(compress_paths, paths_df.schema)


def _merge_components_locally(edges: DataFrame) -> DataFrame:
    """Rewrite each Arrow batch of edges so that nodes point to the smallest node in their batch-local component."""

    def merge_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(
                pd.concat([batch["one"], batch["other"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            labels = np.arange(len(nodes))
            while (labels[endpoints[0]] != labels[endpoints[1]]).any():
                np.minimum.at(
                    labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
                )
                while (labels[labels] != labels).any():
                    labels = labels[labels]
            is_non_root = labels != np.arange(len(nodes))
            yield pd.DataFrame(
                {"one": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
            )

    pairs_df = edges.select("one", "other")
    return pairs_df.mapInPandas(merge_components, pairs_df.schema)
