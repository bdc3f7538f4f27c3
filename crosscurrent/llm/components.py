"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, size, sort_array

from crosscurrent.llm.frames import Columns, Materializer, map_batches
from crosscurrent.llm.joins import broadcast_or_salted_join, with_join_hint

EDGES_PER_BLOCK = 500_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(inverse, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return nodes, nodes[root]


def _find_block_roots(block: list[pa.RecordBatch]) -> Columns:
    edges = pa.Table.from_batches(block)
    nodes, roots = find_component_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
    return {"node": nodes, "root": roots}


def _local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= EDGES_PER_BLOCK:
            yield _find_block_roots(block)
            block = []
    if block:
        yield _find_block_roots(block)


def relabel(
    df: DataFrame, node_col: str, components: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its component id, leaving unmatched values unchanged.

    If ``node_col`` may be skewed, set ``spread_by`` to a column with which to salt the join key.
    """
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("found")
    )
    if spread_by is None:
        joined = df.join(with_join_hint(lookup), node_col, "left")
    else:
        joined = broadcast_or_salted_join(
            df, lookup, node_col, "left", spread_by=spread_by
        )
    return joined.withColumn(node_col, coalesce("found", node_col)).select(*df.columns)


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must be a materialized table with columns ``a`` and ``b``. Range partitioning by node
    colocates neighbors and splits high-degree nodes. Each partition is solved independently. Where
    partitions assign different roots to a node, those roots become the edges of the next, smaller
    graph, whose paths are about half as long.
    """
    reversed_edges = edges.withColumns({"a": col("b"), "b": col("a")})
    sort_keys = ["a", "b", *(name for name in edges.columns if name not in ("a", "b"))]
    partitioned = (
        edges.unionByName(reversed_edges)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    local_roots = map_batches(
        partitioned.select("a", "b"), _local_roots, "node bigint, root bigint"
    )
    nodes = checkpoint(
        local_roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots"))
    )

    min_root = col("roots")[0]
    other_roots = F.slice("roots", 2, size("roots"))
    labels = nodes.select("node", min_root.alias("component"))
    # Keep the node as a third sort key so that duplicate edges can be spread across partitions.
    root_edges = nodes.select(
        min_root.alias("a"), explode(other_roots).alias("b"), "node"
    )
    if root_edges.count() == 0:
        return labels
    root_components = connected_components(root_edges, checkpoint)
    return checkpoint(relabel(labels, "component", root_components, spread_by="node"))
