"""Connected components by iterative graph contraction.

In each pass, every task computes the local components of its edge partition. A node that occurs in
several partitions links their components, and these links are the edges of the next, smaller graph.
Any partitioning of the edges is valid, so no task needs a whole component or all neighbours of a
node, and a giant component is no harder to process than many small ones.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    greatest,
    least,
    lit,
    sort_array,
    xxhash64,
)

from einklang.operators.skew import repartition_by_key, join_dimension
from einklang.storage.scratch import materialize

EDGES_PER_TASK = 500_000
FIRST_CHUNK_EDGES = 100_000
MAX_PASSES = 100

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NotConvergedError(RuntimeError):
    """Raised when connected components do not converge within the maximum number of passes."""


def connected_components(
    edges: DataFrame,
    *,
    edges_per_task: int = EDGES_PER_TASK,
    max_passes: int = MAX_PASSES,
    node_tasks: int | None = None,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its ``component``.

    Args:
        edges: Two non-null columns of the same type. Duplicate edges and self-loops are allowed.
        edges_per_task: Target number of edges per task in a contracted graph.
        max_passes: Maximum number of passes. Even a path graph shrinks by about a third per pass.
        node_tasks: Number of partitions for the nodes of the full graph; by default, Spark decides.
    """
    edges = edges.toDF("one", "other")
    node_type = edges.schema["one"].dataType.simpleString()
    parents, tasks = [], None
    for pass_no in range(max_passes):
        # The first pass reads partitions of arbitrary size on all cores at once, so it uses small chunks.
        # Later passes are partitioned to a target size, and each partition must fit in one chunk.
        chunk_edges = (
            2 * edges_per_task
            if pass_no
            else min(2 * edges_per_task, FIRST_CHUNK_EDGES)
        )
        merge = partial(_merge_in_chunks, chunk_edges=chunk_edges)
        # Sort to keep chunks deterministic across task retries. A node has at most one root per chunk.
        edges = edges.sortWithinPartitions("one", "other")
        chunk_roots = edges.mapInArrow(merge, f"node {node_type}, root {node_type}")
        roots = (
            repartition_by_key(chunk_roots, ["node"], None if pass_no else node_tasks)
            .groupBy("node")
            .agg(sort_array(collect_set("root")).alias("roots"))
            .selectExpr(
                "node", "roots[0] AS parent", "slice(roots, 2, size(roots)) AS tied"
            )
        )
        roots = materialize(roots, "components")
        parents.append(roots.select("node", "parent"))
        contracted_edges = roots.selectExpr("parent AS one", "explode(tied) AS other")
        # If this pass ran as a single task, it has already resolved the remaining graph.
        tasks = (
            0 if tasks == 1 else math.ceil(contracted_edges.count() / edges_per_task)
        )
        if not tasks:
            return _propagate_roots(parents, node_tasks)
        edges = _repartition_edges(contracted_edges, tasks, seed=pass_no)
    raise NotConvergedError(f"components are unfinished after {max_passes} passes")


def _repartition_edges(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Co-locate adjacent edges so that the next pass can contract them.

    Each edge is keyed by its lower endpoint hash, reseeded every pass. Range partitioning keeps a
    typical node's edges in one partition and spreads those of a high-degree node over several.
    """
    if tasks == 1:
        return edges.repartition(1)
    endpoint_hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("one", "other")]
    return edges.repartitionByRange(
        tasks, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )


def _propagate_roots(parents: list[DataFrame], node_tasks: int | None) -> DataFrame:
    """Propagate the final roots from the smallest graph back to the original nodes."""
    resolved = parents[-1]
    for parent_df in reversed(parents[:-1]):
        tasks = node_tasks if parent_df is parents[0] else None
        joined = join_dimension(
            parent_df, resolved.toDF("parent", "final"), ["parent"], tasks=tasks
        )
        resolved = joined.select("node", coalesce("final", "parent"))
        resolved = materialize(resolved.toDF("node", "parent"), "components")
    return resolved.toDF("node", "component")


def _merge_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += batch.num_rows
        if size >= chunk_edges:
            yield _local_roots(chunk)
            chunk, size = [], 0
    if size:
        yield _local_roots(chunk)


def _local_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in the chunk to the smallest node of its local component, using union-find."""
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes), dtype=src.dtype)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return pa.record_batch([nodes, nodes.take(root)], ["node", "root"])
