"""Connected components by iterative graph contraction.

Each pass range-partitions the edges evenly, which also splits the edges of a high-degree node. Every task
contracts each local component into one representative node, and nodes that span several partitions produce
the edges of the next, smaller graph. Representatives are chosen by a hash that is reseeded on every pass, so
even a path graph shrinks by a constant factor per pass, and the number of passes is logarithmic in its length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.scaling.joins import GroupSummary
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

EDGES_PER_TASK = 100_000


def least_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parent = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the lowest-ranked node in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = ranks.argsort()
    nodes = endpoints.dictionary.take(rank_order)
    roots = least_reachable(len(nodes), *np.split(rank_order.argsort()[codes], 2))
    yield pa.record_batch({"node": nodes, "survivor": nodes.take(roots)})


def _run_contraction_pass(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return each node's representative in each partition as ``survivor``, and the lowest-ranked as ``component``."""
    symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange(
        num_partitions, "a", "b"
    )
    ranked_edges = symmetric_edges.withColumns(
        {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.dtypes[0][1]
    contracted = ranked_edges.mapInArrow(
        _contract_edges, f"node {node_type}, survivor {node_type}"
    )
    # Each task emits at most one row per node, so this window is small even for a high-degree node.
    representative = F.min_by(
        "survivor", F.struct(F.xxhash64("survivor", F.lit(seed)), "survivor")
    )
    return checkpoint_dataframe(
        contracted.withColumn(
            "component", representative.over(Window.partitionBy("node"))
        ).distinct()
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph, given as two non-null string or integer columns.

    Returns ``node`` and ``component`` for every node with an edge to another node. The ``component`` label
    is one of the component's own nodes.
    """
    edges = checkpoint_dataframe(
        input_edges.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct()
    )
    is_resolved = F.col("survivor") == F.col("component")
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while num_edges := edges.count():
        # The first pass uses all cores. Only a contracted graph known to be small may run in a single task.
        num_partitions = max(
            math.ceil(2 * num_edges / edges_per_task), 1 if levels else parallelism
        )
        contracted = _run_contraction_pass(edges, num_partitions, seed=len(levels))
        levels.append(contracted.filter(is_resolved).select("node", "component"))
        if num_partitions == 1:
            break
        edges = checkpoint_dataframe(
            contracted.filter(~is_resolved)
            .select("survivor", "component")
            .toDF("a", "b")
            .distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        with_final_labels = GroupSummary(
            labels.toDF("component", "final"), ["component"]
        ).attach(level, ["node"], "left")
        labels = with_final_labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
