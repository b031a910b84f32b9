"""Group near-duplicate rows into connected components without materializing all pairs in a component."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.scaling.components import connected_components, least_reachable
from haggle.scaling.joins import salted_join
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

_MAX_BUFFERED_PAIRS = 2**20


def find_component_roots(
    num_nodes: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's component within one task, merging streamed pairs incrementally."""
    roots, buffer, num_buffered = np.arange(num_nodes), [], 0

    def merge_buffered_pairs() -> np.ndarray:
        left, right = (roots[np.concatenate(side)] for side in zip(*buffer))
        return least_reachable(num_nodes, left, right)[roots]

    for left, right in pairs:
        buffer.append((left, right))
        num_buffered += len(left)
        if num_buffered > _MAX_BUFFERED_PAIRS:
            roots, buffer, num_buffered = merge_buffered_pairs(), [], 0
    return merge_buffered_pairs() if buffer else roots


def find_duplicate_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in multi-row components, labelled with their component's root node and minimum id.

    ``nodes`` has one row per distinct value: ``node``, its row count ``copies`` and its minimum id ``first_id``.
    The result replaces ``first_id`` with ``component`` (the root node) and ``component_id`` (the minimum id).
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    duplicates = labelled.filter((F.col("copies") > 1) | F.isnotnull("component"))
    members = checkpoint_dataframe(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return salted_join(members, min_ids, ["component"], ["node"]).drop("first_id")
