"""SimHash near-duplicate detection that connects every pair of fingerprints within a given Hamming distance.

Fingerprints are deduplicated first, so even a huge group of copies becomes one point. The top levels of a
vantage-point tree partition the points into overlapping shards. Each task searches its shard with a local tree and
emits at most one edge per point, and connected components merge the results. Only fingerprints and ids are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import apply_row_udf
from haggle.llm.classes import find_duplicate_components, find_component_roots
from haggle.llm.rows import bounded_sample, pack_rows, unpack_rows
from haggle.llm.vantage import HALF_MASKS, ShardTree, find_close_pairs
from haggle.scaling.joins import broadcast_if_small, join_on, salted_join
from haggle.scaling.ranking import build_sort_key, first_per_key
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

SHINGLE_SEED = 42
SHARD_POINTS = 2**21
# Shard boundaries are fitted on SAMPLE_PER_SHARD fingerprints per target shard, capped at MAX_SAMPLE in total.
SAMPLE_PER_SHARD, MAX_SAMPLE = 128, 2**22
_HASH_BATCH_SIZE = 2**15


def _compute_fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, with A-Z lowercased.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_row_udf(partial(_compute_fingerprint, shingle_words), pa.int64(), text)


def build_fingerprint_edges(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_POINTS
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``points`` must have distinct fingerprints in ``node``. It is scanned three times and should be materialized or
    checkpointed. Regardless of skew, a task holds at most about ``2 * shard_size`` fingerprints.
    """
    total = points.count()
    num_shards = max(
        math.ceil(total / shard_size),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    sample_df = bounded_sample(
        points.select("node"),
        F.xxhash64("node"),
        min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE),
        total,
    )
    sample = sample_df.toArrow()["node"].to_numpy().view(np.uint64)
    leaf_size = max(len(sample) // num_shards, SAMPLE_PER_SHARD // 4)
    trees = [
        ShardTree.fit(sample, leaf_size, half, max_distance)
        for half in range(len(HALF_MASKS))
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees):
                for nodes, shard, tile in tree.tiles(
                    batch["node"].to_numpy().view(np.uint64), shard_size / total
                ):
                    halves = np.full(len(nodes), half, np.int32)
                    yield pa.record_batch(
                        {
                            "half": halves,
                            "shard": shard,
                            "tile": tile,
                            "node": nodes.view(np.int64),
                        }
                    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        nodes = np.sort(shard["node"].to_numpy())
        pairs = find_close_pairs(
            nodes.view(np.uint64), shard["half"][0].as_py(), max_distance
        )
        roots = nodes[find_component_roots(len(nodes), pairs)]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    sharded = points.select("node").mapInArrow(
        assign_shards, "half INT, shard INT, tile BIGINT, node BIGINT"
    )
    return sharded.groupBy("half", "shard", "tile").applyInArrow(
        find_shard_edges, "a BIGINT, b BIGINT"
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    deduplicated = fingerprints.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    points = checkpoint_dataframe(deduplicated)
    return find_duplicate_components(
        points, build_fingerprint_edges(points, max_distance)
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, signed integer ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Texts are never truncated, and tied bits resolve to 0. Null and blank texts share fingerprint 0 and are clustered
    like any other. Duplicate rows are preserved. A null id never labels a cluster that has a non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint_dataframe(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    clustered = salted_join(
        fingerprints,
        _cluster_fingerprints(fingerprints, max_distance),
        ["node"],
        ["doc_id"],
        "left",
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return clustered.select("doc_id", F.col("node").alias("fingerprint"), component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken deterministically by row
    values. ``docs`` is scanned again to build the result and should be materialized.
    """
    key_cols = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    keys = list(key_cols)
    fingerprints = checkpoint_dataframe(
        pack_rows(docs, **key_cols, node=simhash("text", shingle_words)).drop("row")
    )
    members = salted_join(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), ["node"], keys
    )
    candidates = checkpoint_dataframe(members.groupBy("component", *keys).count())
    canonical = checkpoint_dataframe(
        first_per_key(candidates, ["component"], build_sort_key(*keys))
    )
    is_tied = F.col("count") > 1

    packed = pack_rows(docs, **key_cols)
    drop_keys = checkpoint_dataframe(
        join_on(
            candidates, canonical.filter(~is_tied).select(keys), keys, "left_anti"
        ).select(keys)
    )
    deduplicated = join_on(packed, broadcast_if_small(drop_keys), keys, "left_anti")
    tied_keys = canonical.filter(is_tied).select(keys)
    if not tied_keys.isEmpty():
        tied_rows = join_on(packed, broadcast_if_small(tied_keys), keys, "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(tied_rows, keys, F.to_json("row"))
        )
    return unpack_rows(deduplicated)
