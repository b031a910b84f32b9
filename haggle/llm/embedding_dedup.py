"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

Each hash table buckets a vector by the signs of a few random projections, and a pair is counted only in the first
table where it collides. Only a sketch of 128 additional sign bits is shuffled per table. Full vectors are joined in
only for candidates with a similar sketch in the same bucket, then compared in double precision. Tasks emit edge
counts and one edge per vector, never the full set of pairs. Three optimizations keep large clusters cheap:

- Identical vectors are deduplicated into one node with a row count.
- An oversized bucket is split into blocks, and each pair of blocks (a tile) is compared in its own task.
- Vectors within half the threshold angle of a dense cluster's centroid form a clique: the triangle inequality
  guarantees all their edges, so these are counted without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import to_binary_array, flatten_bytes
from haggle.llm.classes import find_duplicate_components, find_component_roots
from haggle.llm.rows import bounded_sample, pack_rows, unpack_rows
from haggle.scaling.joins import GroupSummary, apply_bloom_filter, salted_join
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

BLOCK_VECTORS = 1024
# Sample size and minimum cluster size for dense cluster detection, which is only a performance optimization.
SPOT_SAMPLE, SPOT_MEMBERS = 2048, 16
_BUCKET_VECTORS = 256
_LEAST_BITS, _MOST_BITS = 4, 31
_SKETCH_BITS = 128
# Fraction of the false-negative budget allocated to the sketches; the rest goes to the hash tables.
_SKETCH_MISS_RATE = 0.05
_TILE_KEYS = ("space", "table", "signature", "low", "high")
_NO_CLIQUE = 0
_EPSILON = 1e-9


class LshParams(NamedTuple):
    """Bits per table, number of tables, and maximum Hamming distance between a candidate pair's sketches."""

    bits: int
    tables: int
    sketch_distance: int


def choose_lsh_params(num_vectors: int, threshold: float, recall: float) -> LshParams:
    """Choose enough bits to keep buckets small and enough tables to reach ``recall`` for pairs at the threshold."""
    p_flip = math.acos(threshold) / math.pi
    bits = min(
        max(math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_VECTORS)), _LEAST_BITS),
        _MOST_BITS,
    )
    tables = math.ceil(
        math.log((1 - _SKETCH_MISS_RATE) * (1 - recall))
        / math.log1p(-((1 - p_flip) ** bits))
    )
    pmf = [
        math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS + 1)
    ]
    max_distance = next(
        n
        for n in range(len(pmf))
        if sum(pmf[n + 1 :]) <= _SKETCH_MISS_RATE * (1 - recall)
    )
    return LshParams(bits, tables, max_distance)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows. Scaling by max magnitude first avoids overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in pc.unique(dims).to_pylist()
    )


def _find_dense_centroids(sample: pa.Table, threshold: float) -> dict[int, np.ndarray]:
    """Return the centroids of a sample's dense near-duplicate clusters, keyed by dimension, largest cluster first."""
    centroids_by_dim = {}
    for dim, rows in _group_by_dimension(sample):
        unit_vectors = _normalize_vectors(rows["vector"])
        centroids = []
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= SPOT_MEMBERS:
            centroid = unit_vectors[members].sum(axis=0)
            centroids.append(centroid / np.linalg.norm(centroid))
            is_similar[:, members] = False
        centroids_by_dim[dim] = np.array(centroids).reshape(-1, dim)
    return centroids_by_dim


def _compute_lsh_signatures(
    nodes: DataFrame,
    lsh_params: LshParams,
    centroids: dict,
    threshold: float,
    seed: int,
) -> DataFrame:
    """Return each ``node`` with its ``space``, ``signatures`` (one bucket key per table), ``sketch`` and ``clique``."""
    bits, tables, _ = lsh_params
    cos_half_angle = math.sqrt((1 + threshold) / 2) + _EPSILON

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in chain.from_iterable(map(_group_by_dimension, batches)):
            unit_vectors = _normalize_vectors(rows["vector"])
            row_offsets = np.arange(len(rows) + 1)
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, _SKETCH_BITS + tables * bits)
            )
            sketches, signs = np.hsplit(unit_vectors @ hyperplanes > 0, [_SKETCH_BITS])
            bucket_keys = signs.reshape(-1, bits) @ (
                1 << np.arange(bits, dtype=np.int32)
            )
            in_clique = (
                unit_vectors @ centroids.get(dim, np.empty((0, dim))).T
                >= cos_half_angle
            )
            columns = {
                "signatures": pa.ListArray.from_arrays(
                    tables * row_offsets, bucket_keys
                ),
                "sketch": to_binary_array(
                    np.packbits(sketches), _SKETCH_BITS // 8 * row_offsets
                ),
                "clique": np.pad(in_clique, [(0, 0), (1, 0)]).argmax(axis=1),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("node", "space", "copies")} | columns
            )

    schema = nodes.select("node", "space", "copies").schema.toDDL()
    inputs = nodes.select("node", "space", "copies", "vector")
    return inputs.mapInArrow(
        hash_batches, f"{schema}, signatures ARRAY<INT>, sketch BINARY, clique BIGINT"
    )


def _tiles(hashed: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each sketch once per table and per block pair (``low``, ``high``) in which it is compared."""
    entries = hashed.select("*", F.posexplode("signatures").alias("table", "signature"))
    entries = entries.withColumn("bucket", F.xxhash64("space", "table", "signature"))
    clique_block_count = F.struct("clique", F.ceil(F.col("count") / block_vectors))
    buckets = (
        entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.map_from_entries(F.collect_list(clique_block_count)).alias("blocks"),
            (
                (F.sum("count") > block_vectors)
                | F.bool_and(F.col("clique") != _NO_CLIQUE)
            ).alias("is_cut"),
        )
    )
    # Buckets that are not split form a single block.
    split_buckets = GroupSummary(buckets.filter("is_cut").drop("is_cut"), ["bucket"])

    def get_block_ids(entry: Column) -> Column:
        return F.sequence(
            F.shiftleft(entry["key"], 32),
            F.shiftleft(entry["key"], 32) + entry["value"] - 1,
        )

    clique = F.col("clique")
    block = F.col("block")
    partner = F.col("partner")
    block_id = F.shiftleft(clique, 32) + F.pmod(
        F.xxhash64("node"), F.col("blocks")[clique]
    )
    to_compare = F.filter(
        F.map_entries("blocks"),
        lambda entry: (entry["key"] != clique) | (clique == _NO_CLIQUE),
    )
    partner_blocks = F.coalesce(
        F.flatten(F.transform(to_compare, get_block_ids)), F.array(block)
    )
    with_blocks = split_buckets.attach(entries, ["node"], "left").withColumn(
        "block", F.zeroifnull(block_id)
    )
    block_pair = {"low": F.least(block, partner), "high": F.greatest(block, partner)}
    earlier_signatures = F.slice("signatures", 1, F.col("table")).alias("earlier")
    paired = with_blocks.withColumn("partner", F.explode(partner_blocks)).withColumns(
        block_pair
    )
    return paired.select(
        *_TILE_KEYS, "block", "node", "clique", earlier_signatures, "sketch"
    )


def _find_new_pairs(
    tile: pa.Table, are_similar: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of similar pairs across a tile's blocks, skipping those covered by a clique or earlier table."""
    low, high, block, clique = (
        tile[name].to_numpy() for name in ("low", "high", "block", "clique")
    )
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    matches = np.nonzero(are_similar(rows, columns))
    left = rows[matches[0]]
    right = columns[matches[1]]
    is_new = ((left < right) | (low[0] != high[0])) & (
        (clique[left] != clique[right]) | (clique[left] == _NO_CLIQUE)
    )
    left, right = left[is_new], right[is_new]
    for signatures in (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1).T
    ):
        is_new = signatures[left] != signatures[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _filter_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Keep the rows of a tile that are in a new pair whose sketch Hamming distance is at most ``max_distance``."""
    words = (
        flatten_bytes(tile["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
        .T
    )

    def are_similar(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return (
            sum(np.bitwise_count(word[rows, None] ^ word[columns]) for word in words)
            <= max_distance
        )

    return tile.take(np.union1d(*_find_new_pairs(tile, are_similar)))


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify new pairs by exact cosine similarity, returning each matched node's linked row count and local root."""
    vectors = _normalize_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    left, right = _find_new_pairs(
        tile, lambda rows, columns: vectors[rows] @ vectors[columns].T >= threshold
    )
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = tile["node"].take(find_component_roots(len(tile), [(left, right)]))
    return pa.table(
        {"node": tile["node"], "root": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _build_similarity_edges(
    nodes: DataFrame, threshold: float, recall: float, seed: int, block_vectors: int
) -> DataFrame:
    """Return edges from ``node`` to a connected ``root``, each with a partial count of the node's ``links``."""
    max_count, total_count = (
        nodes.groupBy("space").count().agg(F.max("count"), F.sum("count")).first()
    )
    lsh_params = choose_lsh_params(max_count or 0, threshold, recall)
    sample = (
        bounded_sample(nodes, F.xxhash64("digest"), SPOT_SAMPLE, total_count or 0)
        .select("vector")
        .toArrow()
    )
    hashed = checkpoint_dataframe(
        _compute_lsh_signatures(
            nodes, lsh_params, _find_dense_centroids(sample, threshold), threshold, seed
        )
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile, lsh_params.sketch_distance)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, threshold)

    tiles = _tiles(hashed, block_vectors)
    candidates = checkpoint_dataframe(
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(filter_tile, tiles.schema)
        .drop("sketch")
    )
    with_vectors = candidates.join(
        apply_bloom_filter(
            nodes.select("node", "vector", "copies"), candidates, ["node"]
        ),
        "node",
    )
    verified_edges = with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node BIGINT, root BIGINT, links BIGINT"
    )

    members = hashed.filter(F.col("clique") != _NO_CLIQUE).select(
        "space", "clique", "node", "copies"
    )
    cliques = members.groupBy("space", "clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    clique_edges = GroupSummary(cliques, ["space", "clique"]).attach(members, ["node"])
    return verified_edges.union(
        clique_edges.select("node", "root", F.col("size") - F.col("copies"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def cluster_embeddings(
    rows: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    vector: str = "embedding",
    id_col: str = "vec_id",
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near duplicates, adding ``n_links`` (neighbour count), ``component_id`` (minimum id) and ``kept``.

    Rows are linked only if their cosine similarity is at least ``threshold``, their dimensions match and, if
    ``within`` names a column, they share a non-null value in it. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Vectors that are null, empty or all zero, or that
    contain a null or non-finite value, are never linked.

    ``kept`` is true when a row's id equals its ``component_id``. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if every id in the component is null. Empty input gives empty output. Other
    columns are preserved unless they share an output column's name. ``rows`` is read three times and should be
    persisted.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    embedding = F.col(vector)
    label = F.col(within) if within else F.lit(0)
    digest = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(salt), label, embedding)) for salt in range(2)]
    )
    space = F.struct(label.alias("label"), F.size(embedding).alias("length"))
    is_valid = _is_finite_nonzero(embedding) & label.isNotNull()
    keyed = pack_rows(
        rows, id=id_col, vector=embedding, space=space, digest=F.when(is_valid, digest)
    )

    deduplicated = (
        keyed.filter(F.isnotnull("digest"))
        .groupBy("digest", "space")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
    )
    # Checkpoint so that every downstream consumer sees the same generated node ids.
    nodes = checkpoint_dataframe(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    edges = checkpoint_dataframe(
        _build_similarity_edges(nodes, threshold, recall, seed, block_vectors)
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_duplicate_components(nodes, edges.select("node", "root")).join(
        degrees, "node", "left"
    )

    component_id = F.coalesce("component_id", "id")
    return unpack_rows(
        salted_join(keyed, components, ["digest"], ["id"], "left"),
        n_links=F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )
