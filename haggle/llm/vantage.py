"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

A node partitions its points at distance ``cut`` from a vantage point. By the triangle inequality, the distances of
two close points differ by at most ``reach``. The inner branch therefore also includes points up to ``reach``
beyond the cut, so no search across branches is needed.

Hamming distances concentrate around their mean, so a ``reach`` of 3 would replicate a quarter of the points at each
level. However, points within 3 bits are within 1 bit on at least one half. Each half therefore gets its own tree,
whose nodes measure distance on that half, or on all bits when that gives a better split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from haggle.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

HALF_MASKS = (0x0000_0000_FFFF_FFFF, 0xFFFF_FFFF_0000_0000)
LEAF_SIZE = 256
_ALL_BITS = 2**64 - 1
_CANDIDATES, _PROBES = 8, 256
# A split must eliminate at least this fraction of the comparisons within its node.
_MIN_SPLIT_GAIN = 0.05
_COMPARISON_BATCH_SIZE = 2**21
_BLOCK_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with search radius ``reach``."""

    mask: int
    reach: int


class Split(NamedTuple):
    """A node's split rule. In vectorized use, each field is an array holding the value for each point's node."""

    vantage: np.uint64
    mask: np.uint64
    cut: np.uint64
    reach: np.uint64

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. Points near the boundary belong to both."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.cut + self.reach, distances > self.cut


def get_metrics_for_half(
    half: int, max_distance: int
) -> tuple[HammingMetric, HammingMetric]:
    """Return the half-width and full-width distance bounds for the pairs that this half's tree must find."""
    return HammingMetric(
        HALF_MASKS[half], max_distance // len(HALF_MASKS)
    ), HammingMetric(_ALL_BITS, max_distance)


def _find_best_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], rng: np.random.Generator
) -> Split | None:
    """Find the split minimizing comparisons over sampled vantage points and all cuts, or None if the gain is too small."""
    sample = points[rng.integers(len(points), size=_PROBES)]
    masks, radii = (np.array(values, np.uint64) for values in zip(*metrics))
    distances = np.bitwise_count(
        (sample[:_CANDIDATES, None] ^ sample) & masks[:, None, None]
    )
    bin_offsets = 65 * np.arange(len(metrics) * _CANDIDATES).reshape(-1, _CANDIDATES, 1)
    cum_counts = (
        np.bincount((bin_offsets + distances).ravel(), minlength=65 * bin_offsets.size)
        .reshape(-1, _CANDIDATES, 65)
        .cumsum(2)
    )
    inner_counts = np.take_along_axis(
        cum_counts,
        np.minimum(np.arange(65) + radii.astype(int)[:, None, None], 64),
        axis=2,
    )
    costs = inner_counts**2 + (_PROBES - cum_counts) ** 2
    if costs.min() > (1 - _MIN_SPLIT_GAIN) * _PROBES**2:
        return None
    metric_index, vantage_index, cut = np.unravel_index(costs.argmin(), costs.shape)
    return Split(
        sample[vantage_index], masks[metric_index], np.uint64(cut), radii[metric_index]
    )


def find_close_pairs(
    points: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance``, covering all that this half's tree must find. Pairs may repeat."""
    metrics = get_metrics_for_half(half, max_distance)
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > LEAF_SIZE and (
            split := _find_best_split(node_points, metrics, rng)
        ):
            stack += [indices[side] for side in split.sides(node_points)]
            continue
        batch_size = max(1, _COMPARISON_BATCH_SIZE // max(len(node_points), 1))
        for start in range(0, len(node_points), batch_size):
            is_close = (
                np.bitwise_count(
                    node_points[start : start + batch_size, None] ^ node_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(node_points) - start)
            if (is_new := left < right).any():
                yield indices[start + left[is_new]], indices[start + right[is_new]]


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf.

    ``inner`` is each node's inner child index (0 for a leaf); the outer child is next. ``shares`` is its fraction of points.
    """

    splits: np.ndarray
    inner: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, half: int, max_distance: int
    ) -> ShardTree:
        """Split a sample down to a target of ``leaf_size`` points per leaf. The sample affects only balance, not results."""
        metrics = get_metrics_for_half(half, max_distance)
        rng = np.random.default_rng(0)
        splits, inner, shares, stack = [(0, 0, 0, 0)], [0], [1.0], [(0, sample)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _find_best_split(node_points, metrics, rng)
            ):
                splits[node], inner[node] = split, len(inner)
                stack += [
                    (len(inner) + branch, node_points[side])
                    for branch, side in enumerate(split.sides(node_points))
                ]
                splits += [(0, 0, 0, 0)] * 2
                inner += [0, 0]
                shares += [
                    len(child_points) / len(sample) for _, child_points in stack[-2:]
                ]
        return cls(
            np.array(splits, np.uint64), np.array(inner, np.int32), np.array(shares)
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of points and their shard IDs. Points near a boundary are replicated to multiple shards."""
        nodes = np.zeros(len(points), np.int32)
        while len(points):
            is_leaf = self.inner[nodes] == 0
            yield points[is_leaf], nodes[is_leaf]
            points, nodes = points[~is_leaf], nodes[~is_leaf]
            is_inner, is_outer = Split(*self.splits[nodes].T).sides(points)
            points = np.concatenate([points[is_inner], points[is_outer]])
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )

    def tiles(
        self, points: np.ndarray, block_fraction: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of points, shard IDs and tile IDs, with tiles capped at about ``2 * block_fraction`` of all points.

        Each shard is one tile, unless it is oversized and no vantage point can split it. Such a shard is
        hash-partitioned into blocks, with one tile per pair of blocks, so all its point pairs are still compared.
        """
        for batch, shards in self.route(points):
            num_blocks = (
                np.ceil(self.shares[shards] / block_fraction).astype(np.int64).clip(1)
            )
            block_ids = (batch * _BLOCK_HASH_MULTIPLIER >> 32).astype(
                np.int64
            ) * num_blocks >> 32
            for offset in range(1, num_blocks.max(initial=2)):
                paired_ids = (block_ids + offset) % num_blocks
                is_new = offset < np.maximum(num_blocks, 2)
                tiles = np.minimum(block_ids, paired_ids) * num_blocks + np.maximum(
                    block_ids, paired_ids
                )
                yield batch[is_new], shards[is_new], tiles[is_new]
