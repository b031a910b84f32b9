"""Exact k-nearest-neighbour join from unsold offers to sold offers.

Offers are first deduplicated into feature *points* (model, storage, tags, battery, day), so identical offers share
one search. Sold points are indexed on a grid, and each unsold point probes only the cells within a search radius.
Points with too few neighbours are retried with a larger radius.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import map_lookup
from haggle.functions.text import fingerprint
from haggle.reports.selection import filter_known_day, filter_known_hardware
from haggle.scaling.joins import broadcast_if_small, salted_join
from haggle.scaling.ranking import top_n_per_key
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe, get_shuffle_partitions
from haggle.settings import CONDITION_TAGS, STORAGE_SIZES

# Distances are measured in days. These weights give the equivalent in days of one point of battery health,
# one doubling of storage and one mismatched tag.
BATTERY_WEIGHT = 6
STORAGE_DOUBLING_WEIGHT = 60
TAG_WEIGHT = 30

_VARIANT_COLUMNS = ["model", "doublings", "tag_bits"]
_POINT_COLUMNS = [*_VARIANT_COLUMNS, "day", "health"]
_RADIUS_GROWTH = 4


def _to_feature_points(offers_df: DataFrame) -> DataFrame:
    tag_flags = [
        F.contains("feature_list", F.lit(tag)).cast("int") for tag in CONDITION_TAGS
    ]
    tag_bits = sum(F.shiftleft(has_tag, bit) for bit, has_tag in enumerate(tag_flags))
    return filter_known_hardware(filter_known_day(offers_df)).select(
        *LISTING_KEY,
        "price",
        "status",
        "model",
        F.round(F.log2("storage_gb")).cast("int").alias("doublings"),
        tag_bits.alias("tag_bits"),
        F.unix_date("offer_date").alias("day"),
        (F.col("battery") * BATTERY_WEIGHT).alias("health"),
    )


def _compute_variant_distances(unsold_df: DataFrame, sold_df: DataFrame) -> DataFrame:
    """Compute the storage and tag distance (``cost``) from each unsold variant to each sold variant of its model.

    The output size is bounded by the catalog and the tag vocabulary, regardless of the number of offers.
    """
    doublings = [round(math.log2(size)) for size in STORAGE_SIZES.values()]
    candidates_df = (
        unsold_df.select(*_VARIANT_COLUMNS)
        .distinct()
        .withColumn("sold_doublings", F.explode(F.lit(doublings)))
        .withColumn(
            "sold_tag_bits",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CONDITION_TAGS) - 1))),
        )
    )
    join_keys = ["model", "sold_doublings", "sold_tag_bits"]
    storage_cost = STORAGE_DOUBLING_WEIGHT * F.abs(
        F.col("doublings") - F.col("sold_doublings")
    )
    tag_cost = TAG_WEIGHT * F.bit_count(
        F.col("tag_bits").bitwiseXOR(F.col("sold_tag_bits"))
    )
    matched_df = candidates_df.join(
        sold_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return matched_df.withColumn("cost", storage_cost + tag_cost)


def _join_within_radius(
    radius: int, unsold_df: DataFrame, sold_df: DataFrame, variants_df: DataFrame
) -> DataFrame:
    """Pair each unsold point with all sold offers within the radius, using an equi-join on variant and grid cell."""

    def to_grid_cell(position: Column) -> Column:
        return F.floor(position / radius)

    probes_df = unsold_df.join(
        variants_df.filter(F.col("cost") <= radius), _VARIANT_COLUMNS
    )
    remaining_radius = radius - F.col("cost")
    for axis in ("day", "health"):
        candidate_cells = F.sequence(
            to_grid_cell(F.col(axis) - remaining_radius),
            to_grid_cell(F.col(axis) + remaining_radius),
        )
        probes_df = probes_df.withColumn(f"{axis}_cell", F.explode(candidate_cells))
        sold_df = sold_df.withColumn(
            f"{axis}_cell", to_grid_cell(F.col(f"sold_{axis}"))
        )
    distance = (
        F.col("cost")
        + F.abs(F.col("day") - F.col("sold_day"))
        + F.abs(F.col("health") - F.col("sold_health"))
    )
    pairs_df = probes_df.join(
        sold_df, ["model", "sold_doublings", "sold_tag_bits", "day_cell", "health_cell"]
    )
    return pairs_df.select(
        *unsold_df.columns, "sold_listing", distance.alias("distance")
    ).filter(F.col("distance") <= radius)


def _find_nearest_neighbours(
    unsold_df: DataFrame, sold_df: DataFrame, k: int
) -> DataFrame:
    """Return each unsold point's ``k`` nearest ``sold_listing`` values, with ``distance`` and rank (``place``)."""
    # Safe to collect: one row per catalog model.
    sold_counts = dict(sold_df.groupBy("model").count().collect())
    required_count = map_lookup(
        "model",
        {model: min(k, sold_count) for model, sold_count in sold_counts.items()},
        "int",
    )
    pending_df = checkpoint_dataframe(
        unsold_df.filter(required_count > 0).select(
            F.xxhash64(*_POINT_COLUMNS).alias("point_hash"), *_POINT_COLUMNS
        )
    )
    variants_df = broadcast_if_small(
        checkpoint_dataframe(_compute_variant_distances(pending_df, sold_df))
    )
    # Neighbour distance shrinks with the square root of the sold count. The initial radius affects only run time.
    radius = math.ceil(3000 / math.sqrt(sum(sold_counts.values()) + 1))
    nearest_first = [F.asc_nulls_last("distance"), "sold_listing"]
    result_dfs, previous_radius = [], -1
    while not result_dfs or not pending_df.isEmpty():
        # Points are small but expensive to process, so repartition for full parallelism regardless of data size.
        repartitioned_df = pending_df.repartition(
            get_shuffle_partitions(pending_df.sparkSession), "point_hash"
        )
        # Add a null sentinel row per point, sorted last. If it ranks within the required count, retry the point.
        pairs_df = _join_within_radius(
            radius, repartitioned_df, sold_df, variants_df
        ).unionByName(pending_df, allowMissingColumns=True)
        ranked_df = checkpoint_dataframe(
            top_n_per_key(pairs_df, pending_df.columns, nearest_first, k)
        )
        result_dfs.append(ranked_df.filter(F.col("distance") > previous_radius))
        pending_df = ranked_df.filter(
            F.isnull("distance") & (F.col("place") <= required_count)
        ).select(*pending_df.columns)
        previous_radius = radius
        radius = radius * _RADIUS_GROWTH
    return reduce(DataFrame.union, result_dfs)


def nearest_sold_offers(offers_df: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` of the most similar sold offers of the same model for each unsold offer.

    Only offers with a known day, storage size and battery health are included. The input is scanned several times,
    so pass a materialized table.
    """
    points_df = _to_feature_points(offers_df)
    unsold_df = points_df.filter(F.col("status") == 0)
    sold_df = points_df.filter(F.col("status") == 1).withColumn(
        "listing", fingerprint(*LISTING_KEY)
    )
    # Sold offers at the same point are equidistant from any query point, so keep only ``k`` per point.
    pruned_df = top_n_per_key(sold_df, _POINT_COLUMNS, ["listing"], k).drop(
        "place", "status"
    )
    sold_df = checkpoint_dataframe(
        pruned_df.withColumnsRenamed(
            {name: f"sold_{name}" for name in pruned_df.columns if name != "model"}
        )
    )

    nearest_df = _find_nearest_neighbours(
        unsold_df.select(*_POINT_COLUMNS).distinct(), sold_df, k
    )
    sold_details_df = sold_df.select(
        "sold_listing", "sold_title", "sold_context", "sold_price"
    )
    neighbours_df = salted_join(
        nearest_df, sold_details_df, ["sold_listing"], _POINT_COLUMNS
    )
    return salted_join(unsold_df, neighbours_df, _POINT_COLUMNS, LISTING_KEY).select(
        *LISTING_KEY, "place", "sold_title", "sold_context", "sold_price", "distance"
    )
