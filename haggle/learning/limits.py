"""Data-driven replacements for the hard-coded price limits. Both methods use one price histogram per model."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import map_lookup
from haggle.functions.text import fingerprint
from haggle.operators.cleaning import cast_feed_columns
from haggle.operators.enrichment import with_model
from haggle.scaling.quantiles import median, build_price_histogram
from haggle.scaling.ranking import last_per_key
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, RULES, Catalog

# Price bucket width. Roughly the square root of the maximum price, which balances bucket count against bucket size.
_BAND = 2**15


def count_asking_prices(raw_df: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Count distinct listings (``weight``) per model and positive price, before any cleaning."""
    priced_df = with_model(
        cast_feed_columns(raw_df).filter(F.col("price") > 0), catalog
    )
    return build_price_histogram(
        priced_df.select("model", "price", fingerprint(*LISTING_KEY)).distinct(),
        "model",
    )


def _with_median(histogram_df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the per-model median of ``value`` without sending a model's entire histogram to a single task.

    Bucket counts identify the buckets that contain the median. Clamping all other values to those buckets' bounds
    preserves the median and leaves at most two buckets of distinct values.
    """
    model_window = Window.partitionBy("model")
    buckets_df = histogram_df.groupBy(
        "model", F.floor(value / _BAND).alias("band")
    ).agg(F.sum("weight").alias("weight"))
    midpoint_offset = 2 * F.sum("weight").over(model_window.orderBy("band")) - F.sum(
        "weight"
    ).over(model_window)
    median_buckets_df = buckets_df.withColumn("past_half", midpoint_offset).filter(
        F.col("past_half").between(0, 2 * F.col("weight"))
    )
    bounds_df = median_buckets_df.groupBy("model").agg(
        F.min("band").alias("first"), F.max("band").alias("last")
    )
    clamped = F.least(
        F.greatest(value, F.col("first") * _BAND), (F.col("last") + 1) * _BAND
    )
    # Bounds and medians have one row per catalog model, so they are always small enough to broadcast.
    medians_df = (
        histogram_df.join(F.broadcast(bounds_df), "model")
        .groupBy("model")
        .agg(median(clamped).alias(output_col))
    )
    return histogram_df.join(F.broadcast(checkpoint_dataframe(medians_df)), "model")


def _compute_price_bounds(histogram_df: DataFrame, mad_threshold: float) -> DataFrame:
    """Compute each model's count, min, max and median price, and bounds ``mad_threshold`` MADs from the median."""
    median_price = F.col("median_price")
    margin = F.nullifzero(mad_threshold * F.col("deviation"))
    with_median_df = _with_median(histogram_df, "median_price", F.col("price"))
    with_mad_df = _with_median(
        with_median_df, "deviation", F.abs(F.col("price") - median_price)
    )
    return with_mad_df.groupBy("model", "median_price", "deviation").agg(
        F.sum("weight").alias("remaining"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.greatest(F.min("price"), median_price - margin).alias("low_limit"),
        F.least(F.max("price"), median_price + margin).alias("high_limit"),
    )


def clipped_price_ranges(
    histogram_df: DataFrame, mad_threshold: float = 4
) -> DataFrame:
    """Compute each model's plausible price range by iteratively removing outliers.

    An outlier is more than ``mad_threshold`` median absolute deviations (MADs) from the median, unless the MAD is 0.
    Only per-model bounds are collected between iterations; ``rounds`` counts the iterations that removed outliers.
    """
    histogram_df = checkpoint_dataframe(histogram_df)
    bounds_df = _compute_price_bounds(histogram_df, mad_threshold)
    bounds = bounds_df.collect()
    listing_counts = {row.model: row.remaining for row in bounds}
    rounds_by_model = Counter()
    while models_with_outliers := [
        row.model
        for row in bounds
        if row.low_price < row.low_limit or row.high_price > row.high_limit
    ]:
        rounds_by_model.update(models_with_outliers)
        lower_bound = map_lookup(
            "model", {row.model: row.low_limit for row in bounds}, "double"
        )
        upper_bound = map_lookup(
            "model", {row.model: row.high_limit for row in bounds}, "double"
        )
        bounds_df = _compute_price_bounds(
            histogram_df.filter(F.col("price").between(lower_bound, upper_bound)),
            mad_threshold,
        )
        bounds = bounds_df.collect()
    return bounds_df.select(
        "model",
        map_lookup("model", listing_counts, "bigint").alias("listings"),
        "remaining",
        "low_price",
        "median_price",
        "high_price",
        F.zeroifnull(map_lookup("model", rounds_by_model, "int")).alias("rounds"),
    )


def accessory_price_floors(
    histogram_df: DataFrame, min_price: int = 1_000, max_price: int = RULES.max_price
) -> DataFrame:
    """Find the per-model price threshold that best separates accessories from phones on a log scale.

    Uses Otsu's method. Cumulative sums give the between-class variance at every threshold, so the optimum is exact.
    """
    model_window = Window.partitionBy("model")
    preceding_window = model_window.orderBy("price").rowsBetween(
        Window.unboundedPreceding, -1
    )
    weighted_log_price = F.col("weight") * F.log("price")
    thresholds_df = histogram_df.filter(
        F.col("price").between(min_price, max_price)
    ).withColumns(
        {
            "listings": F.sum("weight").over(model_window),
            "all_logs": F.sum(weighted_log_price).over(model_window),
            "below": F.sum("weight").over(preceding_window),
            "logs_below": F.sum(weighted_log_price).over(preceding_window),
        }
    )
    count_below = F.col("below")
    count_above = F.col("listings") - F.col("below")
    mean_diff = (F.col("all_logs") - F.col("logs_below")) / count_above - F.col(
        "logs_below"
    ) / count_below
    best_df = last_per_key(
        thresholds_df.filter(count_below.isNotNull()),
        ["model"],
        F.struct(count_below * count_above * mean_diff * mean_diff, "price"),
    )
    return best_df.select(
        "model",
        "listings",
        F.col("price").alias("price_floor"),
        count_below.alias("below_floor"),
    )
