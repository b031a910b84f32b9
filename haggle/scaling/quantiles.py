"""Exact price statistics from histograms.

Rows are first counted per group *and price*, which spreads a skewed group over all tasks. The input to each
group's final aggregation is then bounded by the number of distinct prices, regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.scaling.joins import join_on

# Close to the square root of the maximum plausible price, which keeps price bands both few and narrow.
PRICE_BAND_WIDTH = 2048


def build_price_histogram(
    df: DataFrame, *keys: Column | str, **conditions: Column
) -> DataFrame:
    """Count rows per group and ``price`` as ``weight``, with an extra count column for each named condition."""
    conditional_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.groupBy(*keys, "price").agg(
        F.count("*").alias("weight"), *conditional_counts
    )


def weighted_quantile(
    quantile: float | list[float], value: Column | str = "price", weight: str = "weight"
) -> Column:
    """Aggregate a histogram into an exact quantile, or an array of quantiles, using linear interpolation."""
    return F.percentile(value, F.lit(quantile), F.col(weight))


def median(value: Column | str = "price", weight: str = "weight") -> Column:
    """Aggregate a histogram into its exact median, or null if all weights are zero."""
    return weighted_quantile(0.5, value, weight)


def total_price() -> Column:
    """Aggregate a histogram into the weighted sum of its prices."""
    return F.sum(F.col("price") * F.col("weight"))


def compute_trailing_medians(
    histogram: DataFrame, keys: Sequence[str], date_col: str, lag_days: range
) -> DataFrame:
    """Compute each group's total ``weight`` and exact ``median`` over a trailing window of a daily histogram.

    Counts per price band locate the one or two bands that contain a window's median, and only their prices are
    joined in. A task therefore handles at most a window's band counts, or the prices in two of its bands.
    Empty windows produce no rows.
    """
    window_keys = [*keys, date_col]
    weight = F.col("weight")
    lags = F.explode(F.sequence(F.lit(min(lag_days)), F.lit(max(lag_days))))
    prices = histogram.select(
        *window_keys,
        F.floor(F.col("price") / PRICE_BAND_WIDTH).alias("band"),
        "price",
        "weight"
    )

    daily_counts = (
        prices.groupBy(*window_keys, "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("lag", lags)
    )
    band_counts = daily_counts.groupBy(
        *keys, F.date_add(date_col, "lag").alias(date_col), "band"
    ).agg(F.sum(weight).alias("weight"))
    window = Window.partitionBy(*window_keys)
    total_weight = F.col("total")
    weight_below = F.col("below")
    median_bands = band_counts.withColumns(
        {
            "total": F.sum(weight).over(window),
            "below": F.sum(weight).over(window.orderBy("band")) - weight,
        }
    ).filter(
        (2 * weight_below <= total_weight)
        & (2 * (weight_below + weight) >= total_weight)
    )

    lookup_bands = (
        median_bands.drop("weight")
        .withColumn("lag", lags)
        .withColumn(date_col, F.date_sub(date_col, "lag"))
    )
    band_prices = join_on(lookup_bands, prices, [*window_keys, "band"]).withColumn(
        date_col, F.date_add(date_col, "lag")
    )
    price_counts = band_prices.groupBy(*window_keys, "price", "total", "below").agg(
        F.sum(weight).alias("weight")
    )
    price_window = window.orderBy("price")
    ranked = price_counts.withColumn(
        "past_half",
        2 * (F.min(weight_below).over(price_window) + F.sum(weight).over(price_window))
        - total_weight,
    )
    lower, upper = (
        F.min(F.when(F.col("past_half") >= threshold, F.col("price")))
        for threshold in (0, 1)
    )
    return ranked.groupBy(*window_keys).agg(
        F.max(total_weight).alias("weight"), (lower / 2 + upper / 2).alias("median")
    )
