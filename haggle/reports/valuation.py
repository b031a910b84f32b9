"""Reports that compare individual offers with market prices.

Market statistics are computed from price histograms and joined back to the offers, which avoids a pairwise
self-join. Offers are scanned twice, so pass the materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.reports.selection import filter_known_day, filter_known_month
from haggle.scaling.joins import GroupSummary, join_on
from haggle.scaling.quantiles import (
    median,
    build_price_histogram,
    weighted_quantile,
    compute_trailing_medians,
)
from haggle.scaling.ranking import top_n_per_key
from haggle.schemas import LISTING_KEY

COMPARABLE_KEYS = ("model", "storage_gb", "grade")


def market_prices(
    offers: DataFrame, *period_cols: str, min_offers: int = 3
) -> DataFrame:
    """Compute the median ``market_price`` per model, storage size, grade and period.

    Groups with unknown storage or fewer than ``min_offers`` offers are excluded.
    """
    keys = [*COMPARABLE_KEYS, *period_cols]
    histogram = build_price_histogram(offers.filter(F.isnotnull("storage_gb")), *keys)
    market_stats = histogram.groupBy(*keys).agg(
        median().alias("market_price"), F.sum("weight").alias("offers")
    )
    return market_stats.filter(F.col("offers") >= min_offers).drop("offers")


def price_outliers(offers: DataFrame, reach: float = 1.5) -> DataFrame:
    """Return offers more than ``reach`` interquartile ranges outside the price quartiles of their model and storage."""
    keys = ["model", "storage_gb"]
    quartiles = (
        build_price_histogram(offers, *keys)
        .groupBy(*keys)
        .agg(weighted_quantile([0.25, 0.75]).alias("quartiles"))
    )
    q1 = F.get("quartiles", 0)
    q3 = F.get("quartiles", 1)
    margin = reach * (q3 - q1)
    # One row per catalog model and storage size, which is always small enough to broadcast.
    bounds = quartiles.select(
        *keys, (q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence")
    )
    outlier_side = F.when(F.col("price") < F.col("low_fence"), "low").when(
        F.col("price") > F.col("high_fence"), "high"
    )
    with_bounds = join_on(
        offers.select(*LISTING_KEY, *keys, "price"), F.broadcast(bounds), keys
    )
    return with_bounds.withColumn("side", outlier_side).filter(F.isnotnull("side"))


def comparable_sales(offers: DataFrame, days: int = 30) -> DataFrame:
    """Compare each unsold offer with the median price of comparable sold offers posted in the prior ``days`` days."""
    eligible_offers = filter_known_day(offers).filter(F.isnotnull("storage_gb"))
    keys = [*COMPARABLE_KEYS, "offer_date"]
    sold_histogram = build_price_histogram(
        eligible_offers.filter(F.col("status") == 1), *keys
    )
    unsold_offers = eligible_offers.filter(F.col("status") == 0)
    trailing_medians = compute_trailing_medians(
        sold_histogram, COMPARABLE_KEYS, "offer_date", range(1, days + 1)
    )
    with_medians = GroupSummary(trailing_medians, keys).attach(
        unsold_offers, LISTING_KEY, "left"
    )
    return with_medians.select(
        *LISTING_KEY,
        "model",
        "offer_date",
        "price",
        F.zeroifnull("weight").alias("comparables"),
        F.col("median").alias("comparable_price"),
        (F.col("price") / F.col("median")).alias("price_ratio"),
    )


def bargain_offers(offers: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` unsold offers per model and month priced furthest below the median of comparable offers."""
    dated_offers = filter_known_month(offers)
    unsold_offers = dated_offers.filter(F.col("status") == 0)
    with_market_price = GroupSummary(
        market_prices(dated_offers, "month_start"), [*COMPARABLE_KEYS, "month_start"]
    ).attach(unsold_offers, LISTING_KEY)
    candidates = with_market_price.withColumn(
        "saving", F.col("market_price") - F.col("price")
    ).filter(F.col("saving") > 0)
    top_offers = top_n_per_key(
        candidates,
        ["model", "month_start"],
        [F.desc("saving"), "price", *LISTING_KEY],
        size,
    )
    return top_offers.select(
        "model", "month_start", "place", *LISTING_KEY, "price", "market_price", "saving"
    )
