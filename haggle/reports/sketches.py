"""Approximate reports based on fixed-size sketches that are built per task and then merged."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import constant_array
from haggle.reports.crawl import with_lowercase_keyword
from haggle.schemas import LISTING_KEY
from haggle.settings import SITE, SOURCES, Site
from haggle.sources.tables import listed

# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# HyperLogLog with 2**14 registers: 16 kB per marketplace for a standard error of 0.8%.
REACH_PRECISION = 14
# Per-task sketches are first merged into this many groups, so that no single task reads them all.
MERGE_GROUPS = 256


def price_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate price percentiles of postings with a model, per source and across sources (labelled ``all``)."""
    quantiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    aggregated = postings.groupingSets(
        [["model", "source"], ["model"]], "model", "source"
    ).agg(
        F.count("*").alias("postings"),
        F.percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    quantile_cols = [
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select("model", "source", "postings", *quantile_cols).fillna(
        {"source": "all"}
    )


def marketplace_summaries(raw_df: DataFrame) -> DataFrame:
    """Return each source's row count and a HyperLogLog sketch of its distinct listings."""
    listing_hash = F.xxhash64(*map(F.isnull, LISTING_KEY), *LISTING_KEY)
    return raw_df.groupBy("source").agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(listing_hash, REACH_PRECISION).alias("sketch"),
    )


def marketplace_reach(summaries: DataFrame) -> DataFrame:
    """Estimate the distinct listing count of every combination of marketplaces by merging their sketches."""
    sources = sorted(SOURCES)
    source_subsets = [
        subset
        for size in range(len(sources))
        for subset in combinations(sources, size + 1)
    ]
    subset_members = listed(
        summaries.sparkSession,
        "chosen",
        constant_array(source_subsets, "array<string>"),
    ).select(
        F.array_join("chosen", ",").alias("sources"),
        F.explode("chosen").alias("source"),
    )
    return (
        subset_members.join(summaries, "source", "left")
        .groupBy("sources")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listings"),
        )
        .fillna(0)
    )


def frequent_titles(raw_df: DataFrame, inverse_support: int = 2_000) -> DataFrame:
    """Find titles that occur in at least ``1 / inverse_support`` of the rows, using a Misra-Gries sketch.

    The sketch tracks ``12 * inverse_support`` titles. It never undercounts, and it overcounts by less than a
    quarter of the threshold, so titles at half the threshold or below are never returned.
    """
    max_items_tracked = F.lit(12 * inverse_support)
    titles = raw_df.filter(F.col("title") != "").select(
        "title", (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    )
    partial_sketches = titles.groupBy("group").agg(
        F.call_function("approx_top_k_accumulate", "title", max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows instead of an invalid sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_titles = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * inverse_support)
    )
    estimates = merged_sketch.select(
        F.inline(top_titles).alias("title", "postings"), "total_rows"
    )
    return estimates.filter(F.col("postings") * inverse_support >= F.col("total_rows"))


def search_band_plan(
    url_queue: DataFrame, posts: DataFrame, site: Site = SITE
) -> DataFrame:
    """Compute approximately equal-frequency price bands per keyword, to replace the equal-width bands."""
    price_cap = site.bands * site.band_width - 1
    prices = (
        posts.select("id", "price")
        .filter(F.col("price").between(0, price_cap))
        .distinct()
    )
    keyword_prices = (
        prices.join(with_lowercase_keyword(url_queue), "id")
        .select("keyword", "num", "price")
        .distinct()
    )
    quantiles = [band / site.bands for band in range(1, site.bands)]
    boundaries = keyword_prices.groupBy("keyword").agg(
        F.count("*").alias("listings"),
        F.array_append(
            F.percentile_approx("price", quantiles, QUANTILE_ACCURACY), price_cap
        ).alias("cuts"),
    )
    bands = boundaries.select("*", F.posexplode("cuts").alias("index", "max_price"))
    band = (F.col("index") + 1).alias("band")
    min_price = F.zeroifnull(F.get("cuts", F.col("index") - 1) + 1).alias("min_price")
    return bands.select("keyword", band, "listings", min_price, "max_price")
