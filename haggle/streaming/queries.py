"""Queries that replay input tables in micro-batches and run each streaming job until all input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.operators.cleaning import with_iso_date
from haggle.reports.inputs import offers
from haggle.reports.valuation import COMPARABLE_KEYS
from haggle.sources.tables import read_table
from haggle.streaming import crawl, listings
from haggle.streaming.replay import replay_deliveries, replay_table, run_once

# Market prices for bargain alerts are computed from offers on or after this date.
RECENT_MARKET_START = "2024-04-01"


def stream_discover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated listings discovered in the search page stream."""
    terms_df = read_table(spark, data_dir, "search_terms")
    pages_stream = replay_table(spark, data_dir, "search_pages")
    return run_once(spark, partial(crawl.discover_listings, terms_df, pages_stream))


def stream_extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract posts for queued listings from the product page stream."""
    queue_df = read_table(spark, data_dir, "url_queue")
    pages_stream = replay_table(spark, data_dir, "product_pages")
    return run_once(spark, partial(crawl.extract_posts, queue_df, pages_stream))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price decreases, price increases and sales in the product page stream."""
    return run_once(
        spark,
        partial(crawl.price_changes, replay_table(spark, data_dir, "product_pages")),
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of unusable fetches over sliding windows."""
    page_streams = [
        replay_table(spark, data_dir, name)
        for name in ("search_pages", "product_pages")
    ]
    return run_once(spark, partial(crawl.crawl_health, *page_streams))


def stream_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that are due to be fetched."""
    page_streams = [
        replay_table(spark, data_dir, name)
        for name in ("search_pages", "product_pages")
    ]
    return run_once(spark, partial(crawl.fetch_backlog, *page_streams))


def stream_clean_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned listings from the CSV files that arrive in a watched folder."""
    cleaned_df = run_once(
        spark,
        lambda path: listings.clean_feed_files(
            replay_deliveries(spark, data_dir), path
        ),
    )
    return with_iso_date(cleaned_df.drop("rank"))


def stream_enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attributes from the post stream, by product family."""
    return run_once(
        spark, partial(listings.enrich_posts, replay_table(spark, data_dir, "posts"))
    )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices per model from the post stream, including late-arriving posts."""
    return run_once(
        spark, partial(listings.daily_prices, replay_table(spark, data_dir, "posts"))
    )


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for delivered listings priced well below the recent market price."""
    offers_df = offers(spark, data_dir, *COMPARABLE_KEYS, "offer_date", "price")
    recent_df = offers_df.filter(F.col("offer_date") >= RECENT_MARKET_START)
    return run_once(
        spark,
        partial(
            listings.bargain_alerts,
            recent_df,
            replay_table(spark, data_dir, "feed_files"),
        ),
    )
