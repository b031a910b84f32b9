"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haggle.operators import repair
from haggle.operators.cleaning import with_iso_date
from haggle.operators.enrichment import with_model
from haggle.reports import (
    crawl,
    deliveries,
    demand,
    history,
    prices,
    quality,
    reposts,
    sketches,
    valuation,
)
from haggle.reports.inputs import (
    DATE,
    offers,
    load_postings,
    load_snapshots,
    materialize_offers,
)
from haggle.reports.valuation import COMPARABLE_KEYS
from haggle.schemas import LISTING_KEY
from haggle.session import create_scratch_folder
from haggle.sources.store import VersionedTable
from haggle.sources.tables import (
    read_feeds,
    read_pages,
    read_table,
    repartition_if_needed,
)


def _publish_and_read(df: DataFrame, table_name: str) -> DataFrame:
    table = VersionedTable(
        df.sparkSession, create_scratch_folder(df.sparkSession, table_name)
    )
    table.replace(df)
    return table.read()


# Prices


def period_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, monthly and yearly price statistics per model."""
    return prices.period_price_stats(
        offers(spark, data_dir, "model", *DATE, "price", "status")
    )


def price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return price quartiles by model, storage and grade, with subtotals."""
    return _publish_and_read(
        prices.price_guide(
            offers(spark, data_dir, *COMPARABLE_KEYS, "price", "status")
        ),
        "price_guide",
    )


def tag_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each defect, sealed state or care plan on the asking price."""
    return prices.tag_price_effects(
        offers(spark, data_dir, "model", "storage_gb", "feature_list", *DATE, "price")
    )


def battery_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and median prices of unsealed phones by battery health band."""
    return prices.battery_price_bands(
        offers(spark, data_dir, "model", "grade", "battery", "price")
    )


def regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional price levels, adjusted for each region's product mix."""
    return prices.regional_prices(
        offers(spark, data_dir, "model", "storage_gb", "location", "price")
    )


def marketplace_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median prices across the four marketplaces."""
    return prices.marketplace_price_gaps(
        offers(spark, data_dir, "model", "storage_gb", "source", "price")
    )


def moving_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily price trend over rolling 7-day and 28-day windows."""
    return prices.moving_price_trend(offers(spark, data_dir, "model", *DATE, "price"))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that tracks each model's depreciation."""
    return prices.price_index(offers(spark, data_dir, *COMPARABLE_KEYS, *DATE, "price"))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sell-through rate by asking price quintile."""
    return prices.sell_through(
        offers(spark, data_dir, "model", "storage_gb", *DATE, "price", "status")
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of model, storage and condition, with their mean prices."""
    return prices.frequent_tag_sets(
        offers(spark, data_dir, "model", "feature_list", "price")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose price is an outlier for their model and storage size."""
    return valuation.price_outliers(
        offers(spark, data_dir, *LISTING_KEY, "model", "storage_gb", "price")
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each unsold offer against comparable phones sold in the preceding 30 days."""
    return valuation.comparable_sales(
        materialize_offers(
            spark, data_dir, *LISTING_KEY, *COMPARABLE_KEYS, *DATE, "price", "status"
        )
    )


def bargain_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unsold bargains per model and month."""
    return valuation.bargain_offers(
        materialize_offers(
            spark, data_dir, *LISTING_KEY, *COMPARABLE_KEYS, *DATE, "price", "status"
        )
    )


# Data quality


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes from each feed file."""
    return quality.cleaning_funnel(read_feeds(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column for missing, oversized and constant values."""
    return quality.feed_profile(read_feeds(spark, data_dir))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title terms that suggest spellings or model families missing from the catalog."""
    return quality.catalog_gaps(load_postings(spark, data_dir))


def doubtful_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag offers whose battery, storage or model was probably parsed incorrectly."""
    return quality.doubtful_attributes(
        offers(spark, data_dir, *LISTING_KEY, "model", "storage_gb", "battery")
    )


def corrected_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose model, storage or battery changes when reparsed with unit and plausibility checks."""
    return repair.find_attribute_corrections(
        offers(spark, data_dir, *LISTING_KEY, *COMPARABLE_KEYS, "battery", "price")
    )


def rescued_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return feed rows that were rejected only for their price or date format."""
    return with_iso_date(repair.recover_rejected_rows(read_feeds(spark, data_dir)))


def condition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text-derived grades with seller-declared conditions."""
    return quality.condition_agreement(read_table(spark, data_dir, "feed_app"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 20 offers per model and grade."""
    review_columns = ("model", "grade", "feature_list", "battery", "price")
    return quality.review_sample(offers(spark, data_dir, *LISTING_KEY, *review_columns))


# Crawl monitoring


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queue rows that cannot be extracted into posts, with the rejection reason."""
    return crawl.extraction_rejects(
        read_table(spark, data_dir, "url_queue"), read_pages(spark, data_dir, "product")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure crawl coverage of the search grid per keyword and price band."""
    return crawl.crawl_coverage(
        read_table(spark, data_dir, "search_terms"),
        read_pages(spark, data_dir, "search"),
    )


def queue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the URL queue with the stored posts and pages."""
    return crawl.queue_audit(
        *[
            read_table(spark, data_dir, name)
            for name in ("url_queue", "posts", "product_pages")
        ]
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models each search keyword actually returns."""
    return crawl.keyword_yield(
        read_table(spark, data_dir, "url_queue"), read_table(spark, data_dir, "posts")
    )


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency between a listing appearing in search results and its page being fetched."""
    return crawl.fetch_latency(
        read_pages(spark, data_dir, "search"),
        read_table(spark, data_dir, "product_pages"),
    )


# Listing lifecycle


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the price and sale status history of each crawled listing."""
    return _publish_and_read(
        history.listing_history(load_snapshots(spark, data_dir)), "listing_history"
    )


def daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day inventory per model."""
    return history.daily_stock(load_snapshots(spark, data_dir))


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each model's listings stay unsold."""
    return history.time_to_sale(load_snapshots(spark, data_dir))


def cross_posted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings posted on multiple marketplaces."""
    return reposts.cross_posted_listings(load_postings(spark, data_dir))


def repost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a listing was repeatedly reposted."""
    return reposts.repost_episodes(load_postings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reworded reposts by their shared photos."""
    return reposts.repost_clusters(load_postings(spark, data_dir))


def dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify dealer networks from their contact links."""
    return reposts.dealer_networks(read_feeds(spark, data_dir))


# Approximate aggregations


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per model and marketplace over all postings."""
    return sketches.price_quantiles(with_model(load_postings(spark, data_dir)))


def approx_marketplace_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listing count for each combination of marketplaces from stored sketches."""
    return sketches.marketplace_reach(
        _publish_and_read(
            sketches.marketplace_summaries(read_feeds(spark, data_dir)), "reach"
        )
    )


def approx_flooded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent titles in the feeds."""
    return sketches.frequent_titles(read_feeds(spark, data_dir))


def search_band_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six approximately equal-frequency price bands for each keyword."""
    return sketches.search_band_plan(
        read_table(spark, data_dir, "url_queue"), read_table(spark, data_dir, "posts")
    )


# Deliveries and demand


def audit_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's header status, malformed records, new listings and any file it duplicates."""
    return deliveries.audit_deliveries(
        repartition_if_needed(read_table(spark, data_dir, "feed_files")),
        load_postings(spark, data_dir),
    )


def listing_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing as a phone sale, accessory sale or wanted ad, and flag whether it counts as an offer."""
    listings = _publish_and_read(
        demand.classify_listing_intents(read_feeds(spark, data_dir)), "listing_intent"
    )
    demand.report_offer_intents(listings)
    return listings


def match_wanted_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wanted ad with its match count and cheapest match among recent unsold offers."""
    offers_df = materialize_offers(
        spark, data_dir, *LISTING_KEY, "model", "storage_gb", *DATE, "price", "status"
    )
    return demand.match_wanted_ads(
        demand.get_wanted_ads(read_feeds(spark, data_dir)), offers_df
    )
