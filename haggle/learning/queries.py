"""Query entry points that train and apply each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haggle.learning import (
    labels,
    limits,
    neighbours,
    places,
    pricing,
    segments,
    wording,
)
from haggle.reports.inputs import DATE, offers, materialize_offers
from haggle.schemas import LISTING_KEY
from haggle.session import create_scratch_folder
from haggle.sources.tables import read_feeds, read_table

# Train/test cutoff for the price and sale models: offers on or after this date form the test set.
NEWEST_OFFERS_START = "2024-04-01"
# The Monday on which the forecast starts.
FORECAST_START = "2024-05-06"


def _load_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feature_cols = ("model", "source", "feature_list", "storage_gb", "battery")
    return materialize_offers(
        spark, data_dir, *LISTING_KEY, *feature_cols, *DATE, "price", "status"
    )


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fair prices for the newest offers using a model trained on earlier ones."""
    model_path = f"{create_scratch_folder(spark, 'fair_price')}/model"
    return pricing.train_and_evaluate_price_model(
        _load_offer_features(spark, data_dir), NEWEST_OFFERS_START, model_path
    ).predictions


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of storage, time and each condition tag on each model's price."""
    return pricing.price_factors(
        offers(spark, data_dir, "model", "storage_gb", "feature_list", *DATE, "price")
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each model's weekly median price for eight weeks, alongside the actuals."""
    return pricing.price_forecast(
        offers(spark, data_dir, "model", *DATE, "price"), FORECAST_START
    )


def sale_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each of the newest offers is marked sold."""
    return labels.sale_probability(
        _load_offer_features(spark, data_dir), NEWEST_OFFERS_START
    ).predictions


def impute_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the storage size for offers where it is missing."""
    return labels.impute_storage(_load_offer_features(spark, data_dir)).predictions


def condition_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seller's condition grade for listing bodies from all marketplaces."""
    return labels.condition_from_text(read_feeds(spark, data_dir)).predictions


def dealer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing body by its similarity to dealer posts."""
    return labels.dealer_scores(read_feeds(spark, data_dir)).predictions


def clipped_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's plausible price range by iteratively removing outliers."""
    return limits.clipped_price_ranges(
        limits.count_asking_prices(read_feeds(spark, data_dir))
    )


def accessory_price_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price threshold that separates accessories from phones for each model."""
    return limits.accessory_price_floors(
        limits.count_asking_prices(read_feeds(spark, data_dir))
    )


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offers into eight segments by price, storage, battery health and defect count."""
    feature_cols = ("feature_list", "storage_gb", "battery", "price")
    return segments.offer_segments(
        materialize_offers(spark, data_dir, *LISTING_KEY, *feature_cols)
    )


def nearest_sold_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar sold offers and their prices for each unsold offer."""
    return neighbours.nearest_sold_offers(_load_offer_features(spark, data_dir))


def negation_aware_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract condition tags and a dealer flag from each listing body, accounting for negation."""
    return wording.negation_aware_tags(
        wording.distinct_bodies(read_feeds(spark, data_dir))
    )


def defect_phrase_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover terms for defects, battery health and care plans that are missing from the keyword lists."""
    return wording.discover_phrases(
        wording.distinct_bodies(read_feeds(spark, data_dir))
    )


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location in the feeds and posts to a city, district and quarter."""
    feeds_df = read_feeds(spark, data_dir)
    posts_df = read_table(spark, data_dir, "posts")
    return places.canonical_locations(
        feeds_df.select("location").union(posts_df.select("location"))
    )
