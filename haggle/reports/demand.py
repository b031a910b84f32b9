"""Classify listing intent and match wanted ads to unsold offers."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions import attributes
from haggle.functions.casts import is_exact_date
from haggle.functions.expressions import prevent_pushdown
from haggle.functions.intent import SALE, WANTED, classify_intent, normalize_text
from haggle.operators import cleaning
from haggle.operators.enrichment import with_model
from haggle.reports.selection import filter_known_day
from haggle.scaling.joins import GroupSummary, join_on
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules

log = logging.getLogger(__name__)

_WANTED_AD_COLUMNS = ("model", "storage_gb", "ad_date", "budget")
_INVENTORY_KEYS = ("model", "storage_gb", "offer_date")


def with_intent(listings: DataFrame) -> DataFrame:
    """Add ``intent``: sale, wanted, accessory, or unknown if the title is missing and the body is inconclusive."""
    normalized = listings.withColumn(
        "intent", prevent_pushdown(normalize_text("title"))
    )
    return normalized.withColumn(
        "intent", prevent_pushdown(classify_intent("intent", "context"))
    )


def classify_listing_intents(
    raw_feeds: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Return each distinct listing, valid or rejected, with its ``intent``, ``model`` and ``is_offer``."""
    validated_rows = cleaning.validate_rows(
        cleaning.cast_feed_columns(raw_feeds), rules
    )
    listings = validated_rows.groupBy(*LISTING_KEY).agg(
        F.bool_or(F.col("verdict") == cleaning.KEPT).alias("is_kept")
    )
    classified = with_intent(listings).withColumn(
        "model", attributes.model_name("title", catalog)
    )
    return classified.select(
        *LISTING_KEY,
        "intent",
        "model",
        (F.col("is_kept") & F.isnotnull("model")).alias("is_offer"),
    )


def report_offer_intents(listings: DataFrame) -> dict[str, int]:
    """Log and return offer counts by intent, given the output of ``classify_listing_intents``."""
    counts = dict(listings.filter("is_offer").groupBy("intent").count().collect())
    log.info("Offers by intent: %s", counts)
    return counts


def get_wanted_ads(
    raw_feeds: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Return wanted ads that name a model, each with its latest exact date and highest plausible price that day."""
    exact_date_rows = cleaning.cast_feed_columns(raw_feeds).filter(
        is_exact_date("upload_date")
    )
    postings = with_intent(exact_date_rows).filter(F.col("intent") == WANTED)
    budget = F.when(cleaning.is_plausible_price("price", rules), F.col("price")).alias(
        "budget"
    )
    ads = postings.groupBy(*LISTING_KEY).agg(
        F.max(F.struct(F.col("upload_date").alias("ad_date"), budget)).alias("latest")
    )
    storage = attributes.storage_gb(*LISTING_KEY).alias("storage_gb")
    return with_model(ads, catalog).select(*LISTING_KEY, "model", storage, "latest.*")


def _build_inventory(offers: DataFrame) -> DataFrame:
    """Return unsold phones keyed by both their storage size and null, so ads without a size match any size."""
    unsold = with_intent(filter_known_day(offers).filter(F.col("status") == 0)).filter(
        F.col("intent") == SALE
    )
    return unsold.withColumn(
        "storage_gb", F.explode(F.array_distinct(F.array("storage_gb", F.lit(None))))
    )


def match_wanted_ads(
    ads: DataFrame, offers: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return each ad's match count and cheapest match among unsold phones posted up to ``lookback_days`` earlier.

    An offer must match the ad's model and, where specified, its storage and budget. To avoid a pairwise join, each
    distinct set of ad criteria is unioned with the price histogram of each lookback day and gets a cumulative count.
    """
    ads = checkpoint_dataframe(ads)
    inventory = _build_inventory(offers)
    histogram = inventory.groupBy(
        *_INVENTORY_KEYS, F.col("price").alias("budget")
    ).count()
    sort_key = F.struct(
        "price", (-F.unix_date("offer_date")).alias("age"), *LISTING_KEY
    )
    cheapest_offers = inventory.groupBy(*_INVENTORY_KEYS).agg(
        F.min(sort_key).alias("cheapest")
    )

    criteria_lags = (
        ads.select(*_WANTED_AD_COLUMNS)
        .distinct()
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
    )
    daily_criteria = criteria_lags.select(
        *_WANTED_AD_COLUMNS, F.date_sub("ad_date", "lag").alias("offer_date")
    )
    count_within_budget = F.sum("count").over(
        Window.partitionBy(*_INVENTORY_KEYS).orderBy(F.asc_nulls_last("budget"))
    )
    cumulative_counts = daily_criteria.unionByName(
        histogram, allowMissingColumns=True
    ).withColumn("count", count_within_budget)
    daily_matches = join_on(
        cumulative_counts.dropna(subset=["ad_date", "count"]),
        cheapest_offers,
        _INVENTORY_KEYS,
    )
    match_summary = daily_matches.groupBy(*_WANTED_AD_COLUMNS).agg(
        F.sum("count").alias("matches"), F.min("cheapest").alias("cheapest")
    )

    cheapest_offer_columns = [
        F.col("cheapest")[name].alias(f"offer_{name}")
        for name in (*LISTING_KEY, "price")
    ]
    ads_with_matches = GroupSummary(match_summary, _WANTED_AD_COLUMNS).attach(
        ads, LISTING_KEY, "left"
    )
    return ads_with_matches.select(
        *ads.columns, F.zeroifnull("matches").alias("matches"), *cheapest_offer_columns
    )
