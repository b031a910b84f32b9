"""Enrichment: parse the free text of listings to build the attribute tables and the offers table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions import attributes
from haggle.functions.casts import date_precision, unmarked_date
from haggle.functions.expressions import prevent_pushdown
from haggle.functions.text import empty_to_null, fingerprint
from haggle.operators.cleaning import (
    get_valid_rows,
    deduplicate_postings,
    posting_preference,
)
from haggle.scaling.ranking import first_per_key
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.settings import CATALOG, NO_LOCATION, RULES, Catalog, CleaningRules

ATTRIBUTE_COLUMNS = (
    "model",
    "feature_list",
    "battery",
    "upload_date",
    "price",
    "status",
    "location",
    "img_url",
)
OFFER_COLUMNS = (
    "title",
    "context",
    "source",
    "model",
    "feature_list",
    "storage_gb",
    "grade",
    "battery",
    "offer_date",
    "date_precision",
    "price",
    "status",
    "location",
    "img_url",
)
TEXTLESS_COLUMNS = (
    "source",
    "model",
    "offer_date",
    "date_precision",
    "price",
    "status",
)


def get_body_column_name(listings: DataFrame) -> str:
    """Return the name of the body column: ``context`` for feeds, ``content`` for extracted posts."""
    for name in ("context", "content"):
        if name in listings.columns:
            return name
    raise ValueError(
        f"Listings need a column 'context' or 'content'; found {listings.columns}"
    )


def location_or_default(location: Column | str = "location") -> Column:
    """Replace a null or empty location with ``-``."""
    return F.coalesce(empty_to_null(location), F.lit(NO_LOCATION))


def with_model(listings: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Add ``model`` and drop rows whose title matches no known model."""
    classified = listings.withColumn(
        "model", prevent_pushdown(attributes.model_name("title", catalog))
    )
    return classified.filter(F.isnotnull("model"))


def with_attributes(listings: DataFrame) -> DataFrame:
    """Add ``storage_gb``, ``tags``, ``feature_list``, ``grade`` and ``battery``, and fill in missing locations."""
    body_column = get_body_column_name(listings)
    tagged = listings.withColumn(
        "storage_gb", attributes.storage_gb("title", body_column)
    ).withColumns(
        {
            "tags": attributes.feature_tags("storage_gb", body_column),
            "grade": attributes.condition_grade(body_column),
            "battery": attributes.battery_health(body_column),
            "location": location_or_default(),
        }
    )
    return tagged.withColumn("feature_list", attributes.render_tags("tags"))


def enrich(listings: DataFrame, family: str, catalog: Catalog = CATALOG) -> DataFrame:
    """Build the attribute table for one product family from listings or posts, without a shuffle."""
    return with_attributes(with_model(listings, catalog.only(family))).select(
        *ATTRIBUTE_COLUMNS
    )


def enrich_by_family(listings: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Return one row with all attributes for each listing and ``family`` matched in its title, in a single pass."""
    models = [
        F.struct(
            F.lit(name).alias("family"),
            attributes.model_name("title", catalog.only(name)).alias("model"),
        )
        for name in catalog.names
    ]
    return with_attributes(
        listings.select("*", F.inline(F.array(*models))).filter(F.isnotnull("model"))
    )


def _get_classified_postings(
    raw: DataFrame, rules: CleaningRules, catalog: Catalog
) -> DataFrame:
    return with_model(
        get_valid_rows(raw, rules).select(*FEED_COLUMNS, "source"), catalog
    )


def _with_resolved_dates(postings: DataFrame) -> DataFrame:
    date_columns = {
        "offer_date": unmarked_date("upload_date"),
        "date_precision": date_precision("upload_date"),
    }
    return postings.withColumns(date_columns)


def offers_from_feeds(
    raw: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Build the offers table used by all price reports: the latest posting of each listing with a known model.

    Listings without a model are dropped before the only shuffle, and expensive text parsing runs after deduplication.
    """
    listings = deduplicate_postings(_get_classified_postings(raw, rules, catalog))
    return _with_resolved_dates(with_attributes(listings)).select(*OFFER_COLUMNS)


def textless_offers(
    raw: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Build the same offers with only ``TEXTLESS_COLUMNS``, shuffling a 32-byte fingerprint instead of title and body."""
    postings = (
        _get_classified_postings(raw, rules, catalog)
        .withColumn("listing", fingerprint(*LISTING_KEY))
        .drop(*LISTING_KEY)
    )
    return _with_resolved_dates(
        first_per_key(postings, ["listing"], posting_preference())
    ).select(*TEXTLESS_COLUMNS)
