"""Queries that run each step of the four pipeline stages in isolation on the tables in a data directory.

Each shows the effect of one rule on real input, which helps when debugging unexpected job output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.functions import attributes, casts, page_text
from haggle.functions.text import fingerprint
from haggle.operators import cleaning, enrichment, extraction
from haggle.scaling.joins import salted_join
from haggle.schemas import FEED_COLUMNS, FETCH_KEY, LISTING_KEY
from haggle.settings import CATALOG, SOURCES
from haggle.sources.tables import read_feeds, read_pages, read_table


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _read_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def _read_page_parts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parts = extraction.read_page_parts(read_pages(spark, data_dir, "product"))
    return extraction.deduplicate_fetches(parts.select(*FETCH_KEY, *columns))


def _read_typed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_iso_date(
        cleaning.cast_feed_columns(read_feeds(spark, data_dir))
    ).select("source", *FEED_COLUMNS)


# Discovery


# Extraction


def queue_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue row's page URL and latest fetch time, if any, without reading HTML."""
    queue = read_table(spark, data_dir, "url_queue").select(
        "id", "num", page_text.product_url("num").alias("url")
    )
    latest = (
        read_table(spark, data_dir, "product_pages")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    return salted_join(queue, latest, ["url"], ["id"], "left")


def product_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible article text, header, image and sale badge from each fetched product page."""
    return _read_page_parts(
        spark, data_dir, "article_text", "header_text", "has_image", "img_url", "badge"
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each product page's first article."""
    return _read_page_parts(spark, data_dir, "article_text")


def split_body_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product page's article into the body and the preferred trade location."""
    content, location = page_text.split_body_and_location("article_text")
    return article_text(spark, data_dir).select(
        *FETCH_KEY, content.alias("content"), location.alias("location")
    )


def header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, price line and meta line from each product page."""
    lines = dict(
        zip(
            ("title", "price_line", "meta_line"),
            page_text.split_header_lines("header_text"),
        )
    )
    return (
        _read_page_parts(spark, data_dir, "header_text")
        .withColumns(lines)
        .drop("header_text")
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page's price line and the parsed price in won."""
    price = page_text.parse_price_won("price_line")
    return header_fields(spark, data_dir).select(
        *FETCH_KEY, "price_line", price.alias("price")
    )


def date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page's meta line and the age text extracted from it."""
    return header_fields(spark, data_dir).select(
        *FETCH_KEY, "meta_line", page_text.extract_age_text("meta_line").alias("age")
    )


def relative_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page's age text and the posting time estimated from it."""
    upload_date = page_text.parse_posted_at(F.col("age"), F.col("fetched_at"))
    return date_token(spark, data_dir).select(
        *FETCH_KEY, "age", upload_date.alias("upload_date")
    )


def image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the absolute URL of each product page's first image."""
    return _read_page_parts(spark, data_dir, "has_image", "img_url")


def sold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page's image badge and the sold status derived from it."""
    return _read_page_parts(spark, data_dir, "badge").withColumn(
        "status", page_text.sold_status(F.col("badge"))
    )


def page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product page fetch into typed post fields or a rejection reason."""
    return extraction.deduplicate_fetches(
        extraction.parse_snapshots(read_pages(spark, data_dir, "product")).drop("age")
    )


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts for all queue rows without storing them."""
    queue = read_table(spark, data_dir, "url_queue")
    pages = read_pages(spark, data_dir, "product")
    return extraction.get_accepted_posts(extraction.extract(queue, pages))


# Cleaning


def drop_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``app`` feed columns that are common to all marketplaces."""
    return cleaning.select_common_columns(read_table(spark, data_dir, "feed_app"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of all four feeds."""
    return cleaning.union_feeds(
        {source: read_table(spark, data_dir, f"feed_{source}") for source in SOURCES}
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's price and status as raw strings and as integers."""
    raw_values = (
        read_feeds(spark, data_dir)
        .select("source", "price", "status")
        .toDF("source", "raw_price", "raw_status")
    )
    return raw_values.withColumns(
        {name: casts.parse_int_lenient(f"raw_{name}") for name in ("price", "status")}
    )


def partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw date, and a copy with a sentinel year if the day or month is unknown."""
    raw_dates = read_feeds(spark, data_dir).select(
        "source", F.col("upload_date").alias("raw_date")
    )
    return raw_dates.withColumn(
        "marked_date", casts.mark_imprecise_date(F.col("raw_date"))
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw date, parsed date and date precision."""
    parsed = partial_date(spark, data_dir).withColumn(
        "upload_date", casts.parse_date_strict(F.col("marked_date"))
    )
    with_precision = parsed.drop("marked_date").withColumn(
        "date_precision", casts.date_precision("upload_date")
    )
    return cleaning.with_iso_date(with_precision)


def filter_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed feed rows with a non-null date."""
    return _read_typed_feeds(spark, data_dir).filter(F.isnotnull("upload_date"))


def filter_dealer_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed feed rows whose body is non-null and contains no dealer keywords."""
    return _read_typed_feeds(spark, data_dir).filter(
        ~cleaning.is_dealer_post("context")
    )


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed feed rows whose price is plausible for a phone."""
    return _read_typed_feeds(spark, data_dir).filter(cleaning.is_plausible_price())


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings across the four feeds, keeping the latest valid posting."""
    return cleaning.with_iso_date(cleaning.clean(read_feeds(spark, data_dir)))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows before and after cleaning in a single pass."""
    validated = cleaning.validate_rows(
        cleaning.cast_feed_columns(read_feeds(spark, data_dir))
    )
    valid_key = F.when(F.col("verdict") == cleaning.KEPT, fingerprint(*LISTING_KEY))
    return validated.agg(
        F.count("*").alias("raw_rows_count"),
        F.count_distinct(valid_key).alias("filtered_rows_count"),
    )


# Enrichment


def classify_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post's title by model within the iPhone 14 and iPhone 13 families."""
    families = {"model_14": "iPhone14", "model_13": "iPhone13"}
    models = {
        column: attributes.model_label("title", CATALOG.only(family))
        for column, family in families.items()
    }
    return _read_posts(spark, data_dir).select("id", "title").withColumns(models)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and catalog family whose rules match its title."""
    return enrichment.enrich_by_family(_read_posts(spark, data_dir)).select(
        "id", "title", "family", "model"
    )


def filter_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose title matches a model in the iPhone 14 family."""
    return enrichment.with_model(
        _read_posts(spark, data_dir), CATALOG.only("iPhone14")
    ).select("id", "title", "model")


def storage_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the storage capacity from each post's title, falling back to its body."""
    return enrichment.with_attributes(_read_posts(spark, data_dir)).select(
        "id", "storage_gb"
    )


def sealed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts whose body describes the phone as unopened."""
    return (
        _read_posts(spark, data_dir)
        .select("id", attributes.is_sealed("content").alias("sealed"))
        .fillna(False)
    )


def defect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the defects reported in each post's body, before the sealed flag overrides them."""
    defects = attributes.tag_array(*attributes.defect_tags("content"))
    return _read_posts(spark, data_dir).select("id", defects.alias("defects"))


def for_parts_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts whose body offers the phone for parts."""
    return (
        _read_posts(spark, data_dir)
        .select("id", attributes.is_for_parts("content").alias("for_parts"))
        .fillna(False)
    )


def care_plan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts whose body states that a care plan applies."""
    return (
        _read_posts(spark, data_dir)
        .select("id", attributes.has_care_plan("content").alias("care_plan"))
        .fillna(False)
    )


def feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's storage and condition tags as an array and as a string."""
    return enrichment.with_attributes(_read_posts(spark, data_dir)).select(
        "id", "tags", "feature_list"
    )


def render_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per rendered tag combination."""
    return (
        feature_list(spark, data_dir)
        .groupBy("feature_list")
        .agg(F.count("*").alias("posts"))
    )


def battery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's battery health percentage, or -1 if not stated."""
    return _read_posts(spark, data_dir).select(
        "id", attributes.battery_health("content").alias("battery")
    )


def default_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's trade location, defaulting to ``-``."""
    return _read_posts(spark, data_dir).select(
        "id", enrichment.location_or_default().alias("location")
    )


def project_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight attribute columns for the iPhone 13 family from the cleaned feeds rather than from posts."""
    return enrichment.enrich(dedup_listings(spark, data_dir), "iPhone13")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest rows of the iPhone 14 attribute table for manual inspection."""
    enriched = enrichment.enrich(_read_posts(spark, data_dir), "iPhone14")
    return enriched.orderBy(
        F.desc_nulls_last("upload_date"), *map(F.asc_nulls_last, enriched.columns)
    ).limit(20)
