"""Cleaning: convert raw feed rows to typed listings, removing dealer posts, invalid values and duplicates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from haggle.functions.casts import parse_feed_date, parse_int_lenient
from haggle.functions.expressions import prevent_pushdown, reusable
from haggle.functions.text import contains_any, empty_to_null
from haggle.scaling.joins import split_by_bloom_filter
from haggle.scaling.ranking import build_sort_key, first_per_key
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import RULES, CleaningRules

KEPT = "kept"
VERDICTS = ("bad_date", "no_body", "dealer", "bad_price", KEPT)


def select_common_columns(feed: DataFrame) -> DataFrame:
    """Drop the seller-reported ``condition`` column, which only one marketplace provides."""
    return feed.drop("condition")


def union_feeds(feeds: Mapping[str, DataFrame], by_position: bool = False) -> DataFrame:
    """Union the feeds from multiple sources and add a ``source`` column.

    Columns are matched by name. Use ``by_position`` for files with unreliable headers.
    """
    aligned = {source: select_common_columns(feed) for source, feed in feeds.items()}
    if by_position:
        column_names = next(iter(aligned.values())).columns
        aligned = {source: feed.toDF(*column_names) for source, feed in aligned.items()}
    with_source = [
        feed.select(F.lit(source).alias("source"), *FEED_COLUMNS)
        for source, feed in aligned.items()
    ]
    return reduce(DataFrame.unionByName, with_source)


@reusable
def _build_cast_expressions() -> dict[str, Column]:
    text_columns = {
        name: empty_to_null(name)
        for name in ("title", "context", "location", "img_url")
    }
    int_columns = {name: parse_int_lenient(name) for name in ("price", "status")}
    return (
        text_columns
        | int_columns
        | {"upload_date": parse_feed_date(F.col("upload_date"))}
    )


def cast_feed_columns(raw: DataFrame) -> DataFrame:
    """Cast the price, status and date columns. Empty strings and unparseable values become null."""
    return raw.withColumns(_build_cast_expressions())


def is_dealer_post(body: Column | str, rules: CleaningRules = RULES) -> Column:
    """Return whether the body contains a dealer keyword, or null for a null body."""
    return contains_any(body, rules.dealer_words)


def is_plausible_price(price: str = "price", rules: CleaningRules = RULES) -> Column:
    """Return whether the price is in range, ruling out accessories and inflated prices, or null for a null price."""
    return F.col(price).between(rules.min_price, rules.max_price)


@reusable
def _build_verdict_column(rules: CleaningRules) -> Column:
    return (
        F.when(F.isnull("upload_date"), "bad_date")
        .when(F.isnull("context"), "no_body")
        .when(is_dealer_post("context", rules), "dealer")
        .when(is_plausible_price("price", rules), KEPT)
        .otherwise("bad_price")
    )


def validate_rows(typed_rows: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Add a ``verdict`` column with the first rule each typed row fails, or ``kept`` if it passes all of them."""
    return typed_rows.withColumn(
        "verdict", prevent_pushdown(_build_verdict_column(rules))
    )


def filter_valid_posts(posts: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Return the extracted posts that pass all rules. They are stored typed, so simple predicates can be pushed down."""
    candidates = posts.filter(
        is_plausible_price("price", rules)
        & F.isnotnull("upload_date")
        & F.isnotnull("content")
    )
    return candidates.filter(~is_dealer_post("content", rules))


def get_valid_rows(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Cast raw feed rows and return the valid ones, without deduplicating."""
    return (
        validate_rows(cast_feed_columns(raw), rules)
        .filter(F.col("verdict") == KEPT)
        .drop("verdict")
    )


def get_quarantined_rows(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Return the rows that fail validation, with their raw values and ``verdict``."""
    validated = validate_rows(
        cast_feed_columns(raw.withColumn("raw", F.struct(*raw.columns))), rules
    )
    return validated.filter(F.col("verdict") != KEPT).select("raw.*", "verdict")


@reusable
def posting_preference() -> Column:
    """Build a sort key that orders postings by latest date, then lowest price, with deterministic tie-breakers."""
    return build_sort_key(
        -F.unix_date("upload_date"), "price", "source", "status", "location", "img_url"
    )


def deduplicate_postings(valid_postings: DataFrame) -> DataFrame:
    """Keep the top-ranked posting for each listing across all sources. Also supports streaming DataFrames."""
    return first_per_key(valid_postings, LISTING_KEY, posting_preference())


def clean(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Cast, filter and then deduplicate, so that an invalid posting never replaces a valid one."""
    return deduplicate_postings(
        get_valid_rows(raw, rules).select(*FEED_COLUMNS, "source")
    )


def clean_and_count(
    raw: DataFrame, observation: Observation, rules: CleaningRules = RULES
) -> DataFrame:
    """Clean rows like ``clean``, and observe the ``raw_rows`` and ``cleaned_rows`` metrics when the result is written.

    Most listings are posted once and need no shuffle. Listing hashes identify potential duplicates, and only those
    are shuffled and compared by text. This reads ``raw`` three times, so it must not change between reads.

    Counting before the shuffle would double-count rows recomputed after an executor failure. Rejected rows are
    therefore grouped under a single null listing key, which carries their count through the shuffle.
    """
    hashed = raw.withColumn(
        "listing_hash", F.xxhash64(*map(empty_to_null, LISTING_KEY))
    )
    duplicate_hashes = checkpoint_dataframe(
        hashed.groupBy("listing_hash").count().filter(F.col("count") > 1).drop("count")
    )
    masked_keys = {
        name: F.when(F.col("verdict") == KEPT, F.col(name)) for name in LISTING_KEY
    }
    duplicate_candidates, unique_postings = (
        validate_rows(cast_feed_columns(subset), rules)
        .withColumns(masked_keys)
        .select(*FEED_COLUMNS, "source")
        for subset in split_by_bloom_filter(hashed, duplicate_hashes, ["listing_hash"])
    )
    deduplicated = first_per_key(
        duplicate_candidates, LISTING_KEY, posting_preference(), postings=F.count("*")
    )
    listings = unique_postings.withColumn("postings", F.lit(1)).unionByName(
        deduplicated
    )
    metrics = [
        F.zeroifnull(F.sum("postings")).alias("raw_rows"),
        F.count("context").alias("cleaned_rows"),
    ]
    return (
        listings.observe(observation, *metrics)
        .filter(F.isnotnull("context"))
        .drop("postings")
    )


def clean_posts(posts: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Filter and deduplicate already typed extracted posts. Dates are truncated to the day and need no sentinel years."""
    valid_posts = filter_valid_posts(posts, rules).withColumn(
        "upload_date", F.to_date("upload_date")
    )
    return first_per_key(
        valid_posts,
        ["title", "content"],
        build_sort_key(-F.unix_date("upload_date"), "price", "id"),
    )


def with_iso_date(cleaned: DataFrame) -> DataFrame:
    """Format ``upload_date`` as ``yyyy-MM-dd``, since many tools cannot represent sentinel years in a date type."""
    return cleaned.withColumn("upload_date", F.col("upload_date").cast("string"))
