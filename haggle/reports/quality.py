"""Data quality reports for the feeds and for the cleaning and text extraction rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions import attributes
from haggle.functions.text import (
    extract_all_matches,
    ascii_lower,
    empty_to_null,
    fingerprint,
)
from haggle.operators import cleaning
from haggle.scaling.ranking import top_n_overall, top_n_per_key
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.settings import (
    CATALOG,
    NO_BATTERY,
    PLAUSIBLE_BATTERY_RANGE,
    RULES,
    SOURCES,
    Catalog,
    CleaningRules,
)
from haggle.sources.tables import listed


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``rows`` counts where ``condition`` is true."""
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def cleaning_funnel(
    raw_feeds: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Count rows by verdict, distinct valid listings and those with a model, per feed file and in total (``all``)."""
    is_valid = F.col("verdict") == cleaning.KEPT
    validated_rows = cleaning.validate_rows(
        cleaning.cast_feed_columns(raw_feeds), rules
    ).select(
        F.struct("source", "file_name").alias("file"),
        "verdict",
        F.when(is_valid, fingerprint(*LISTING_KEY)).alias("listing"),
        F.when(is_valid, F.isnotnull(attributes.model_name("title", catalog))).alias(
            "has_model"
        ),
    )
    group_keys = ["verdict", "listing", "has_model"]
    listing_counts = validated_rows.groupingSets(
        [["file", *group_keys], group_keys], "file", *group_keys
    ).agg(F.count("*").alias("rows"))
    # Add a zero-count row so the total is still reported when the feeds are empty.
    padded_counts = listing_counts.unionByName(
        listed(raw_feeds.sparkSession, "rows", F.lit([0])), allowMissingColumns=True
    )
    funnel = padded_counts.groupBy("file").agg(
        F.sum("rows").alias("raw_rows"),
        *[
            _count_rows_where(F.col("verdict") == name).alias(name)
            for name in cleaning.VERDICTS
        ],
        F.count("listing").alias("listings"),
        F.count_if("has_model").alias("classified"),
    )
    return funnel.select("file.*", *funnel.columns[1:]).fillna("all")


def feed_profile(raw_feeds: DataFrame) -> DataFrame:
    """Profile each column per source: null, blank and distinct counts, maximum length and most frequent value."""
    group_keys = ["source", "column_name"]
    unpivoted = raw_feeds.unpivot("source", list(FEED_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy(*group_keys, "value").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count row per source and column so empty feeds still appear in the report.
    sources = listed(raw_feeds.sparkSession, "source", F.lit(list(SOURCES)))
    zero_counts = sources.withColumn(
        "column_name", F.explode(F.lit(list(FEED_COLUMNS)))
    ).withColumn("rows", F.lit(0))
    value, row_count = F.col("value"), F.col("rows")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def catalog_gaps(
    postings: DataFrame, catalog: Catalog = CATALOG, top_n: int = 50
) -> DataFrame:
    """Return the top terms in titles that match no catalog rule, among terms that occur in fewer matched titles."""
    titles = postings.select("title").dropna().distinct()
    flagged_titles = titles.withColumn(
        "missed", F.isnull(attributes.model_name("title", catalog))
    )
    tokens = F.array_distinct(
        extract_all_matches(ascii_lower("title"), r"[\p{L}\p{Nd}]+")
    )
    terms = flagged_titles.select("missed", F.explode(tokens).alias("term"))
    term_counts = terms.groupBy("term").agg(
        F.count_if("missed").alias("missed_titles"),
        F.count_if(~F.col("missed")).alias("matched_titles"),
    )
    candidate_terms = term_counts.filter(
        F.col("missed_titles") > F.col("matched_titles")
    )
    return top_n_overall(
        candidate_terms, F.struct(-F.col("missed_titles"), "term"), top_n
    )


def doubtful_attributes(offers: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Flag suspect battery, storage or model values for review, with one row per offer and issue (``doubt``)."""
    battery = F.col("battery")
    mentions_terabyte = F.concat_ws("\n", *LISTING_KEY).rlike("테라|[tT][bB]")
    model_matches = [
        attributes.model_name("title", catalog.only(name)) for name in catalog.names
    ]
    issue_conditions = {
        "battery_range": (battery != NO_BATTERY)
        & ~battery.between(*PLAUSIBLE_BATTERY_RANGE),
        "storage_unit": (F.col("storage_gb") == 1024) & ~mentions_terabyte,
        "storage_conflict": attributes.storage_gb("title")
        != attributes.storage_gb("context"),
        "two_families": F.size(attributes.tag_array(*model_matches)) > 1,
    }
    issues = attributes.tag_array(
        *[F.when(condition, name) for name, condition in issue_conditions.items()]
    )
    return offers.select(
        *LISTING_KEY, F.explode(issues).alias("doubt"), "model", "storage_gb", "battery"
    )


def condition_agreement(graded_feed: DataFrame) -> DataFrame:
    """Compute the distribution of text-derived grades for each seller-declared condition."""
    listings = graded_feed.filter(F.col("context") != "").select(
        fingerprint(*LISTING_KEY, "condition").alias("listing"),
        F.coalesce(empty_to_null("condition"), F.lit("-")).alias("declared"),
        attributes.condition_grade("context").alias("grade"),
    )
    pair_counts = (
        listings.distinct()
        .groupBy("declared", "grade")
        .agg(F.count("*").alias("listings"))
    )
    return pair_counts.withColumn(
        "share",
        F.col("listings") / F.sum("listings").over(Window.partitionBy("declared")),
    )


def review_sample(
    offers: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a sample stratified by model and grade. It depends only on the seed and listing text, not on row order."""
    stratum_keys = ["model", "grade"]
    # One row per catalog model and grade, so this is always small enough to broadcast.
    stratum_sizes = offers.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_n_per_key(
        offers,
        stratum_keys,
        [F.xxhash64(F.lit(seed), *LISTING_KEY), *LISTING_KEY],
        sample_size,
    )
    sample_with_sizes = sample.join(F.broadcast(stratum_sizes), stratum_keys)
    return sample_with_sizes.select(
        *LISTING_KEY, *stratum_keys, "feature_list", "battery", "price", "stratum_size"
    )
