"""Reports on crawl coverage and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.attributes import model_label
from haggle.functions.page_text import (
    extract_listing_number_from_link,
    extract_listing_number_from_url,
    seconds_between,
)
from haggle.functions.text import ascii_lower
from haggle.operators import discovery, extraction
from haggle.scaling.joins import salted_join
from haggle.scaling.sequences import SlicedSequences
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, SITE, Catalog, Site


def with_lowercase_keyword(queue: DataFrame) -> DataFrame:
    """Select ``id``, ``num`` and ``keyword``, lowercasing the keyword because some queue rows are entered manually."""
    return queue.select("id", "num", ascii_lower("keyword").alias("keyword"))


def _get_product_fetches(pages: DataFrame, site: Site) -> DataFrame:
    """Return ``num`` and ``fetched_at`` for fetches of canonical listing URLs, valid or not, without reading HTML."""
    return pages.select(
        extract_listing_number_from_url(F.col("url"), site).alias("num"), "fetched_at"
    ).filter(F.isnotnull("num"))


def extraction_rejects(
    queue: DataFrame, pages: DataFrame, site: Site = SITE
) -> DataFrame:
    """Return the rejected queue rows with the reason, last valid fetch time and number of failed fetches since."""
    snapshots = extraction.parse_snapshots(pages, site).filter(F.isnotnull("num"))
    verdicts = checkpoint_dataframe(
        snapshots.select("num", "fetched_at", "verdict").distinct()
    )
    latest = extraction.get_latest_fetches(verdicts)
    failures = verdicts.filter(F.col("verdict") != extraction.OK)
    with_last_good = salted_join(
        failures, latest.select("num", "last_good_at"), ["num"], ["fetched_at"]
    )
    recent_failures = with_last_good.filter(
        F.isnull("last_good_at") | (F.col("fetched_at") > F.col("last_good_at"))
    )
    failure_counts = recent_failures.groupBy("num").agg(
        F.count("*").alias("failed_since")
    )
    results = extraction.join_latest_fetches(
        queue, latest.join(failure_counts, "num", "left")
    )
    return extraction.get_rejected_rows(
        results, F.zeroifnull("failed_since").alias("failed_since")
    )


def crawl_coverage(terms: DataFrame, pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Report missing pages, link counts and whether the page limit may truncate results, per keyword and price band."""
    band_keys = ["keyword", "min_price"]
    listing_numbers = F.array_compact(
        F.transform("hrefs", lambda href: extract_listing_number_from_link(href, site))
    )
    fetches = discovery.grid_fetches(terms, pages, site)
    links = fetches.select(
        *band_keys, "page", F.posexplode_outer(listing_numbers).alias("index", "num")
    )
    is_first_in_fetch = F.zeroifnull("index") == 0
    band_stats = links.groupBy(*band_keys).agg(
        F.count_distinct("page").alias("pages"),
        F.count_if(is_first_in_fetch).alias("fetches"),
        F.count_if(F.isnull("num")).alias("empty_fetches"),
        F.count("num").alias("links"),
        F.count_distinct("num").alias("listings"),
        F.max(F.when(F.isnotnull("num"), F.col("page"))).alias("last_page"),
    )
    count_columns = ["fetches", "empty_fetches", "links", "listings"]
    bands = (
        discovery.search_grid(terms, site).filter(F.col("page") == 1).select(*band_keys)
    )
    return (
        bands.join(band_stats, band_keys, "left")
        .fillna(0, ["pages", *count_columns])
        .select(
            *band_keys,
            (site.pages_per_band - F.col("pages")).alias("pages_missing"),
            *count_columns,
            "last_page",
            F.col("last_page").eqNullSafe(site.pages_per_band).alias("saturated"),
        )
    )


def queue_audit(
    queue: DataFrame, posts: DataFrame, pages: DataFrame, site: Site = SITE
) -> DataFrame:
    """Count the ids per keyword that are posted, duplicated by reruns, waiting, unfetched or orphaned."""
    fetched = (
        _get_product_fetches(pages, site)
        .select("num", F.lit(True).alias("has_page"))
        .distinct()
    )
    queued = salted_join(
        with_lowercase_keyword(queue), fetched, ["num"], ["id"], "left"
    )
    post_counts = posts.groupBy("id").agg(F.count("*").alias("post_rows"))
    state = (
        F.when(F.isnull("num"), "orphan")
        .when(F.col("post_rows") > 1, "doubled")
        .when(F.col("post_rows") == 1, "posted")
        .when(F.col("has_page"), "waiting")
        .otherwise("unfetched")
    )
    joined = queued.join(post_counts, "id", "full").fillna(
        {"keyword": "-", "post_rows": 0}
    )
    return joined.groupBy("keyword", state.alias("state")).agg(
        F.count("*").alias("ids"),
        F.count_distinct("num").alias("listings"),
        F.sum("post_rows").alias("post_rows"),
    )


def keyword_yield(
    queue: DataFrame, posts: DataFrame, catalog: Catalog = CATALOG
) -> DataFrame:
    """Count listings per keyword and model, and how many of them were found only by that keyword."""
    queued = with_lowercase_keyword(queue)
    models = posts.select("id", model_label("title", catalog).alias("model")).distinct()
    keyword_listings = (
        queued.join(models, "id").select("keyword", "model", "num").distinct()
    )
    keyword_counts = queued.groupBy("num").agg(
        F.count_distinct("keyword").alias("keywords")
    )
    return (
        keyword_listings.join(keyword_counts, "num")
        .groupBy("keyword", "model")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("keywords") == 1).alias("only_here"),
        )
    )


def fetch_latency(
    search_pages: DataFrame, product_pages: DataFrame, site: Site = SITE
) -> DataFrame:
    """Report the daily latency from a listing's appearance in search results to the next fetch of its product page.

    This as-of join unions search hits and fetches, then takes a running minimum per listing in reverse time order.
    """
    links = discovery.explode_links(
        discovery.read_result_grids(search_pages, site), site
    )
    search_hits = links.select("num", "fetched_at", F.lit(False).alias("is_fetch"))
    events = search_hits.unionByName(
        _get_product_fetches(product_pages, site).withColumn("is_fetch", F.lit(True))
    ).distinct()
    events_desc = SlicedSequences.of(
        events, "num", [F.desc("fetched_at"), F.desc("is_fetch")]
    )
    with_next_fetch = events_desc.min_so_far(
        "answered_at", F.when(F.col("is_fetch"), F.col("fetched_at"))
    ).rows
    latencies = with_next_fetch.filter(~F.col("is_fetch")).select(
        F.to_date("fetched_at").alias("seen_date"),
        seconds_between(F.col("fetched_at"), F.col("answered_at")).alias("wait"),
    )
    return latencies.groupBy("seen_date").agg(
        F.count("*").alias("sightings"),
        F.count("wait").alias("answered"),
        F.avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )
