"""Extract typed posts from stored product pages. Invalid pages are flagged in ``verdict`` and never fail a job.

HTML is parsed in the scan stage and never shuffled. Duplicate fetches are parsed too, then removed by the next
aggregation, or by ``deduplicate_fetches`` when fetches are counted or listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions import page_text
from haggle.functions.expressions import prevent_pushdown, reusable
from haggle.functions.markup import extract_product_parts
from haggle.functions.text import ascii_trim, empty_to_null
from haggle.scaling.joins import apply_bloom_filter, salted_join
from haggle.scaling.ranking import last_per_key
from haggle.schemas import FETCH_KEY, POST_FIELDS
from haggle.session import checkpoint_dataframe
from haggle.settings import SITE, Site

OK = "ok"
NO_PAGE = "no_page"


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Keep one row per URL and fetch timestamp."""
    return df.dropDuplicates(list(FETCH_KEY))


def read_page_parts(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Parse each stored page's HTML into article text, header text, image and sale badge columns."""
    parts = prevent_pushdown(extract_product_parts("url", "html", site))
    return pages.select(*FETCH_KEY, parts.alias("parts")).select(*FETCH_KEY, "parts.*")


@reusable
def _build_snapshot_columns(
    site: Site,
) -> tuple[dict[str, Column], Column, list[Column]]:
    title, price_line, meta_line = page_text.split_header_lines("header_text")
    content, location = page_text.split_body_and_location("article_text", site)
    fields = {
        "num": page_text.extract_listing_number_from_url(F.col("url"), site),
        "title": title,
        "content": content,
        "price": page_text.parse_price_won(price_line),
        "location": location,
        "status": page_text.sold_status(F.col("badge"), site),
        "age": page_text.extract_age_text(meta_line),
    }
    verdict = (
        F.when(F.isnull("article_text"), "no_article")
        .when(F.isnull("age"), "bad_header")
        .when(F.isnull("price"), "bad_price")
        .when(~F.col("has_image"), "no_image")
        .when(page_text.is_unparseable_age(F.col("age")), "bad_age")
        .otherwise(OK)
    )
    post_columns = {name: F.col(name) for name in (*POST_FIELDS, "age")}
    post_columns["upload_date"] = page_text.parse_posted_at(
        F.col("age"), F.col("fetched_at")
    )
    is_valid = F.col("verdict") == OK
    return (
        fields,
        verdict,
        [F.when(is_valid, value).alias(name) for name, value in post_columns.items()],
    )


def parse_snapshots(
    pages: DataFrame, site: Site = SITE, *extra_columns: str
) -> DataFrame:
    """Parse each page into ``num``, ``verdict``, the post fields and the raw ``age``, in batch or streaming.

    ``verdict`` is the first failed validation check, or ``ok``. The post fields are null for invalid pages.
    ``extra_columns`` names additional columns from ``read_page_parts`` to include.
    """
    fields, verdict, post_columns = _build_snapshot_columns(site)
    validated = (
        read_page_parts(pages, site)
        .withColumns(fields)
        .withColumn("verdict", prevent_pushdown(verdict))
    )
    return validated.select(*FETCH_KEY, "num", "verdict", *post_columns, *extra_columns)


def get_valid_snapshots(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Return the successfully parsed snapshots of canonical listing URLs."""
    snapshots = parse_snapshots(pages, site)
    return snapshots.filter((F.col("verdict") == OK) & F.isnotnull("num")).drop(
        "url", "verdict"
    )


def get_latest_valid_snapshots(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Return the latest valid snapshot of each listing."""
    return last_per_key(get_valid_snapshots(pages, site), ["num"], F.col("fetched_at"))


def get_latest_fetches(snapshots: DataFrame) -> DataFrame:
    """Return each listing's latest snapshot, valid or not, with the timestamp of its latest valid one."""
    latest = F.max_by(
        F.struct(*[name for name in snapshots.columns if name not in ("num", "url")]),
        "fetched_at",
    )
    last_good_at = F.max(F.when(F.col("verdict") == OK, F.col("fetched_at")))
    by_listing = snapshots.filter(F.isnotnull("num")).groupBy("num")
    summary = by_listing.agg(latest.alias("latest"), last_good_at.alias("last_good_at"))
    return summary.select("num", "latest.*", "last_good_at")


def get_listing_lifecycles(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Return each listing's last valid fetch (``last_good_at``) and first subsequent deletion notice (``gone_at``).

    Other failed fetches are inconclusive, so listings with only those are omitted.
    """
    verdict = F.col("verdict")
    fetched_at = F.col("fetched_at")
    is_deleted = (verdict == "no_article") & (
        F.col("header_text") == site.deletion_notice
    )
    conclusive = parse_snapshots(pages, site, "header_text").filter(
        F.isnotnull("num") & ((verdict == OK) | is_deleted)
    )
    fetches = checkpoint_dataframe(conclusive.select("num", "fetched_at", "verdict"))
    listings = fetches.groupBy("num").agg(
        F.max(F.when(verdict == OK, fetched_at)).alias("last_good_at")
    )
    notices = salted_join(
        fetches.filter(verdict != OK), listings, ["num"], ["fetched_at"]
    )
    active_notices = notices.filter(
        F.isnull("last_good_at") | (fetched_at > F.col("last_good_at"))
    )
    return listings.join(
        active_notices.groupBy("num").agg(F.min(fetched_at).alias("gone_at")),
        "num",
        "left",
    )


def join_latest_fetches(queue: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left join the queue to the output of ``get_latest_fetches``; unmatched rows get the verdict ``no_page``."""
    return salted_join(
        queue.select("id", "num"), fetches, ["num"], ["id"], "left"
    ).fillna({"verdict": NO_PAGE})


def _get_queued_snapshots(queue: DataFrame, pages: DataFrame, site: Site) -> DataFrame:
    """Return at least each queued listing's latest snapshot, plus its earlier ones if the latest is invalid.

    The latest fetches are identified by URL and timestamp alone. If they fit in a Bloom filter, nearly all other
    pages are filtered out in the scan stage. Otherwise every page is parsed once, to avoid shuffling HTML.
    """
    queued_urls = (
        queue.select("num")
        .distinct()
        .select(page_text.product_url("num", site).alias("url"))
    )
    latest_keys = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    latest_pages = apply_bloom_filter(
        pages,
        checkpoint_dataframe(latest_keys.join(queued_urls, "url", "left_semi")),
        FETCH_KEY,
    )
    if latest_pages is pages:
        return parse_snapshots(pages, site)
    latest = checkpoint_dataframe(parse_snapshots(latest_pages, site))
    return latest.union(
        parse_snapshots(
            apply_bloom_filter(pages, latest.filter(F.col("verdict") != OK), ["url"]),
            site,
        )
    )


def extract(queue: DataFrame, pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Return each queue row's extraction result, to be split by ``get_accepted_posts`` and ``get_rejected_rows``."""
    return join_latest_fetches(
        queue, get_latest_fetches(_get_queued_snapshots(queue, pages, site))
    )


def get_accepted_posts(results: DataFrame) -> DataFrame:
    """Return the successfully extracted posts, keyed by queue row id."""
    return results.filter(F.col("verdict") == OK).select("id", *POST_FIELDS)


def get_rejected_rows(results: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the rejected queue rows with the reason and the time of the last valid fetch, a possible fallback."""
    rejected = results.filter(F.col("verdict") != OK)
    return rejected.select(
        "id",
        "num",
        F.col("verdict").alias("reason"),
        "fetched_at",
        "last_good_at",
        *extra_columns
    )


def to_feed_records(snapshots: DataFrame) -> DataFrame:
    """Convert valid snapshots to ``num`` and the seven string columns of a marketplace feed."""
    return snapshots.select(
        "num",
        empty_to_null("title").alias("title"),
        empty_to_null("content").alias("context"),
        F.col("price").cast("string").alias("price"),
        page_text.format_age_as_feed_date(F.col("age"), F.col("fetched_at")).alias(
            "upload_date"
        ),
        empty_to_null(ascii_trim("location")).alias("location"),
        F.col("status").cast("string").alias("status"),
        empty_to_null("img_url").alias("img_url"),
    )
