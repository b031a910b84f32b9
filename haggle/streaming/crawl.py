"""Streaming jobs that process incoming search and product pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import explode_named_values
from haggle.functions.page_text import extract_listing_number_from_link
from haggle.operators import discovery, extraction
from haggle.reports.history import OBSERVATION_COLUMNS
from haggle.scaling.joins import GroupSummary, apply_bloom_filter
from haggle.scaling.sequences import SlicedSequences
from haggle.schemas import FETCH_KEY, POST_FIELDS
from haggle.session import checkpoint_dataframe
from haggle.settings import SITE, Site
from haggle.sources.store import KeyedTable, VersionedTable
from haggle.streaming.jobs import DailyFactTable, StreamJob, create_upsert_job


def discover_listings(
    terms: DataFrame, search_pages: DataFrame, path: str, site: Site = SITE
) -> StreamJob:
    """Maintain ``listings``: one row per listing and keyword, with first and last seen times and the best page."""
    return create_upsert_job(
        discovery.sightings_by_keyword(terms, search_pages, site),
        path,
        "listings",
        ["num", "keyword"],
    )


def extract_posts(
    queue: DataFrame, product_pages: DataFrame, path: str, site: Site = SITE
) -> StreamJob:
    """Append valid fetches of queued listings to ``posts`` and all other fetches to ``rejects``."""
    min_queue_ids = GroupSummary(
        queue.groupBy("num").agg(F.min("id").alias("id")), ["num"]
    )
    posts_table, rejects_table = (
        VersionedTable(queue.sparkSession, f"{path}/{name}")
        for name in ("posts", "rejects")
    )
    reject_reason = F.when(F.col("verdict") != extraction.OK, F.col("verdict")).when(
        F.isnull("id"), "not_queued"
    )

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        classified_df = min_queue_ids.attach(
            checkpoint_dataframe(batch_df), FETCH_KEY, "left"
        ).withColumn("reason", reject_reason)
        rejects_table.append(
            classified_df.filter(F.isnotnull("reason")).select(
                *FETCH_KEY, "num", "reason"
            ),
            batch_id,
        )
        posts_table.append(
            classified_df.filter(F.isnull("reason")).select(
                "num", "fetched_at", "id", *POST_FIELDS
            ),
            batch_id,
        )

    snapshots_df = extraction.deduplicate_fetches(
        extraction.parse_snapshots(product_pages, site)
    )
    return StreamJob(snapshots_df, path, [posts_table], write_batch)


def _detect_changes_around_new_fetches(facts_df: DataFrame) -> DataFrame:
    observations_df = facts_df.groupBy(*OBSERVATION_COLUMNS).agg(
        F.bool_and("is_new").alias("is_new")
    )
    state = F.struct("fetched_at", "price", "status", "is_new")
    with_previous_df = (
        SlicedSequences.of(observations_df, "num", ["fetched_at"])
        .max_before("previous", state)
        .rows
    )
    price = F.col("price")
    status = F.col("status")
    previous = F.col("previous")
    change_conditions = {
        "price_cut": price < previous["price"],
        "price_rise": price > previous["price"],
        "sold": status > previous["status"],
        "reopened": status < previous["status"],
    }
    affected_df = with_previous_df.filter(
        previous.isNotNull() & (F.col("is_new") | previous["is_new"])
    )
    candidates_df = affected_df.select(
        "*", explode_named_values(change_conditions).alias("kind", "applies")
    )
    # When an existing fetch gets a new predecessor, emit tombstones for changes that no longer apply.
    return candidates_df.filter(F.col("applies") | ~F.col("is_new")).select(
        "num",
        F.col("fetched_at").alias("changed_at"),
        "kind",
        previous["price"].alias("old_price"),
        price.alias("new_price"),
        (~F.col("applies")).alias("removed"),
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hour", 24 * F.unix_date(F.to_date("fetched_at")) + F.hour("fetched_at")
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    )


def _find_adjacent_fetch_hours(
    new_fetches_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Return each listing's hours with a new fetch, plus the nearest earlier and later hours with a fetch."""
    hour = F.col("hour")
    previous_hour = F.array_max(F.filter("hours", lambda h: h < hour))
    next_hour = F.array_min(F.filter("hours", lambda h: h > hour))
    affected_df = (
        new_fetches_df.select("num", "hour")
        .distinct()
        .join(listings_df.select("num", "hours"), "num")
    )
    return affected_df.select(
        "num",
        F.explode(F.array_compact(F.array(previous_hour, hour, next_hour))).alias(
            "hour"
        ),
    )


def price_changes(product_pages: DataFrame, path: str, site: Site = SITE) -> StreamJob:
    """Maintain ``changes``: price cuts and rises, sales and reopenings. Late fetches correct adjacent changes.

    Change detection needs only the previous and next fetch. The state store tracks the hours in which each listing
    was fetched, so a micro-batch reads history only for the hours containing those adjacent fetches.
    """
    history_table = DailyFactTable(product_pages.sparkSession, path, "day")
    changes_table = KeyedTable(
        product_pages.sparkSession, f"{path}/changes", ["num", "changed_at", "kind"]
    )
    fetches_df = _with_hour(extraction.get_valid_snapshots(product_pages, site))
    aggregated_df = fetches_df.groupingSets(
        [OBSERVATION_COLUMNS, ["num"]], *OBSERVATION_COLUMNS
    ).agg(F.collect_set("hour").alias("hours"))

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        is_listing_summary = F.isnull("fetched_at")
        new_fetches_df = _with_hour(
            batch_df.filter(~is_listing_summary).select(*OBSERVATION_COLUMNS)
        )
        history_table.add(_with_day(new_fetches_df), batch_id)
        lookup_keys_df = checkpoint_dataframe(
            _with_day(
                _find_adjacent_fetch_hours(
                    new_fetches_df, batch_df.filter(is_listing_summary)
                )
            )
        )
        hours_sql = ", ".join(
            str(hour) for (hour,) in lookup_keys_df.select("hour").distinct().collect()
        )
        history_df = history_table.on_days_of(lookup_keys_df).filter(
            f"hour IN ({hours_sql or 'NULL'})"
        )
        changes_table.upsert(
            _detect_changes_around_new_fetches(
                apply_bloom_filter(history_df, lookup_keys_df, ["num", "hour"])
            ),
            batch_id,
        )

    return StreamJob(aggregated_df, path, [changes_table], write_batch)


def crawl_health(
    search_pages: DataFrame,
    product_pages: DataFrame,
    path: str,
    site: Site = SITE,
    min_fetches: int = 10,
) -> StreamJob:
    """Maintain ``health``: unusable fetch counts per page type in sliding 24-hour windows, with an alarm above one third."""
    has_link = F.exists(
        "hrefs", lambda href: extract_listing_number_from_link(href, site).isNotNull()
    )
    is_valid = F.col("verdict") == extraction.OK
    searches_df = discovery.read_result_grids(search_pages, site).select(
        F.lit("search"), *FETCH_KEY, ~has_link
    )
    products_df = extraction.parse_snapshots(product_pages, site).select(
        F.lit("product"), *FETCH_KEY, ~is_valid
    )
    fetches_df = (
        searches_df.union(products_df)
        .toDF("kind", *FETCH_KEY, "is_useless")
        .dropDuplicates(["kind", *FETCH_KEY])
    )
    windowed_df = fetches_df.withColumn(
        "window_start", F.window("fetched_at", "24 hours", "6 hours")["start"]
    )
    grouped = windowed_df.groupBy("kind", "window_start")
    counts_df = grouped.agg(
        F.count("*").alias("fetches"), F.count_if("is_useless").alias("useless")
    )
    alarm = (F.col("fetches") >= min_fetches) & (
        3 * F.col("useless") > F.col("fetches")
    )
    return create_upsert_job(
        counts_df.withColumn("alarm", alarm), path, "health", ["kind", "window_start"]
    )


def fetch_backlog(
    search_pages: DataFrame,
    product_pages: DataFrame,
    path: str,
    site: Site = SITE,
    max_age_hours: int = 24,
) -> StreamJob:
    """Maintain ``backlog``: listings whose latest valid fetch is missing or stale as of their last search appearance.

    The two streams are unioned and aggregated rather than joined, so the state is two timestamps per listing.
    """
    links_df = discovery.explode_links(
        discovery.read_result_grids(search_pages, site), site
    )
    search_hits_df = links_df.select("num", F.col("fetched_at").alias("last_seen"))
    valid_fetches_df = extraction.get_valid_snapshots(product_pages, site).select(
        "num", F.col("fetched_at").alias("last_good_at")
    )
    events_df = search_hits_df.unionByName(valid_fetches_df, allowMissingColumns=True)
    latest_df = events_df.groupBy("num").agg(
        *[F.max(name).alias(name) for name in ("last_seen", "last_good_at")]
    )
    is_stale = F.col("last_seen") - F.col("last_good_at") > F.make_dt_interval(
        hours=F.lit(max_age_hours)
    )
    reason = F.when(F.isnull("last_good_at"), "never_read").when(is_stale, "stale")
    changes_df = latest_df.filter(F.isnotnull("last_seen")).withColumns(
        {"reason": reason, "removed": reason.isNull()}
    )
    return create_upsert_job(changes_df, path, "backlog", ["num"])
