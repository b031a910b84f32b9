"""Streaming jobs over incoming posts and delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.text import fingerprint
from haggle.operators import cleaning, enrichment
from haggle.plans.attributes import FAMILY_TABLE_COLUMNS, get_family_table
from haggle.reports.valuation import COMPARABLE_KEYS, market_prices
from haggle.scaling.quantiles import total_price
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules
from haggle.sources.deliveries import parse_delivery_records
from haggle.sources.store import KeyedTable, VersionedTable
from haggle.sources.watching import WatchedFolder
from haggle.streaming.jobs import DailyFactTable, StreamJob, create_upsert_job

_DAILY_KEYS = ("post_date", "model")


def clean_feed_files(
    files: WatchedFolder | DataFrame, path: str, rules: CleaningRules = RULES
) -> StreamJob:
    """Upsert each listing's preferred posting into ``cleaned`` and append rejected records to ``quarantine``.

    The table deduplicates postings by ``rank``, so the cost of a batch is independent of the table size.
    """
    poll = None
    if isinstance(files, WatchedFolder):
        arrivals_path = f"{path}/arrivals"
        poll = partial(files.note_arrivals, arrivals_path)
        files = files.stream(arrivals_path)
    cleaned_table = KeyedTable(files.sparkSession, f"{path}/cleaned", LISTING_KEY)
    quarantine_table = VersionedTable(files.sparkSession, f"{path}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df.persist()
        try:
            quarantine_table.append(
                cleaning.get_quarantined_rows(batch_df, rules), batch_id
            )
            cleaned_table.upsert(
                cleaning.clean(batch_df, rules).withColumn(
                    "rank", cleaning.posting_preference()
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return StreamJob(
        parse_delivery_records(files), path, [cleaned_table], write_batch, poll
    )


def enrich_posts(posts: DataFrame, path: str, catalog: Catalog = CATALOG) -> StreamJob:
    """Append each distinct post's attributes to its product family table, using the batch job's layout.

    Posts are deduplicated across batches by a fingerprint held in the state store.
    """
    tables = {
        family: get_family_table(posts.sparkSession, path, family)
        for family in catalog.names
    }
    fingerprinted_df = posts.withColumn(
        "post", fingerprint(*[F.col(name).cast("string") for name in posts.columns])
    )
    enriched_df = enrichment.enrich_by_family(fingerprinted_df, catalog).select(
        *FAMILY_TABLE_COLUMNS, "post"
    )

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        for family, table in tables.items():
            table.append(batch_df.filter(F.col("family") == family), batch_id)

    return StreamJob(
        enriched_df.dropDuplicates(["family", "post"]).drop("post"),
        path,
        list(tables.values()),
        write_batch,
    )


def _compute_price_count_deltas(batch_df: DataFrame) -> DataFrame:
    """Return the batch's net change in listing count per day, model and price, using each listing's lowest price."""
    all_prices = F.flatten(
        F.collect_list(F.when(F.isnull("new_price"), F.col("prices")))
    )
    min_prices_df = batch_df.groupBy(*_DAILY_KEYS, "listing").agg(
        F.array_min(all_prices).alias("lowest"),
        F.array_min(F.array_except(all_prices, F.collect_list("new_price"))).alias(
            "former"
        ),
    )
    deltas_df = min_prices_df.selectExpr(
        *_DAILY_KEYS, "stack(2, lowest, 1, former, -1) AS (price, weight)"
    ).dropna()
    return (
        deltas_df.groupBy(*_DAILY_KEYS, "price")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def _aggregate_daily_stats(deltas_df: DataFrame) -> DataFrame:
    price_counts_df = (
        deltas_df.groupBy(*_DAILY_KEYS, "price")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > 0)
    )
    return price_counts_df.groupBy(*_DAILY_KEYS).agg(
        F.sum("weight").alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (total_price() / F.sum("weight")).alias("mean_price"),
    )


def daily_prices(
    posts: DataFrame,
    path: str,
    rules: CleaningRules = RULES,
    catalog: Catalog = CATALOG,
) -> StreamJob:
    """Upsert listing counts and price statistics per day and model into ``prices``.

    Each listing is counted at its lowest price of the day. The stateful aggregation emits a listing's new
    prices along with all of its prices for that day. The resulting count deltas are added to a stored
    histogram, from which each batch reads only the affected days.
    """
    histogram = DailyFactTable(posts.sparkSession, path, "post_date")
    prices_table = KeyedTable(posts.sparkSession, f"{path}/prices", _DAILY_KEYS)
    valid_df = enrichment.with_model(cleaning.filter_valid_posts(posts, rules), catalog)
    prices_df = valid_df.select(
        F.to_date("upload_date").alias("post_date"),
        "model",
        fingerprint("title", "content").alias("listing"),
        "price",
    )
    listing_keys = [*_DAILY_KEYS, "listing"]
    price_keys = [*_DAILY_KEYS, "listing", "new_price"]
    grouped = (
        prices_df.distinct()
        .withColumn("new_price", F.col("price"))
        .groupingSets([listing_keys, price_keys], *price_keys)
    )

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        deltas_df = checkpoint_dataframe(_compute_price_count_deltas(batch_df))
        histogram.add(deltas_df, batch_id)
        prices_table.upsert(
            _aggregate_daily_stats(histogram.on_days_of(deltas_df)), batch_id
        )

    return StreamJob(
        grouped.agg(F.collect_set("price").alias("prices")),
        path,
        [prices_table],
        write_batch,
    )


def bargain_alerts(
    recent_offers: DataFrame,
    files: DataFrame,
    path: str,
    max_percent: int = 85,
    rules: CleaningRules = RULES,
    catalog: Catalog = CATALOG,
) -> StreamJob:
    """Upsert delivered, unsold listings priced at or below ``max_percent`` of the market price into ``alerts``.

    The table holds one alert per listing and price.
    """
    # One row per catalog model, storage size and grade, so this is always small enough to broadcast.
    market_df = F.broadcast(checkpoint_dataframe(market_prices(recent_offers)))
    unsold_df = cleaning.get_valid_rows(parse_delivery_records(files), rules).filter(
        F.col("status") == 0
    )
    joined_df = enrichment.with_attributes(
        enrichment.with_model(unsold_df, catalog)
    ).join(market_df, list(COMPARABLE_KEYS))
    bargains_df = joined_df.filter(
        100.0 * F.col("price") <= max_percent * F.col("market_price")
    )
    alerts_df = bargains_df.groupBy(
        *LISTING_KEY, "price", *COMPARABLE_KEYS, "market_price"
    ).agg(F.min("arrived_at").alias("alerted_at"))
    return create_upsert_job(alerts_df, path, "alerts", [*LISTING_KEY, "price"])
