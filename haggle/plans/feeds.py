"""Jobs that clean marketplace feeds."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haggle.functions.text import fingerprint
from haggle.operators import cleaning
from haggle.scaling.joins import GroupSummary, apply_bloom_filter, split_by_bloom_filter
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import RULES, CleaningRules
from haggle.sources.csv_feeds import (
    export_feed_files,
    publish_feed_csv,
    read_feed_csv,
    read_product_feeds,
)
from haggle.sources.deliveries import parse_delivery_records
from haggle.sources.store import KeyedTable, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRun:
    """Result of a cleaning run: the CSV path, input and output row counts, and the archived previous output's path."""

    path: str
    raw_rows: int
    cleaned_rows: int
    superseded: str | None = None


def clean_product_files(
    spark: SparkSession,
    base: str,
    product: str,
    number: int | str,
    rules: CleaningRules = RULES,
    output: str | None = None,
    missing_ok: bool = False,
    by_position: bool = False,
) -> CleaningRun:
    """Clean a product's four CSV files in ``base`` into ``<product><number>_filtering.csv`` in the same directory.

    The input files must not be rewritten during the run. Both row counts are collected during the write. Any previous
    output is fully replaced, and archived rather than deleted. ``missing_ok`` allows a marketplace's file to be
    missing, and ``by_position`` unions columns by position instead of by name.
    """
    counts = Observation()
    raw = cleaning.union_feeds(
        read_product_feeds(spark, base, product, number, missing_ok), by_position
    )
    cleaned = cleaning.clean_and_count(raw, counts, rules).select(*FEED_COLUMNS)
    path = output or f"{base.rstrip('/')}/{product}{number}_filtering.csv"
    archived_path = publish_feed_csv(cleaning.with_iso_date(cleaned), path)
    run = CleaningRun(path, **counts.get, superseded=archived_path)
    log.info(
        "Cleaned %d raw rows to %d listings in %s", run.raw_rows, run.cleaned_rows, path
    )
    return run


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``clean_product_files``, with price and status as integers and the date as an ISO string."""
    cleaned = read_feed_csv(spark, path, FEED_COLUMNS)
    return cleaned.withColumns(
        {name: F.col(name).cast("int") for name in ("price", "status")}
    )


def read_with_new_flag(spark: SparkSession, run: CleaningRun) -> DataFrame:
    """Read a run's output and flag listings absent from the previous output as ``is_new``.

    The two outputs are compared by fingerprint. If there are too many new keys to broadcast, a Bloom filter
    limits the join's shuffle to rows that may be new.
    """
    cleaned = read_cleaned_csv(spark, run.path)
    listing_key = fingerprint(*LISTING_KEY).alias("listing")
    if not run.superseded:
        return cleaned.withColumn("is_new", F.lit(True))
    # The Bloom filter predicate repeats its key expression, so use a cheaper hash than the fingerprint.
    current = cleaned.select(
        "*", listing_key, F.xxhash64(*LISTING_KEY).alias("listing_hash")
    )
    join_keys = ["listing", "listing_hash"]
    previous = read_cleaned_csv(spark, run.superseded).select(
        listing_key, F.lit(True).alias("known")
    )
    # An anti join could be pushed below the fingerprint projection, which would shuffle the text columns.
    added = (
        current.select(*join_keys)
        .join(previous.hint("merge"), "listing", "left")
        .filter(F.isnull("known"))
    )
    new_keys = GroupSummary(
        added.select(*join_keys, F.lit(True).alias("is_new")), join_keys
    )
    if new_keys.is_small:
        flagged = current.join(F.broadcast(new_keys.figures), join_keys, "left")
    else:
        candidates, existing = split_by_bloom_filter(
            current, new_keys.figures, ["listing_hash"]
        )
        flagged = candidates.join(
            new_keys.figures.hint("merge"), join_keys, "left"
        ).unionByName(existing, allowMissingColumns=True)
    return flagged.drop(*join_keys).fillna({"is_new": False})


def append_deliveries(files: DataFrame, base: str) -> None:
    """Append each delivered file's records to the raw feed directory of the same name in ``base``."""
    records = parse_delivery_records(files.select("file_path", "csv_text"))
    export_feed_files(
        records.withColumn("file_name", F.substring_index("file_path", "/", -1)), base
    )


def land_deliveries(files: DataFrame, path: str) -> VersionedTable:
    """Overwrite the raw table, partitioned by source, with the records from delivered CSV files."""
    table = VersionedTable(files.sparkSession, path, partition_by=["source"])
    table.replace(parse_delivery_records(files.select("file_path", "csv_text")))
    return table


def validate_and_quarantine(
    raw: DataFrame, quarantine: VersionedTable, rules: CleaningRules = RULES
) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows, and return all rows typed and with their ``verdict``."""
    quarantine.replace(cleaning.get_quarantined_rows(raw, rules))
    return cleaning.validate_rows(cleaning.cast_feed_columns(raw), rules)


def merge_deliveries(
    files: DataFrame,
    target: KeyedTable,
    quarantine: VersionedTable,
    rules: CleaningRules = RULES,
) -> DataFrame:
    """Upsert delivered CSV files into the cleaned listings table, without reprocessing or rewriting its history.

    A record replaces a stored posting only if deduplication would prefer it, so the merge is idempotent and
    independent of file order. Returns the full table with each row's ``action``.
    """
    records = checkpoint_dataframe(
        parse_delivery_records(files.select("file_path", "csv_text"))
    )
    rejected = cleaning.get_quarantined_rows(records, rules)
    quarantined_files = (
        quarantine.read_or_empty(rejected.schema).select("file_path").distinct()
    )
    quarantine.append(rejected.join(quarantined_files, "file_path", "left_anti"))

    incoming = checkpoint_dataframe(cleaning.clean(records, rules))
    existing = apply_bloom_filter(
        target.read_or_empty(incoming.schema), incoming, LISTING_KEY
    )
    listing_key = fingerprint(*LISTING_KEY).alias("listing")
    sort_key = cleaning.posting_preference()
    joined = incoming.select("*", listing_key).join(
        existing.select(listing_key, sort_key.alias("rival")), "listing", "left"
    )
    action = F.when(F.isnull("rival"), "inserted").when(
        sort_key < F.col("rival"), "updated"
    )
    target.upsert(
        joined.select(*incoming.columns, action.alias("action")).filter(
            F.isnotnull("action")
        )
    )
    return target.read_with_action(otherwise="unchanged")
