"""Queries that run each job on the tables in a data directory and write its output to a new scratch directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.operators import cleaning
from haggle.plans import attributes, feeds
from haggle.schemas import FEED_COLUMNS, LISTING_KEY, TABLE_SCHEMAS
from haggle.session import create_scratch_folder
from haggle.settings import CATALOG, IPHONE_15
from haggle.sources.csv_feeds import (
    export_feed_files,
    read_product_feeds,
    write_feed_csv,
)
from haggle.sources.store import KeyedTable, ParquetTable, VersionedTable
from haggle.sources.tables import (
    read_feeds,
    read_pages,
    read_table,
    repartition_if_needed,
)


def _create_empty_table(spark: SparkSession, name: str) -> ParquetTable:
    return ParquetTable(spark, create_scratch_folder(spark, name), TABLE_SCHEMAS[name])


def _copy_queue_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = _create_empty_table(spark, "url_queue")
    table.append(read_table(spark, data_dir, "url_queue"))
    return table


def _create_versioned_table(spark: SparkSession, purpose: str) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, purpose))


def _export_feeds_to_csv(spark: SparkSession, data_dir: str) -> str:
    base_dir = create_scratch_folder(spark, "feeds")
    export_feed_files(read_feeds(spark, data_dir), base_dir)
    return base_dir


def product_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from the four iPhone 14 CSV files."""
    base_dir = _export_feeds_to_csv(spark, data_dir)
    return cleaning.union_feeds(
        read_product_feeds(spark, base_dir, "iphone", 14, missing_ok=True)
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the iPhone 14 feeds and read back the output CSV."""
    run = feeds.clean_product_files(
        spark, _export_feeds_to_csv(spark, data_dir), "iphone", 14, missing_ok=True
    )
    return feeds.read_cleaned_csv(spark, run.path)


def reclean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the iPhone 13 and 14 feeds, append the delivered files, then clean again and flag new listings."""
    base_dir = _export_feeds_to_csv(spark, data_dir)
    product_numbers = (13, 14)
    clean = partial(
        feeds.clean_product_files, spark, base_dir, "iphone", missing_ok=True
    )
    for number in product_numbers:
        clean(number)
    feeds.append_deliveries(
        repartition_if_needed(read_table(spark, data_dir, "feed_files")), base_dir
    )
    results = {
        number: feeds.read_with_new_flag(spark, clean(number))
        for number in product_numbers
    }
    product_dfs = [
        df.select(F.lit(number).alias("product_number"), "*")
        for number, df in results.items()
    ]
    return reduce(DataFrame.union, product_dfs)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned listings of all products as spreadsheet-compatible CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'export')}/listings.csv"
    write_feed_csv(
        cleaning.with_iso_date(cleaning.clean(read_feeds(spark, data_dir))).select(
            *FEED_COLUMNS
        ),
        path,
    )
    return feeds.read_cleaned_csv(spark, path)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSV files into a raw table and return its records."""
    files = repartition_if_needed(read_table(spark, data_dir, "feed_files"))
    return feeds.land_deliveries(files, create_scratch_folder(spark, "raw")).read()


def typed_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed rows from the four feeds, each with its rejection reason or ``kept``."""
    validated = feeds.validate_and_quarantine(
        read_feeds(spark, data_dir), _create_versioned_table(spark, "quarantine")
    )
    return cleaning.with_iso_date(validated).select(
        "source", "file_name", *FEED_COLUMNS, "verdict"
    )


def merge_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the cleaned feed listings and return the result."""
    target = KeyedTable(spark, create_scratch_folder(spark, "cleaned"), LISTING_KEY)
    target.replace(cleaning.clean(read_feeds(spark, data_dir)))
    files = repartition_if_needed(read_table(spark, data_dir, "feed_files"))
    return cleaning.with_iso_date(
        feeds.merge_deliveries(
            files, target, _create_versioned_table(spark, "quarantine")
        )
    )


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the iPhone 14 family's attribute table from the stored posts."""
    return attributes.enrich_and_show(read_table(spark, data_dir, "posts"), "iPhone14")


def catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribute table from the stored posts, then add the iPhone 15 to the catalog and backfill it."""
    posts = read_table(spark, data_dir, "posts")
    path = create_scratch_folder(spark, "attributes")
    attributes.backfill_new_families(posts, path, CATALOG)
    extended_catalog = CATALOG.with_family(IPHONE_15)
    attributes.backfill_new_families(posts, path, extended_catalog)
    return attributes.read_attribute_table(spark, path, extended_catalog)


def build_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offers table from all four feeds."""
    return attributes.publish_offers(
        read_feeds(spark, data_dir), create_scratch_folder(spark, "offers")
    )
