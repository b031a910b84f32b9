"""Audit delivered CSV files for structural problems, duplicates and new listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.text import fingerprint
from haggle.operators.cleaning import get_valid_rows
from haggle.scaling.joins import salted_join
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import RULES, CleaningRules
from haggle.sources.deliveries import parse_delivery_records, parse_delivery_structure


def _classify_header() -> Column:
    header = F.col("header")
    common_columns = F.lit(list(FEED_COLUMNS))
    expected = F.when(
        F.col("source") == "app", F.array_append(common_columns, "condition")
    ).otherwise(common_columns)
    return (
        F.when(header.isNull(), "missing")
        .when(header == expected, "expected")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )


def _compute_file_yields(
    files: DataFrame, existing_postings: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Count valid records (``kept``) and first-seen listings per file, omitting files with no valid records."""
    listing_hash = fingerprint(*LISTING_KEY).alias("listing")
    valid_rows = checkpoint_dataframe(
        get_valid_rows(parse_delivery_records(files), rules).select(
            "arrival", listing_hash
        )
    )
    first_arrivals = valid_rows.groupBy("listing").agg(
        F.min("arrival").alias("arrival")
    )
    new_listings = first_arrivals.join(
        existing_postings.select(listing_hash).distinct(), "listing", "left_anti"
    )
    flagged_rows = valid_rows.withColumn("is_new", F.lit(False)).unionByName(
        new_listings.withColumn("is_new", F.lit(True))
    )
    counts = [
        F.count_if(~F.col("is_new")).alias("kept"),
        F.count_if("is_new").alias("new_listings"),
    ]
    return flagged_rows.groupBy("arrival.file_path").agg(*counts)


def audit_deliveries(
    files: DataFrame, existing_postings: DataFrame, rules: CleaningRules = RULES
) -> DataFrame:
    """Return one row per file with its header status and its total, short, long and valid record counts.

    ``new_listings`` counts listings found in neither ``existing_postings`` nor an earlier file. ``copy_of`` is the
    first earlier file with the same source and content. Files are ordered by arrival time, then by path.
    """
    files_with_arrival = files.select(
        "file_path", "csv_text", F.struct("arrived_at", "file_path").alias("arrival")
    )
    widths_by_metric = {
        "records": F.col("widths"),
        "short_records": F.filter("widths", lambda width: width < F.size("header")),
        "long_records": F.filter("widths", lambda width: width > F.size("header")),
    }
    record_counts = {
        name: F.size(widths).cast("long") for name, widths in widths_by_metric.items()
    }
    parsed_files = parse_delivery_structure(
        files_with_arrival.withColumn("content", fingerprint("csv_text"))
    )
    file_stats = checkpoint_dataframe(
        parsed_files.withColumns(
            {"header_state": _classify_header()} | record_counts
        ).drop("header", "widths")
    )

    originals = file_stats.groupBy("source", "content").agg(
        F.min("arrival")["file_path"].alias("original")
    )
    stats_with_original = salted_join(
        file_stats, originals, ["source", "content"], ["file_path"]
    )
    return stats_with_original.join(
        _compute_file_yields(files_with_arrival, existing_postings, rules),
        "file_path",
        "left",
    ).select(
        "file_path",
        "source",
        "header_state",
        *widths_by_metric,
        F.zeroifnull("kept").alias("kept"),
        F.zeroifnull("new_listings").alias("new_listings"),
        F.nullif("original", "file_path").alias("copy_of"),
    )
