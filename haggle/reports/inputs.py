"""Inputs for reports and models, recomputed on each call from the tables in a data directory.

To run many reports over the same feeds, use ``haggle.plans.market``, which derives the offers only once.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.functions.expressions import prevent_pushdown
from haggle.operators import cleaning, enrichment, extraction
from haggle.session import create_scratch_folder
from haggle.sources.tables import read_feeds, read_pages

DATE = ("offer_date", "date_precision")


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, typed rows of all four feeds without deduplicating."""
    return cleaning.get_valid_rows(read_feeds(spark, data_dir))


def _derive_offers(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    raw_feeds = read_feeds(spark, data_dir)
    # img_url and location are only the last tiebreakers between postings, so skip reading and shuffling unused ones.
    unused_columns = takewhile(
        lambda name: name not in columns, ("img_url", "location")
    )
    pruned_feeds = raw_feeds.withColumns(
        {name: F.lit(None).cast("string") for name in unused_columns}
    )
    is_textless = set(columns) <= set(enrichment.TEXTLESS_COLUMNS)
    return (
        enrichment.textless_offers if is_textless else enrichment.offers_from_feeds
    )(pruned_feeds).select(*columns)


def offers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested offer columns, evaluating only the text rules they need, once each."""
    offers_df = _derive_offers(spark, data_dir, columns)
    return offers_df.select(prevent_pushdown(F.struct(*columns)).alias("offer")).select(
        "offer.*"
    )


def materialize_offers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize ``offers`` for repeated scans. Parquet column pruning lets most scans skip the text columns."""
    offers_df = _derive_offers(spark, data_dir, columns)
    path = f"{create_scratch_folder(spark, 'offers')}/offers"
    offers_df.write.parquet(path)
    return spark.read.schema(offers_df.schema).parquet(path)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid snapshots from the stored product pages."""
    return extraction.get_valid_snapshots(read_pages(spark, data_dir, "product"))
