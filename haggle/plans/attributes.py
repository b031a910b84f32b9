"""Jobs that build the attribute tables and the offers table."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haggle.operators import enrichment
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules
from haggle.sources.store import VersionedTable

log = logging.getLogger(__name__)

FAMILY_TABLE_COLUMNS = ("family", "id", *enrichment.ATTRIBUTE_COLUMNS)


def enrich_and_show(
    listings: DataFrame, family: str, catalog: Catalog = CATALOG, num_rows: int = 20
) -> DataFrame:
    """Return a family's attribute table, printing the first ``num_rows`` rows for manual inspection."""
    enriched = enrichment.enrich(listings, family, catalog)
    enriched.show(num_rows)
    return enriched


def get_family_table(spark: SparkSession, path: str, family: str) -> VersionedTable:
    """Return one family's partition of the attribute table under ``path``."""
    return VersionedTable(spark, f"{path}/{family}")


def backfill_family(
    posts: DataFrame, path: str, family: str, catalog: Catalog = CATALOG
) -> None:
    """Enrich posts for one family and overwrite only its partition of the attribute table."""
    enriched = enrichment.enrich_by_family(posts, catalog.only(family))
    get_family_table(posts.sparkSession, path, family).replace(
        enriched.select(*FAMILY_TABLE_COLUMNS)
    )


def backfill_new_families(
    posts: DataFrame, path: str, catalog: Catalog = CATALOG
) -> list[str]:
    """Backfill the catalog families missing from the attribute table and return their names."""
    missing = [
        name
        for name in catalog.names
        if not get_family_table(posts.sparkSession, path, name).exists()
    ]
    for family in missing:
        log.info("Backfilling %s", family)
        backfill_family(posts, path, family, catalog)
    return missing


def read_attribute_table(
    spark: SparkSession, path: str, catalog: Catalog = CATALOG
) -> DataFrame:
    """Read and union the stored attributes of all catalog families."""
    partitions = [
        get_family_table(spark, path, family).read().select(*FAMILY_TABLE_COLUMNS)
        for family in catalog.names
    ]
    return reduce(DataFrame.unionByName, partitions)


def publish_offers(
    raw: DataFrame, path: str, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Overwrite the offers table, partitioned by model, and read it back."""
    table = VersionedTable(raw.sparkSession, path, partition_by=["model"])
    table.replace(enrichment.offers_from_feeds(raw, rules, catalog))
    return table.read()
