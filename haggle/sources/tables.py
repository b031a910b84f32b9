"""Read input tables from a data directory. Each ``<name>.parquet`` is a file or a directory of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haggle.schemas import TABLE_SCHEMAS
from haggle.settings import SOURCES


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def listed(spark: SparkSession, column_name: str, values: Column) -> DataFrame:
    """Explode a constant array into a single-column DataFrame, without a round trip through Python."""
    return spark.range(1, numPartitions=1).select(F.explode(values).alias(column_name))


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all four raw feeds and add a ``source`` column. ``condition`` is null for feeds that lack it.

    Uses a single scan instead of a four-way union so that downstream rules are planned and compiled only once.
    """
    paths = [get_table_path(data_dir, f"feed_{source}") for source in SOURCES]
    file_path = F.col("_metadata.file_path")
    source = F.coalesce(
        *[
            F.when(file_path.contains(get_table_path("", f"feed_{name}")), name)
            for name in SOURCES
        ]
    )
    return (
        spark.read.schema(TABLE_SCHEMAS["feed_app"])
        .parquet(*paths)
        .select(source.alias("source"), "*")
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer partitions than the default parallelism."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if cores would otherwise be idle. Large inputs are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )


def read_pages(spark: SparkSession, data_dir: str, page_type: str) -> DataFrame:
    """Read the stored ``search`` or ``product`` pages, repartitioning if needed for expensive HTML parsing."""
    return repartition_if_needed(read_table(spark, data_dir, f"{page_type}_pages"))
