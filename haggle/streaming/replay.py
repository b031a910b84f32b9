"""Replay stored tables as streams to backfill streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haggle.session import create_scratch_folder, with_defaults
from haggle.sources.deliveries import restore_delivery_files, watch_deliveries
from haggle.sources.tables import (
    is_underpartitioned,
    read_table,
    repartition_if_needed,
    get_table_path,
)
from haggle.sources.watching import WatchedFolder
from haggle.streaming.jobs import StreamJob

DEFAULT_NUM_BATCHES = 3


def run_once(spark: SparkSession, build_job: Callable[[str], StreamJob]) -> DataFrame:
    """Build a job on a new scratch path, process all available input, and return its output table.

    Streaming queries cannot coalesce small partitions, and Spark lists each watched file in a separate task,
    so shuffle partitions and listing parallelism are sized to the cluster unless the session overrides them.
    """
    parallelism = spark.sparkContext.defaultParallelism
    default_conf = {
        "spark.sql.shuffle.partitions": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 128,
    }
    with with_defaults(spark, default_conf):
        return build_job(create_scratch_folder(spark, "stream")).catch_up()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream an input table's files in approximately ``num_batches`` micro-batches.

    A table with too few files or partitions is first range-partitioned by storage order into a scratch copy.
    """
    df = read_table(spark, data_dir, name)
    path = get_table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches or is_underpartitioned(df):
        num_files = num_batches * spark.sparkContext.defaultParallelism
        path = f"{create_scratch_folder(spark, 'replay')}/{name}"
        df.repartitionByRange(
            num_files, "_metadata.file_path", "_metadata.row_index"
        ).write.parquet(path)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", num_files // num_batches)
        .parquet(path)
    )


def replay_deliveries(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> WatchedFolder | DataFrame:
    """Restore the archived deliveries as CSV files in a new folder, and watch that folder."""
    folder = create_scratch_folder(spark, "deliveries")
    num_files = restore_delivery_files(
        repartition_if_needed(read_table(spark, data_dir, "feed_files")), folder
    )
    return watch_deliveries(spark, folder, max(1, math.ceil(num_files / num_batches)))
