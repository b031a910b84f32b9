"""Spark session setup, and shared storage for checkpoints and other intermediate data."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from haggle.sources.folders import HadoopFolder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "haggle", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return ``spark.sql.shuffle.partitions`` if it is explicitly set, otherwise the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def with_defaults(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    If no checkpoint directory is configured, use a temporary folder in local mode and raise an error on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="haggle-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder that is kept until the application exits."""
    folder = HadoopFolder(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_for_this_run()
    return folder.path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
