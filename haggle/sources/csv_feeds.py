"""Read and write marketplace CSV feeds (header row, multiline fields, doubled quotes, all columns as strings).

A feed is either a single file or a directory of part files with the same name. This module writes the latter.
Multiline CSV files are not splittable and are read by a single task, so large feeds should use multiple part files.
"""

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from haggle.schemas import FEED_COLUMNS
from haggle.settings import SOURCES
from haggle.sources.folders import HadoopFolder
from haggle.sources.tables import create_empty_dataframe

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def get_product_file_names(product: str, generation: int | str) -> dict[str, str]:
    """Map each source to its feed file name for a product. ``town`` uses one file for all generations."""
    return {
        source: f"{product}{'' if source == 'town' else generation}_{source}.csv"
        for source in SOURCES
    }


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} STRING" for name in columns)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect LF or CRLF from the header line. Spark's auto-detection would also rewrite quoted line breaks."""
    lines_df = spark.read.text(path, lineSep="\n")
    header = lines_df.filter(
        F.btrim("value", F.lit(f"{BYTE_ORDER_MARK}\r")) != ""
    ).first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_feed_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header and line separator. Empty fields are null.

    Column names come from the header unless ``columns`` is given. A part file with a mismatched header fails the read.
    """
    schema = _build_string_schema(columns) or None
    line_sep = _detect_line_separator(spark, path)
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep=line_sep,
        enforceSchema=False,
    )


def read_product_feeds(
    spark: SparkSession,
    base_dir: str,
    product: str,
    generation: int | str,
    missing_ok: bool = False,
) -> dict[str, DataFrame]:
    """Read a product's raw feed from each source. A missing file raises an error unless ``missing_ok`` is set."""
    folder = HadoopFolder(spark, base_dir)
    empty_df = create_empty_dataframe(spark, _build_string_schema(FEED_COLUMNS))

    def read_feed(file_name: str) -> DataFrame:
        if missing_ok and not folder.exists(file_name):
            log.warning(
                "%s is missing from %s, so its marketplace contributes no rows",
                file_name,
                base_dir,
            )
            return empty_df
        feed_df = read_feed_csv(spark, f"{folder.path}/{file_name}")
        return feed_df if feed_df.columns else empty_df

    file_names = get_product_file_names(product, generation)
    # Reading each header triggers small, independent Spark jobs, so run them concurrently.
    with ThreadPoolExecutor(len(file_names)) as pool:
        return dict(zip(file_names, pool.map(read_feed, file_names.values())))


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory, each with a BOM so that spreadsheets display Hangul correctly."""
    first_column = df.columns[0]
    _build_csv_writer(
        df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    ).save(path)


def publish_feed_csv(df: DataFrame, path: str) -> str | None:
    """Write a feed to a sibling staging directory, then rename it to ``path``.

    Any existing feed is archived in the sibling ``_superseded`` directory. Returns the archived path, or None.
    """
    parent, _, name = HadoopFolder(df.sparkSession, path).uri.rpartition("/")
    folder = HadoopFolder(df.sparkSession, parent)
    run_id = uuid.uuid4().hex
    write_feed_csv(df, f"{parent}/_pending-{run_id}")
    archive_path = f"_superseded/{run_id}-{name}" if folder.exists(name) else None
    if archive_path:
        folder.rename(name, archive_path)
    folder.rename(f"_pending-{run_id}", name)
    return archive_path and f"{parent}/{archive_path}"


def export_feed_files(feeds_df: DataFrame, base_dir: str) -> None:
    """Append raw feed rows as new part files to the CSV feed named by ``file_name``, creating it if needed.

    Only ``app`` marketplace files have the ``condition`` column. Raw feeds are append-only and read by jobs rather
    than spreadsheets, so new part files are gzipped. They can coexist with uncompressed part files.
    """
    folder = HadoopFolder(feeds_df.sparkSession, base_dir)
    csv_feeds_df = feeds_df.filter(F.col("file_name").endswith(".csv"))
    is_app_feed = F.col("file_name").endswith("_app.csv")
    export_dfs = [
        csv_feeds_df.filter(is_app_feed).select(
            "file_name", *FEED_COLUMNS, "condition"
        ),
        csv_feeds_df.filter(~is_app_feed).select("file_name", *FEED_COLUMNS),
    ]

    def export_feeds(df: DataFrame) -> None:
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        _build_csv_writer(df).partitionBy("file_name").save(
            f"{folder.path}/{staging_dir}", compression="gzip"
        )
        for partition in folder.names(f"{staging_dir}/file_name=*"):
            name = partition.removeprefix("file_name=")
            parts = (
                [
                    f"/{part}"
                    for part in folder.names(f"{staging_dir}/{partition}/part-*")
                ]
                if folder.exists(name)
                else [""]
            )
            for part in parts:
                folder.rename(f"{staging_dir}/{partition}{part}", name + part)

    with ThreadPoolExecutor(len(export_dfs)) as pool:
        list(pool.map(export_feeds, export_dfs))
