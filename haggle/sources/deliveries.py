"""Parse CSV deliveries: many small files, each with its own column order.

Spark's CSV source applies one header to all files, so each delivery is loaded as a ``(file_path, csv_text)`` row
and split into records and fields with built-in functions. Each file is held in a single value, so this suits
files of up to a few tens of megabytes; use ``csv_feeds`` for larger ones.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.functions.expressions import (
    prevent_pushdown,
    reusable,
    register_pickle_by_value,
)
from haggle.functions.text import extract_all_matches, empty_to_null
from haggle.schemas import FEED_COLUMNS
from haggle.sources.folders import HadoopFolder
from haggle.sources.watching import WatchedFolder, is_reachable

register_pickle_by_value(__name__)

# A quote is special only at the start of a field. All quantifiers are possessive, which keeps matching linear
# and avoids stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def _fields(record: Column) -> Column:
    return extract_all_matches(
        F.concat(record, F.lit(",")), rf"\G({_FIELD_PATTERN}),", 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


@reusable
def _get_field_by_name(name: str) -> Column:
    """Return the unquoted field for a header name, or null if it is empty or missing from the record or header."""
    field = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return empty_to_null(_unquote_field(field)).alias(name)


def _split_header_and_body(
    files_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Extract each file's ``source``, column names (``header``, null if absent) and data records (``body``)."""
    records_df = files_df.select(
        *passthrough_columns,
        extract_all_matches("csv_text", _RECORD_PATTERN, 1).alias("records"),
    )
    return records_df.select(
        *passthrough_columns,
        F.regexp_extract("file_path", r"_([^_]*)\.csv\z", 1).alias("source"),
        F.transform(_fields(F.get("records", 0)), _unquote_field).alias("header"),
        F.slice("records", 2, F.size("records")).alias("body"),
    )


def parse_delivery_structure(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with each file's ``source``, ``header`` and per-record field counts (``widths``)."""
    passthrough_columns = [name for name in files_df.columns if name != "csv_text"]
    field_counts = F.transform("body", lambda record: F.size(_fields(record)))
    return (
        _split_header_and_body(files_df, passthrough_columns)
        .withColumn("widths", field_counts)
        .drop("body")
    )


def parse_delivery_records(files_df: DataFrame) -> DataFrame:
    """Parse each file into one raw feed row per record. Supports batch and streaming input.

    Returns the input columns except ``csv_text``, the ``source`` from the path, the feed columns and ``condition``.
    Blank lines and extra fields are dropped, and malformed quoting never fails the job.
    """
    passthrough_columns = [name for name in files_df.columns if name != "csv_text"]
    split_df = _split_header_and_body(files_df, passthrough_columns)
    # A plain explode would add a filter on the array size, causing each file to be parsed more than once.
    records_df = split_df.select(
        *passthrough_columns,
        "source",
        "header",
        F.explode_outer("body").alias("record"),
    )
    fields_df = records_df.filter(F.isnotnull("record")).withColumn(
        "fields", prevent_pushdown(_fields(F.col("record")))
    )
    return fields_df.select(
        *passthrough_columns,
        "source",
        *map(_get_field_by_name, (*FEED_COLUMNS, "condition")),
    )


def watch_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> WatchedFolder | DataFrame:
    """Create a streaming source of ``(file_path, csv_text)`` rows for CSV files anywhere under a directory.

    Files are listed and read on the executors with PyArrow. Glob patterns and Hadoop-only file systems fall back
    to Spark's file source, which holds every file name on the driver.
    """
    if set(input_dir).isdisjoint("*?[{") and is_reachable(
        uri := HadoopFolder(spark, input_dir).uri
    ):
        return WatchedFolder(spark, uri, files_per_batch)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.text(
        input_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("csv_text"),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(output_dir)
    for batch in batches:
        for file_path, text in zip(
            batch["file_path"].to_pylist(), batch["csv_text"].to_pylist()
        ):
            relative_path = PurePosixPath(file_path.lstrip("/"))
            if ".." in relative_path.parts:
                raise ValueError(
                    f"The path {file_path!r} leads out of the delivery folder"
                )
            target_path = root / relative_path
            filesystem.create_dir(str(target_path.parent))
            with filesystem.open_output_stream(
                f"{target_path}.part", compression=None
            ) as stream:
                stream.write(text.encode())
            filesystem.move(f"{target_path}.part", str(target_path))
        yield batch.select(["file_path"])


def restore_delivery_files(files_df: DataFrame, output_dir: str) -> int:
    """Write archived deliveries to a shared directory from the executors and return the file count.

    Each file is written under a temporary name and then renamed, so a stream never reads a partial file.
    """
    filesystem, root = FileSystem.from_uri(output_dir)
    filesystem.create_dir(root)
    contents_df = files_df.select("file_path", "csv_text")
    return contents_df.mapInArrow(
        lambda batches: _write_files(batches, output_dir), "file_path STRING"
    ).count()
