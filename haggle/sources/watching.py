"""Distributed file discovery for directories with very many small files.

Spark's file source repeatedly collects every file's status on the driver and keeps all file names there.
Instead, executors list the directory and record discovered paths in an arrivals table, which the stream reads.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.scaling.ranking import with_sequential_ids
from haggle.session import get_shuffle_partitions
from haggle.sources.store import ParquetTable
from haggle.sources.tables import listed

register_pickle_by_value(__name__)

# Paths are relative to the watched directory, with a leading slash.
_ARRIVALS_SCHEMA = "path STRING"
_PATHS_PER_PART = 10_000
# A task emits a record batch once its buffered file contents reach this size.
_BATCH_BYTES = 8 * 2**20
# A restarted job waits for the previous run's final poll, which may still be recording the same files.
_LOCKS: dict[str, Lock] = defaultdict(Lock)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow can open the file system for ``uri``."""
    try:
        _resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers would skip this file or directory as hidden or incomplete."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        buffer = []
        for folder in batch["path"].to_pylist():
            # A subdirectory may have been deleted since its parent was listed.
            for entry in filesystem.get_file_info(
                FileSelector(root + folder, allow_not_found=bool(folder))
            ):
                name = entry.base_name
                is_folder = entry.type == FileType.Directory
                if not _is_hidden(name) and (
                    is_folder or (entry.is_file and name.endswith(".csv"))
                ):
                    buffer.append({"path": f"{folder}/{name}", "is_folder": is_folder})
                if len(buffer) == _PATHS_PER_PART:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for path in batch["path"].to_pylist():
            with filesystem.open_input_file(root + path) as file:
                buffer.append({"file_path": uri + path, "content": file.read()})
                buffered_bytes += file.size()
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)


@dataclass(frozen=True)
class WatchedFolder:
    """A directory monitored for new CSV files. Each consuming job maintains its own arrivals table."""

    spark: SparkSession
    uri: str
    files_per_batch: int

    def note_arrivals(self, arrivals_path: str) -> None:
        """Append newly discovered file paths to the arrivals table. If interrupted, the next call adds the rest."""
        table = ParquetTable(self.spark, arrivals_path, _ARRIVALS_SCHEMA)
        parallelism = self.spark.sparkContext.defaultParallelism
        list_folders = partial(_list_folders, uri=self.uri)
        with _LOCKS[arrivals_path], ExitStack() as cleanup:
            folders_df, file_dfs = listed(self.spark, "path", F.array(F.lit(""))), []
            while num_folders := folders_df.count():
                repartitioned_df = folders_df.repartition(
                    min(num_folders, parallelism), "path"
                )
                entries_df = repartitioned_df.mapInArrow(
                    list_folders, f"{_ARRIVALS_SCHEMA}, is_folder BOOLEAN"
                ).persist()
                cleanup.callback(entries_df.unpersist)
                file_dfs.append(entries_df.filter(~F.col("is_folder")).select("path"))
                folders_df = entries_df.filter("is_folder").select("path")
            existing_df = table.read_or_empty(_ARRIVALS_SCHEMA).hint("merge")
            new_df = (
                reduce(DataFrame.union, file_dfs)
                .join(existing_df, "path", "left_anti")
                .coalesce(parallelism)
                .persist()
            )
            cleanup.callback(new_df.unpersist)
            if num_parts := math.ceil(
                new_df.count() * self._parts_per_batch / self.files_per_batch
            ):
                # Each micro-batch reads a fixed number of part files, so distribute the paths evenly across them.
                table.append(
                    with_sequential_ids(new_df, 0).repartitionById(
                        num_parts, (F.col("id") % num_parts).cast("int")
                    )
                )

    def stream(self, arrivals_path: str) -> DataFrame:
        """Stream the recorded files as ``(file_path, csv_text)`` rows, about ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.schema(_ARRIVALS_SCHEMA).option(
            "maxFilesPerTrigger", self._parts_per_batch
        )
        paths_df = reader.parquet(f"{arrivals_path}/part-*").repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        files_df = paths_df.mapInArrow(
            partial(_read_files, uri=self.uri), "file_path STRING, content BINARY"
        )
        return files_df.select(
            "file_path", F.col("content").cast("string").alias("csv_text")
        )

    @property
    def _parts_per_batch(self) -> int:
        return math.ceil(self.files_per_batch / _PATHS_PER_PART)
