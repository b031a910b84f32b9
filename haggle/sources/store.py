"""Parquet output tables. Files are never deleted or overwritten, and concurrent writers are not supported."""

import json
import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haggle.scaling.ranking import first_per_key, last_per_key
from haggle.sources.folders import HadoopFolder
from haggle.sources.tables import create_empty_dataframe

# Number of same-level streaming commits that are compacted into one commit at the next level. With this tiered
# compaction, each row is rewritten O(log n) times and a table has at most a few dozen active commit directories.
FOLD_WRITES = 8


class AppendTarget(Protocol):
    """A table that supports appends: any table in this module, or a ``DatabaseTable``."""

    # Whether the table generates IDs for new rows.
    assigns_ids: bool

    def read_or_empty(self, schema: StructType | str) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


class ParquetTable:
    """An append-only directory of Parquet files."""

    assigns_ids = False

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the rows currently in the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read()
            if HadoopFolder(self.spark, self.path).exists()
            else create_empty_dataframe(self.spark, schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, dropping any columns that are not in the table schema."""
        # Hadoop commits everything in an attempt's work directory. With the default attempt ID of 0, that would
        # include files left by a killed run and duplicate those rows.
        write_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        df.select(*self.schema.names).write.options(**write_options).mode(
            "append"
        ).parquet(self.path)


def _format_version_file_name(version_number: int) -> str:
    return f"_version-{version_number:010d}.json"


class VersionedTable:
    """A table with atomic, versioned commits.

    Each write goes to a new commit directory, then publishes a small version file listing the commits that make up
    the table. If a job fails before publishing, the previous version remains intact.
    """

    assigns_ids = False

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._folder = HadoopFolder(spark, path)
        self._latest = None

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._version()["number"] > 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch of the input stream has already been committed."""
        return batch_id is not None and batch_id <= self._version()["last_batch"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        return self.read_flagged().drop("is_new")

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame with ``schema`` if there is none yet."""
        return (
            self.read() if self.exists() else create_empty_dataframe(self.spark, schema)
        )

    def read_flagged(self) -> DataFrame:
        """Read the current version, with ``is_new`` flagging rows from the latest commit."""
        version = self._version()
        return (
            self._scan(version)
            .withColumn("is_new", F.col("commit") == version["commits"][-1])
            .drop("commit")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``."""
        self._commit(df, self._version() | {"commits": [], "levels": []})

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Micro-batches are compacted as they accumulate, and replays are skipped by ``batch_id``."""
        if batch_id is None:
            self._commit(df, self._version())
        elif not self.has_batch(batch_id):
            self._fold_recent_writes()
            self._commit(df, self._version() | {"last_batch": batch_id})

    def compact(self) -> None:
        """Compact all commits into one to keep reads fast on long-lived tables."""
        self.replace(self.read().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and interrupted writes, for a retention policy to expire."""
        active_dirs = {
            f"commit={commit_id}" for commit_id in self._version()["commits"]
        }
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("commit=*")
            if name not in active_dirs
        ]

    def _version(self) -> dict:
        """Return the latest version metadata, cached to avoid directory listings until another writer commits."""
        if self._latest is None or self._folder.exists(
            _format_version_file_name(self._latest["number"] + 1)
        ):
            file_name = self._folder.last_name("_version-*.json")
            metadata = (
                json.loads(self._folder.read_text(file_name)) if file_name else {}
            )
            self._latest = {
                "number": 0,
                "commits": [],
                "levels": [],
                "last_batch": -1,
            } | metadata
        return self._latest

    def _fold_recent_writes(self) -> None:
        """Repeatedly compact the last ``FOLD_WRITES`` commits while they share a compaction level."""
        while (levels := self._version()["levels"]) and levels[-FOLD_WRITES:] == levels[
            -1:
        ] * FOLD_WRITES:
            version = self._version()
            recent_df = self._written(
                version | {"commits": version["commits"][-FOLD_WRITES:]}
            ).drop("commit")
            base_version = version | {
                key: version[key][:-FOLD_WRITES] for key in ("commits", "levels")
            }
            self._commit(
                recent_df.hint("rebalance", *self.partition_by),
                base_version,
                levels[-1] + 1,
            )

    def _scan(self, version: dict) -> DataFrame:
        return self._written(version)

    def _written(self, version: dict) -> DataFrame:
        if not version["commits"]:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(version["schema"]).add("commit", "string")
        commit_dirs = [
            f"{self.path}/commit={commit_id}" for commit_id in version["commits"]
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
            .select(schema.names)
        )

    def _commit(self, df: DataFrame, base_version: dict, level: int = 0) -> None:
        version_number = base_version["number"] + 1
        commit_id = f"v{version_number:010d}-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.path}/commit={commit_id}", partitionBy=self.partition_by or None
        )
        version = base_version | {
            "number": version_number,
            "schema": df.schema.jsonValue(),
        }
        version |= {
            "commits": [*base_version["commits"], commit_id],
            "levels": [*base_version["levels"], level],
        }
        self._folder.write_text(f"_pending-{commit_id}", json.dumps(version))
        self._folder.rename(
            f"_pending-{commit_id}", _format_version_file_name(version_number)
        )
        self._latest = version


class KeyedTable(VersionedTable):
    """A versioned merge-on-read table with one row per key. Upserts write only the changed rows.

    Rows are deduplicated by key, keeping the latest row or, if there is a ``rank`` column, the one with the minimum rank.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``, which must have one row per key."""
        super().replace(df.withColumn("removed", F.lit(False)))

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace one row per key. A key is deleted if the optional ``removed`` column is true."""
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", F.lit(False))
        self.append(changes_df, batch_id)

    def read_with_action(self, otherwise: str) -> DataFrame:
        """Read the table, keeping ``action`` for the latest upsert's rows and setting it to ``otherwise`` for the rest."""
        action = F.when(F.col("is_new"), F.col("action")).otherwise(otherwise)
        return self.read_flagged().withColumn("action", action).drop("is_new")

    def _scan(self, version: dict) -> DataFrame:
        return self._written(version).filter(~F.col("removed")).drop("removed")

    def _written(self, version: dict) -> DataFrame:
        df = super()._written(version)
        if len(version["commits"]) > 1:
            deduplicate, order_column = (
                (first_per_key, "rank")
                if "rank" in df.columns
                else (last_per_key, "commit")
            )
            df = deduplicate(df, self.keys, F.col(order_column))
        return df
