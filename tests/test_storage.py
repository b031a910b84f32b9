"""Tests for output tables stored in Parquet and in a relational database."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from haggle.schemas import TABLE_SCHEMAS
from haggle.session import create_scratch_folder
from haggle.settings import SOURCES
from haggle.sources.store import KeyedTable, ParquetTable, VersionedTable
from haggle.sources.tables import read_feeds
from tests.support import assert_rows_equal, feed_row, make_dataframe, write_table

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_feeds_stored_as_folders_preserve_source(spark, tmp_path):
    folder = tmp_path / "feed_archive.v1"
    for source in SOURCES:
        write_table(
            folder / f"feed_{source}.parquet" / "feed_0.parquet",
            f"feed_{source}",
            [feed_row(title=source)],
        )
    assert_rows_equal(
        read_feeds(spark, str(folder)).select("source", "title"), zip(SOURCES, SOURCES)
    )


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, tmp_path):
    orphaned_file = (
        tmp_path / "_temporary" / "0" / "task_1_m_000000" / "part-00000.parquet"
    )
    write_table(orphaned_file, "url_queue", [(1, 1, "s", "k")])
    table = ParquetTable(spark, str(tmp_path), TABLE_SCHEMAS["url_queue"])
    table.append(make_dataframe(spark, [(1, 1, "s", "k")], "url_queue"))
    assert table.read().count() == 1


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    table.replace(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    failing_df = spark.range(8).select(
        F.lit("b").alias("key"),
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(2).alias("value"),
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])

    table.replace(make_dataframe(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [("c", 3)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert len(table.unused_folders()) == 2


def test_missing_table_raises_and_empty_table_preserves_columns(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_dataframe(spark, [], KEY_VALUE_SCHEMA))
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_replayed_batch_is_skipped_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(
            make_dataframe(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id
        )
        table.compact()
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        make_dataframe(
            spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(
        make_dataframe(
            spark,
            [("a", 2, True), ("b", 2, True), (None, 2, False)],
            f"{KEY_VALUE_SCHEMA}, removed BOOLEAN",
        )
    )
    table.upsert(make_dataframe(spark, [("a", None)], KEY_VALUE_SCHEMA))
    for _ in range(2):
        assert_rows_equal(table.read(), [("a", None), ("c", 1), (None, 2)])
        table.compact()


def test_auto_compaction_preserves_deletes_and_keeps_latest_write_separate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("haggle.sources.store.FOLD_WRITES", 2)
    writer, reader = (KeyedTable(spark, str(tmp_path), ["key"]) for _ in range(2))
    for batch_id, key in enumerate("abcdacb"):
        writer.upsert(
            make_dataframe(
                spark,
                [(key, batch_id, batch_id == 4)],
                f"{KEY_VALUE_SCHEMA}, removed BOOLEAN",
            ),
            batch_id,
        )
        assert reader.has_batch(batch_id)
    assert_rows_equal(
        reader.read_flagged(), [("b", 6, True), ("c", 5, False), ("d", 3, False)]
    )
    assert len({file.rpartition("/")[0] for file in reader.read().inputFiles()}) == 3


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "trial").startswith(
        spark.sparkContext.getCheckpointDir()
    )


@pytest.fixture
def jvm_with_daylight_saving(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)
