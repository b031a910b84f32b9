"""Tests for ingesting feed files from a watched folder. All files, including malformed ones, are synthetic."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from haggle.schemas import LISTING_KEY
from haggle.sources.deliveries import watch_deliveries
from haggle.sources.store import KeyedTable, VersionedTable
from haggle.streaming.listings import clean_feed_files
from tests.support import assert_rows_equal


def write_feed_files(folder, *file_names):
    """Write feed files, each with one valid record (whose body is the file name) and one invalid record."""
    for name in file_names:
        file = folder / name
        temp_file = folder / f"{name}.part"
        file.parent.mkdir(parents=True, exist_ok=True)
        temp_file.write_bytes(
            f"context,price,upload_date\n{name},500000,2024.07.01\n".encode()
            + b"\xff,1,never"
        )
        temp_file.rename(file)


def build_cleaning_job(spark, folder, tmp_path, files_per_batch=100):
    return clean_feed_files(
        watch_deliveries(spark, str(folder), files_per_batch), str(tmp_path / "job")
    )


def count_quarantined_rows(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "job" / "quarantine")).read().count()


def test_checkpoint_tracks_batches_instead_of_individual_files(spark, tmp_path):
    folder = tmp_path / "받은 100%"
    file_names = [f"day {index % 3}/{index}/a_site.csv" for index in range(58)] + [
        "a_app.csv",
        "_day=1/%20_app.csv",
    ]
    write_feed_files(
        folder, *file_names, "_temporary/a_app.csv", ".a_app.csv", "day 1/a_app.txt"
    )
    assert_rows_equal(
        build_cleaning_job(spark, folder, tmp_path, 20).catch_up().select("context"),
        [(name,) for name in file_names],
    )
    source_logs = [
        log.read_text() for log in tmp_path.glob("job/checkpoint/sources/0/[0-9]*")
    ]
    assert [log.count('"path"') for log in source_logs] == [1, 1, 1]


def test_files_arriving_during_downtime_are_processed_exactly_once(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "watched"
    folder.mkdir()
    assert build_cleaning_job(spark, folder, tmp_path).catch_up().isEmpty()
    write_feed_files(folder, "2/a_site.csv")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        build_cleaning_job(spark, folder, tmp_path).catch_up()
    write_feed_files(folder, "1/a_site.csv", "2/b_site.csv")
    assert (
        build_cleaning_job(spark, folder, tmp_path).catch_up().count()
        == count_quarantined_rows(spark, tmp_path)
        == 3
    )


def test_running_job_discovers_new_files(spark, tmp_path):
    folder = tmp_path / "watched"
    write_feed_files(folder, "1/a_site.csv")
    query = build_cleaning_job(spark, folder, tmp_path).start(processingTime="1 second")
    cleaned_table = KeyedTable(spark, str(tmp_path / "job" / "cleaned"), LISTING_KEY)
    deadline = time.monotonic() + 180
    try:
        write_feed_files(folder, "2/a_site.csv")
        while not cleaned_table.has_batch(1) and time.monotonic() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert cleaned_table.read().count() == count_quarantined_rows(spark, tmp_path) == 2


def test_folder_watcher_supports_glob_patterns(spark, tmp_path):
    write_feed_files(tmp_path, "in 1/a_site.csv", "in 2/a_site.csv", "out/a_site.csv")
    assert build_cleaning_job(spark, tmp_path / "in*", tmp_path).catch_up().count() == 2
