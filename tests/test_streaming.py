"""Test streaming jobs with late data, duplicate rows and failures injected at critical points."""

import os
import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haggle.operators.cleaning import with_iso_date
from haggle.operators.enrichment import offers_from_feeds
from haggle.schemas import TABLE_SCHEMAS
from haggle.sources.deliveries import watch_deliveries
from haggle.sources.store import VersionedTable
from haggle.sources.tables import read_feeds, read_table
from haggle.streaming import crawl, listings
from haggle.streaming.jobs import DailyFactTable
from haggle.streaming.replay import replay_table
from tests.support import (
    NOON,
    assert_matches_reference_sql,
    assert_rows_equal,
    create_data_folder,
    make_failed_fetch,
    feed_row,
    make_dataframe,
    get_physical_plan,
    make_product_fetch,
    make_search_fetch,
    write_table,
)


def noon_plus_hours(hours):
    return NOON + timedelta(hours=hours)


def generate_synthetic_tables():
    rng = random.Random(3)
    choice = rng.choice
    prices = [500_000, 600_000, 800_000]
    products = [
        make_product_fetch(
            choice([1, 1, 2, 3]),
            noon_plus_hours(hour),
            choice(prices),
            choice([True, False]),
        )
        for hour in range(30)
    ]
    products += [make_failed_fetch(4, noon_plus_hours(hour)) for hour in range(8)]
    searches = [
        make_search_fetch(
            rng.sample(range(1, 7), choice([0, 2])),
            noon_plus_hours(7 * step),
            choice([1, 2, 126]),
        )
        for step in range(10)
    ]
    titles = ["아이폰14", "아이폰13 아이폰14", None]
    posts = [
        (
            choice([1, 2]),
            choice(titles),
            choice(["a", "b", None]),
            choice(prices),
            choice([NOON, noon_plus_hours(24), None]),
            None,
            0,
            None,
        )
        for _ in range(40)
    ]
    records = [
        f"아이폰14 128GB,{choice('ab')},{choice([1, *prices])},2024.07.0{choice('123')},{choice('001')}"
        for _ in range(20)
    ]
    files = [
        (
            f"{n}_site.csv",
            noon_plus_hours(n),
            f"title,context,price,upload_date,status\n{record}",
        )
        for n, record in enumerate(records)
    ]
    base_tables = {"product_pages": products, "search_pages": searches, "posts": posts}
    return {
        name: rng.sample(rows + rows[::2], len(rows + rows[::2]))
        for name, rows in base_tables.items()
    } | {
        "feed_files": rng.sample(files, len(files)),
        "search_terms": [("k", "phone")],
        "url_queue": [(9, 1, "s", "k"), (8, 1, "s", "k"), (7, 2, "s", "k")],
        "feed_app": [
            feed_row(context=body, upload_date="2024.05.01") for body in "xyz"
        ],
    }


# Job name -> (job factory, static inputs, streaming inputs).
JOBS = {
    "stream_discover_listings": (
        crawl.discover_listings,
        ["search_terms"],
        ["search_pages"],
    ),
    "stream_extract_posts": (crawl.extract_posts, ["url_queue"], ["product_pages"]),
    "stream_price_changes": (crawl.price_changes, [], ["product_pages"]),
    "stream_crawl_health": (crawl.crawl_health, [], ["search_pages", "product_pages"]),
    "stream_fetch_backlog": (
        crawl.fetch_backlog,
        [],
        ["search_pages", "product_pages"],
    ),
    "stream_clean_feed_files": (listings.clean_feed_files, [], ["feed_files"]),
    "stream_enrich_posts": (listings.enrich_posts, [], ["posts"]),
    "stream_daily_prices": (listings.daily_prices, [], ["posts"]),
    "stream_bargain_alerts": (listings.bargain_alerts, ["offers"], ["feed_files"]),
}
# Maximum daily partitions (up to 12 rows each) read by a batch containing one day's rows and one late row.
EXPECTED_LOOKUP_COUNTS = {
    "stream_price_changes": 4,
    "stream_daily_prices": 2,
    "stream_crawl_health": 0,
    "stream_enrich_posts": 0,
    "stream_extract_posts": 0,
}


def read_parquet_stream(spark, folder, table_name, **options):
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(str(folder / table_name))
    )


@pytest.mark.parametrize("name", JOBS)
def test_failure_after_sink_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, configured, name
):
    configured({"spark.sql.shuffle.partitions": "2"})
    tables = generate_synthetic_tables()
    data_path = create_data_folder(tmp_path / "all", **tables)
    original_commit = VersionedTable._commit
    failures = []

    def commit_then_fail(*args):
        original_commit(*args)
        failures.append(True)
        raise InterruptedError(
            "The job is stopped before Spark records the batch as done"
        )

    def read_static_input(table_name):
        return (
            offers_from_feeds(read_feeds(spark, data_path))
            if table_name == "offers"
            else read_table(spark, data_path, table_name)
        )

    def write_and_process_batch(batch_index):
        build_job, static_inputs, streaming_inputs = JOBS[name]
        for table_name in streaming_inputs:
            write_table(
                tmp_path / table_name / f"{batch_index}.parquet",
                table_name,
                tables[table_name][batch_index::3],
            )
        streams = [
            read_parquet_stream(spark, tmp_path, table_name)
            for table_name in streaming_inputs
        ]
        return build_job(
            *map(read_static_input, static_inputs), *streams, str(tmp_path / "job")
        ).catch_up()

    write_and_process_batch(0)
    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(VersionedTable, "_commit", commit_then_fail)
        write_and_process_batch(1)
    result_df = write_and_process_batch(2).drop("rank")

    assert failures == [True]
    assert not result_df.isEmpty()
    assert_matches_reference_sql(
        with_iso_date(result_df) if name == "stream_clean_feed_files" else result_df,
        name,
        data_path,
    )


def make_batch_with_late_row(table_name, day):
    """Return one day's rows plus a late-arriving row with a much earlier event time."""
    event_times = [noon_plus_hours(24 * day + hour) for hour in range(8)] + [
        noon_plus_hours(24 * (day // 4) - 1 - day % 4)
    ]
    if table_name == "posts":
        return [
            (day, "아이폰14", f"{ts}", 500_000 + 10 * day + n, ts, None, 0, None)
            for n, ts in enumerate(event_times)
        ]
    if table_name == "search_pages":
        return [make_search_fetch([1], ts) for ts in event_times]
    return [
        make_product_fetch(n % 4, ts, 500_000 + (day + n) % 3)
        for n, ts in enumerate(event_times)
    ]


@pytest.fixture(scope="module")
def long_runs(spark, tmp_path_factory):
    """Run five jobs concurrently over 20 daily batches each and count the stored rows scanned per lookup."""
    folder = tmp_path_factory.mktemp("days")
    rows_scanned = defaultdict(list)
    original_lookup = DailyFactTable.on_days_of
    table_names = ("posts", "search_pages", "product_pages")
    tables = {
        table_name: [
            row
            for day in range(20)
            for row in make_batch_with_late_row(table_name, day)
        ]
        for table_name in table_names
    }
    data_path = create_data_folder(
        folder / "all", url_queue=[(1, 1, "s", "k")], **tables
    )
    for table_name, day in product(table_names, range(20)):
        write_table(
            folder / table_name / f"{day}.parquet",
            table_name,
            make_batch_with_late_row(table_name, day),
        )
        os.utime(folder / table_name / f"{day}.parquet", (day, day))

    def track_lookup(fact_table, keys_df):
        matched_df = original_lookup(fact_table, keys_df)
        files = [
            urlparse(uri).path
            for (uri,) in matched_df.select(F.input_file_name()).distinct().collect()
        ]
        rows_scanned[Path(fact_table._table.path).parent.name].append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )
        assert re.search(r"PartitionFilters: \[[^]]", get_physical_plan(matched_df))
        return matched_df

    def run_job(name):
        build_job, static_inputs, streaming_inputs = JOBS[name]
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1")
        streams = [
            read_parquet_stream(session, folder, table_name, maxFilesPerTrigger=1)
            for table_name in streaming_inputs
        ]
        return build_job(
            *[
                read_table(session, data_path, table_name)
                for table_name in static_inputs
            ],
            *streams,
            str(folder / name),
        ).catch_up()

    full_scan_counts = Counter()
    original_read = VersionedTable.read
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(EXPECTED_LOOKUP_COUNTS)
    ) as pool:
        patch.setattr(DailyFactTable, "on_days_of", track_lookup)
        patch.setattr(
            VersionedTable,
            "read",
            lambda table: full_scan_counts.update([table.path]) or original_read(table),
        )
        results = dict(
            zip(EXPECTED_LOOKUP_COUNTS, pool.map(run_job, EXPECTED_LOOKUP_COUNTS))
        )
    # Only reading the final result requires a full table scan.
    assert set(full_scan_counts.values()) == {1}
    return data_path, results, rows_scanned


@pytest.mark.parametrize("name", EXPECTED_LOOKUP_COUNTS)
def test_rows_scanned_per_batch_do_not_grow_with_history(long_runs, name):
    data_path, results, rows_scanned = long_runs
    assert_matches_reference_sql(results[name], name, data_path)
    assert len(rows_scanned[name]) == (20 if EXPECTED_LOOKUP_COUNTS[name] else 0)
    assert all(
        row_count <= 12 * EXPECTED_LOOKUP_COUNTS[name]
        for row_count in rows_scanned[name]
    )
    assert len({Path(file).parent for file in results[name].inputFiles()}) <= 12


def test_late_fetch_retracts_emitted_price_change(spark, tmp_path):
    def write_and_process_batch(batch_index, fetches):
        write_table(
            tmp_path / "product_pages" / f"{batch_index}.parquet",
            "product_pages",
            fetches,
        )
        return crawl.price_changes(
            read_parquet_stream(spark, tmp_path, "product_pages"), str(tmp_path / "job")
        ).catch_up()

    on_time_fetches = [
        make_product_fetch(1, noon_plus_hours(0), 900),
        make_product_fetch(1, noon_plus_hours(2), 800),
    ]
    assert_rows_equal(
        write_and_process_batch(0, on_time_fetches),
        [(1, noon_plus_hours(2), "price_cut", 900, 800)],
    )
    corrected_changes = [
        (1, noon_plus_hours(1), "price_cut", 900, 700),
        (1, noon_plus_hours(2), "price_rise", 700, 800),
    ]
    assert_rows_equal(
        write_and_process_batch(1, [make_product_fetch(1, noon_plus_hours(1), 700)]),
        corrected_changes,
    )


def test_failed_and_unqueued_fetches_are_rejected_once(spark, tmp_path):
    queue_df = make_dataframe(spark, [(1, 1, "s", "k")], "url_queue")
    for batch_index in range(2):
        write_table(
            tmp_path / "product_pages" / f"{batch_index}.parquet",
            "product_pages",
            [make_failed_fetch(1), make_product_fetch(2)],
        )
        crawl.extract_posts(
            queue_df,
            read_parquet_stream(spark, tmp_path, "product_pages"),
            str(tmp_path / "job"),
        ).catch_up()
    rejects_df = VersionedTable(spark, str(tmp_path / "job" / "rejects")).read()
    assert_rows_equal(
        rejects_df.select("num", "reason"), [(1, "no_article"), (2, "not_queued")]
    )


def test_multi_file_table_is_replayed_in_place_in_multiple_batches(spark, tmp_path):
    file_count = 3 * spark.sparkContext.defaultParallelism
    for file_index in range(file_count):
        post = (file_index, "아이폰14", "", 1, NOON, None, 0, None)
        write_table(
            tmp_path / "posts.parquet" / f"{file_index}.parquet", "posts", [post]
        )
    job = listings.enrich_posts(
        replay_table(spark, str(tmp_path), "posts"), str(tmp_path / "job")
    )
    assert job.catch_up().count() == file_count
    assert len(list(tmp_path.glob("job/iPhone14/commit=*"))) == 3


def test_folder_watcher_resumes_with_unprocessed_files(spark, tmp_path):
    for day in (1, 2):
        file = tmp_path / "watched" / f"day {day}" / "iphone_town.csv"
        file.parent.mkdir(parents=True)
        file.write_text(
            f"context,price,upload_date\na,{day}00000,2024.07.01\nb,500000,2024.07.0{day}",
            encoding="utf-8-sig",
        )
        file_stream = watch_deliveries(spark, str(tmp_path / "watched"))
        cleaned_df = listings.clean_feed_files(
            file_stream, str(tmp_path / "job")
        ).catch_up()
    assert_rows_equal(
        with_iso_date(cleaned_df).select("context", "upload_date", "source"),
        [("a", "2024-07-01", "town"), ("b", "2024-07-02", "town")],
    )
    quarantine_df = VersionedTable(spark, str(tmp_path / "job" / "quarantine")).read()
    assert_rows_equal(
        quarantine_df.select("price", "verdict"), [("100000", "bad_price")]
    )
