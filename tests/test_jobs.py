"""Tests for batch job output, idempotency and recovery after a failure."""

from datetime import date, timedelta
from functools import partial

import pytest
from haggle.plans import attributes, feeds
from haggle.schemas import LISTING_KEY
from haggle.settings import CATALOG, IPHONE_15
from haggle.sources.csv_feeds import export_feed_files, read_feed_csv
from haggle.sources.folders import HadoopFolder
from haggle.sources.store import KeyedTable, VersionedTable
from tests.support import (
    NOON,
    assert_rows_equal,
    feed_row,
    make_dataframe,
    get_physical_plan,
    make_raw_feed,
)

NEXT_DAY_NOON = NOON + timedelta(days=1)


@pytest.fixture
def terms(spark):
    return make_dataframe(spark, [("Phone", "phone")], "search_terms")


def make_url_queue_df(spark, nums_by_id):
    return make_dataframe(
        spark,
        [(row_id, num, "marketSite", "PHONE") for row_id, num in nums_by_id.items()],
        "url_queue",
    )


@pytest.mark.parametrize(("price", "cleaned_rows"), [("800000", 1), ("1", 0)])
def test_cleaning_reports_row_counts_and_supports_reruns(
    spark, tmp_path, price, cleaned_rows
):
    file_names = [
        "iphone14_app.csv",
        "iphone14_cafe.csv",
        "iphone14_site.csv",
        "iphone_town.csv",
        "iphone13_app.csv",
    ]
    export_feed_files(
        make_raw_feed(
            spark, [feed_row(file_name=name, price=price) for name in file_names]
        ),
        str(tmp_path),
    )
    assert (
        read_feed_csv(spark, str(tmp_path / file_names[0])).columns[-1] == "condition"
    )

    run = feeds.clean_product_files(spark, str(tmp_path), "iphone", 14)
    assert run == feeds.CleaningRun(
        str(tmp_path / "iphone14_filtering.csv"), 4, cleaned_rows
    )
    assert feeds.read_cleaned_csv(spark, run.path).count() == cleaned_rows

    delivery = (
        "day/iphone14_site.csv",
        NOON,
        'context,price,upload_date\r\n"a\r\nb",500000,2024.05.02',
    )
    feeds.append_deliveries(
        make_dataframe(spark, [delivery] * 2, "feed_files"), str(tmp_path)
    )
    rerun = feeds.clean_product_files(spark, str(tmp_path), "iphone", 14)
    assert (rerun.path, rerun.raw_rows, rerun.cleaned_rows) == (
        run.path,
        6,
        cleaned_rows + 1,
    )
    expected = [("a\r\nb", True)] + [("배터리 90%", False)] * cleaned_rows
    assert_rows_equal(
        feeds.read_with_new_flag(spark, rerun).select("context", "is_new"), expected
    )


@pytest.mark.parametrize("renames", [0, 1])
def test_cleaning_recovers_from_interrupted_publish(
    spark, tmp_path, monkeypatch, renames
):
    export_feed_files(make_raw_feed(spark, [feed_row()]), str(tmp_path))
    run_cleaning = partial(
        feeds.clean_product_files, spark, str(tmp_path), "iphone", 14, missing_ok=True
    )
    run_cleaning()
    allowed_renames = [HadoopFolder.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            HadoopFolder, "rename", lambda *args: allowed_renames.pop()(*args)
        )
        run_cleaning()
    assert feeds.read_cleaned_csv(spark, run_cleaning().path).count() == 1


def test_delivery_merge_is_order_independent_and_idempotent(spark, tmp_path):
    header = "context,price,upload_date\n"
    newer = ("1_site.csv", NOON, f"{header}a,500000,2024.05.02\nb,1,2024.05.02")
    older = ("2_site.csv", NOON, f"{header}a,400000,2024.05.01")
    scenarios = {
        "forward": ([older, newer, newer], "inserted updated unchanged"),
        "late": ([newer, older], "inserted unchanged"),
    }
    for name, (files, actions) in scenarios.items():
        cleaned_table = KeyedTable(spark, str(tmp_path / name), LISTING_KEY)
        quarantine_table = VersionedTable(spark, str(tmp_path / f"{name}_quarantine"))
        for file, action in zip(files, actions.split()):
            merged_df = feeds.merge_deliveries(
                make_dataframe(spark, [file], "feed_files"),
                cleaned_table,
                quarantine_table,
            )
            assert merged_df.first().action == action
        assert_rows_equal(
            cleaned_table.read().select(*LISTING_KEY, "price"), [(None, "a", 500_000)]
        )
        assert_rows_equal(
            quarantine_table.read().select("file_path", "price", "verdict"),
            [("1_site.csv", "1", "bad_price")],
        )


def test_backfill_leaves_other_families_unchanged(spark, tmp_path):
    posts_df = make_dataframe(
        spark, [(1, "아이폰15 또는 아이폰14", "", 1, NOON, None, 0, None)], "posts"
    )
    path = str(tmp_path)
    extended_catalog = CATALOG.with_family(IPHONE_15)

    def get_other_family_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in tmp_path.glob("iPhone1[34]/**/*")
        }

    assert attributes.backfill_new_families(posts_df, path) == ["iPhone14", "iPhone13"]
    mtimes_before = get_other_family_mtimes()
    assert attributes.backfill_new_families(posts_df, path, extended_catalog) == [
        "iPhone15"
    ]
    attributes.backfill_family(posts_df, path, "iPhone15", extended_catalog)
    assert get_other_family_mtimes() == mtimes_before
    assert_rows_equal(
        attributes.read_attribute_table(spark, path, extended_catalog).select("model"),
        [("iPhone14",), ("iPhone15",)],
    )


def test_publish_offers_overwrites_and_partitions_by_model(spark, tmp_path):
    raw_df = make_raw_feed(
        spark, [feed_row(), feed_row(title="아이폰13 미니"), feed_row(title="케이스")]
    )
    attributes.publish_offers(raw_df, str(tmp_path))
    offers_df = attributes.publish_offers(raw_df, str(tmp_path))
    assert_rows_equal(offers_df.select("model"), [("iPhone14",), ("iPhone13Mini",)])
    assert "PartitionFilters: [isnotnull(model" in get_physical_plan(
        offers_df.filter("model = 'iPhone14'")
    )
