"""Tests for write and shuffle volume when cleaning a product's feeds. All listings are synthetic."""

import codecs
import random
import re
from functools import partial

import pytest
from pyspark.sql import Observation

from haggle.operators import cleaning
from haggle.plans import feeds
from haggle.scaling.joins import split_by_bloom_filter
from haggle.schemas import FEED_COLUMNS
from haggle.sources.csv_feeds import export_feed_files
from tests.support import assert_rows_equal, feed_row, make_raw_feed

pytestmark = pytest.mark.usefixtures("as_if_large")

BODY_BYTES = 2000


def generate_bodies(count):
    rng = random.Random(1)
    return [rng.randbytes(BODY_BYTES // 2).hex() for _ in range(count)]


def collect_with_shuffle_row_count(df):
    """Collect the DataFrame and return its rows with the total number of rows shuffled."""
    rows = df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return rows, sum(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan))
    )


def test_only_duplicate_listings_are_shuffled(spark):
    listings = [feed_row(context=body) for body in generate_bodies(500)]
    listings += [
        feed_row(context=body, price="700000", source="site")
        for body in generate_bodies(10)
    ]
    listings += [
        feed_row(title=""),
        feed_row(title=None),
        feed_row(context=None),
        feed_row(price="1"),
    ]
    raw_df = make_raw_feed(spark, listings)
    observation = Observation()
    cleaned_rows, shuffle_row_count = collect_with_shuffle_row_count(
        cleaning.clean_and_count(raw_df, observation)
    )
    assert_rows_equal(cleaning.clean(raw_df), cleaned_rows)
    assert observation.get == {"raw_rows": 514, "cleaned_rows": 501}
    assert 11 <= shuffle_row_count < 50


@pytest.mark.parametrize("few_news", [True, False])
def test_existing_listings_are_flagged_without_shuffle(
    spark, tmp_path, monkeypatch, few_news
):
    monkeypatch.setattr("haggle.scaling.joins._fits", lambda df, limit: few_news)
    run_cleaning = partial(
        feeds.clean_product_files, spark, str(tmp_path), "iphone", 14, missing_ok=True
    )
    bodies = generate_bodies(210)
    for delivered, existing in ((bodies[:200], []), (bodies[195:], bodies[:200])):
        export_feed_files(
            make_raw_feed(spark, [feed_row(context=body) for body in delivered]),
            str(tmp_path),
        )
        flagged_rows, shuffle_row_count = collect_with_shuffle_row_count(
            feeds.read_with_new_flag(spark, run_cleaning())
        )
        expected = [(body, body not in existing) for body in {*delivered, *existing}]
        assert_rows_equal([(row.context, row.is_new) for row in flagged_rows], expected)
        assert list(flagged_rows[0].asDict()) == [*FEED_COLUMNS, "is_new"]
        assert shuffle_row_count < 50


def test_compressed_and_uncompressed_raw_parts_produce_uncompressed_output(
    spark, tmp_path
):
    feed_path = tmp_path / "iphone_town.csv"
    export_feed_files(
        make_raw_feed(
            spark, [feed_row(file_name=feed_path.name, context="a" * BODY_BYTES)] * 100
        ),
        str(tmp_path),
    )
    assert sum(part.stat().st_size for part in feed_path.iterdir()) < 10 * BODY_BYTES

    (feed_path / "plain.csv").write_text(
        f"{','.join(FEED_COLUMNS)}\nphone,b,500000,2024.03.15,,0,\n"
    )
    run = feeds.clean_product_files(spark, str(tmp_path), "iphone", 14, missing_ok=True)
    assert (run.raw_rows, run.cleaned_rows) == (101, 2)
    leading_bytes = {
        part.read_bytes()[:8] for part in tmp_path.glob("iphone14_filtering.csv/part-*")
    }
    assert leading_bytes == {codecs.BOM_UTF8 + b"title"}


@pytest.mark.parametrize("limit", [2**20, 1000, 800])
def test_bloom_filter_split_is_disjoint_and_complete_at_any_saturation(spark, limit):
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(
            spark.range(4000), spark.range(1000), ["id"], limit
        )
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(4000)) and set(
        candidate_ids
    ) >= set(range(1000))
