"""Tests for the physical plan properties that determine how the jobs perform at scale."""

import re

import pytest

from haggle.operators import cleaning, enrichment
from haggle.queries import QUERIES
from haggle.sources.deliveries import parse_delivery_records
from haggle.sources.tables import read_feeds, read_table, repartition_if_needed
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_enrichment_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        enrichment.enrich(read_table(spark, data_dir, "posts"), "iPhone14")
    )
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize("stage", [cleaning.clean, enrichment.offers_from_feeds])
def test_cleaning_scans_validates_and_shuffles_once_with_partial_aggregation(
    spark, data_dir, stage
):
    plan = get_physical_plan(stage(read_feeds(spark, data_dir)))
    assert [
        plan.count(fragment)
        for fragment in ("FileScan", "최고가", "Exchange", "partial_min_by", "Python")
    ] == [1, 1, 1, 1, 0]


@pytest.mark.parametrize("name", ["period_price_stats", "moving_price_trend"])
def test_reports_do_not_shuffle_unused_text_columns(spark, data_dir, name):
    plan = spark._jvm.PythonSQLUtils.explainString(
        QUERIES[name](spark, data_dir)._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        re.search("context|title", columns) for columns in shuffle_inputs
    )


def test_price_filter_is_pushed_down_to_posts_scan(spark, data_dir, configured):
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(cleaning.clean_posts(read_table(spark, data_dir, "posts")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(price,200000\)", plan)


def test_delivery_files_are_parsed_once_without_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        parse_delivery_records(read_table(spark, data_dir, "feed_files")).filter(
            "status = '0'"
        )
    )
    assert (
        plan.count("regexp_extract_all(csv_text")
        == plan.count("regexp_extract_all(concat(record#")
        == 1
    )
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "name", ["crawl_coverage", "page_snapshots", "post_records", "time_to_sale"]
)
def test_each_page_is_parsed_once(spark, data_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, data_dir)).count("ArrowEvalPython") == 1
    )


def test_repartition_is_skipped_when_input_has_enough_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.range(1000, numPartitions=parallelism))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("queue_audit", "html"),
        ("classify_model", "content"),
        ("approx_flooded_titles", "context"),
        ("price_index", "img_url"),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, configured, name, unread):
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(QUERIES[name](spark, data_dir))
    )
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize("name", ["review_sample", "bargain_offers"])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name", ["price_outliers", "regional_prices", "moving_price_trend", "review_sample"]
)
def test_reused_offers_are_computed_once(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
