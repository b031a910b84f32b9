"""Test the scaling primitives against brute-force results, using large-table query plans and skewed keys."""

import random
import statistics
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haggle.scaling.components import connected_components
from haggle.scaling.joins import (
    GroupSummary,
    broadcast_if_small,
    apply_bloom_filter,
    salted_join,
)
from haggle.scaling.quantiles import build_price_histogram, compute_trailing_medians
from haggle.scaling.ranking import with_sequential_ids
from haggle.scaling.sequences import SlicedSequences
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (index, 0 if index % 2 else rng.randrange(500), rng.choice([None, *range(5)]))
        for index in range(4000)
    ]
    return make_dataframe(spark, rows, "id INT, key INT, value INT")


def largest_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, skewed, how):
    lookup_df = make_dataframe(
        spark,
        [(key, copy) for key in range(0, 500, 2) for copy in "ab"],
        "key INT, copy STRING",
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_rows_equal(
        joined_df, skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )
    assert largest_partition_fraction(joined_df) < 0.3


def test_salted_join_replicates_only_hot_keys_in_proportion_to_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "haggle.scaling.joins.join_on", lambda df, replicated_df, *_: replicated_df
    )
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 10000 THEN 0 WHEN id < 12500 THEN 1 ELSE id END AS key"
    )
    replica_counts_df = (
        salted_join(df, df.select("key").distinct(), ["key"], ["id"])
        .groupBy("key")
        .count()
    )
    assert_rows_equal(replica_counts_df.filter("count > 1"), [(0, 16), (1, 4)])


@pytest.mark.parametrize(("limit", "broadcast"), [(6 * 64, True), (6 * 64 - 1, False)])
def test_summary_is_broadcast_only_within_size_limit(skewed, limit, broadcast):
    counts_df = skewed.groupBy("value").count()
    joined_df = GroupSummary(counts_df, ["value"], limit).attach(skewed, ["id"])
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert (
        "Broadcast"
        in get_physical_plan(skewed.join(broadcast_if_small(counts_df, limit), "value"))
    ) == broadcast
    assert_rows_equal(
        joined_df,
        skewed.withColumn("count", F.count("*").over(Window.partitionBy("value"))),
    )


def test_long_strings_are_not_broadcast_regardless_of_spark_size_estimate(
    spark, skewed, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    texts_df = spark.range(2).select(
        F.col("id").alias("key"), F.repeat(F.lit("가"), 1000).alias("text")
    )
    assert "Broadcast" not in get_physical_plan(
        GroupSummary(texts_df, ["key"], limit=5000).attach(skewed, ["id"], "left")
    )


@pytest.mark.parametrize(
    ("limit", "others"), [(2**20, range(10)), (1000, range(1, 800)), (800, [3000])]
)
def test_bloom_filter_keeps_all_matches_and_is_skipped_for_too_many_keys(
    skewed, limit, others
):
    retained_ids = {
        row.id
        for row in apply_bloom_filter(
            skewed, skewed.filter("id < 1000"), ["id", "value"], limit
        ).collect()
    }
    assert retained_ids >= set(range(1000)) and len(retained_ids) - 1000 in others


def test_running_aggregates_span_slice_boundaries(skewed):
    value = F.col("value")
    sequences = SlicedSequences.of(skewed, "key", [F.desc("id")])
    assert largest_partition_fraction(sequences.sliced) < 0.2
    with_min_max = sequences.max_before("a", value - F.col("id")).min_so_far(
        "b", value + F.col("id")
    )
    result = with_min_max.count_so_far("c", value > 2)

    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = skewed.select(
        "*",
        F.max(value - F.col("id")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min(value + F.col("id")).over(window),
        F.count_if(value > 2).over(window),
    )
    assert_rows_equal(result.rows, expected_df)


def test_trailing_medians_are_exact_within_and_across_price_buckets(spark):
    rng = random.Random(3)
    start_date = date(2024, 1, 1)
    prices_by_model = {
        "narrow": range(2040, 2056),
        "wide": range(200_000, 3_000_000),
        None: [1, 2**31 - 1],
    }
    rows = [
        (
            model,
            start_date + timedelta(rng.choice([*range(12), 30])),
            rng.choice(prices),
        )
        for model, prices in prices_by_model.items()
        for _ in range(60)
    ]
    expected = []
    for model, day in product(
        prices_by_model, (start_date + timedelta(days) for days in range(40))
    ):
        if window_prices := [
            price
            for name, posted_on, price in rows
            if name == model and 1 <= (day - posted_on).days <= 4
        ]:
            expected.append(
                (
                    model,
                    day,
                    len(window_prices),
                    float(statistics.median(window_prices)),
                )
            )
    histogram = build_price_histogram(
        make_dataframe(spark, rows, "model STRING, day DATE, price INT"), "model", "day"
    )
    assert_rows_equal(
        compute_trailing_medians(histogram, ["model"], "day", range(1, 5)), expected
    )


def test_sequential_ids_are_consecutive_and_raise_on_overflow(spark):
    df = spark.range(1000).filter("id < 100 OR id >= 900").toDF("num")
    numbered_df = with_sequential_ids(df, after=2**63 - 201)
    assert sorted(row.id for row in numbered_df.collect()) == list(
        range(2**63 - 200, 2**63)
    )
    assert_rows_equal(numbered_df.drop("id"), df)
    with pytest.raises(OverflowError):
        with_sequential_ids(df, after=2**63 - 200)


@pytest.mark.parametrize("edges_per_task", [300, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(2)
    chain = [f"chain {number}" for number in rng.sample(range(1500), 1500)]
    edges = list(zip(chain, chain[1:])) + [
        ("hub", f"spoke {number}") for number in range(1000)
    ]
    edges += [
        (f"가{rng.randrange(700)}", f"가{rng.randrange(700)}") for _ in range(400)
    ] * 2 + [("loop", "loop")]

    component_by_node = {}
    for src, dst in filter(lambda edge: edge[0] != edge[1], edges):
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(
        make_dataframe(spark, edges, "x STRING, y STRING"), edges_per_task
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(row.component in row.nodes for row in actual)
