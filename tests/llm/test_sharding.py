"""Test the shuffle against sequential Fisher-Yates, and check shard sizes, ordering and determinism."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haggle.llm.queries import shuffled_shards
from haggle.llm.sharding import (
    shuffle_into_shards,
    with_fisher_yates_order,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    has_python_operator,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [len(part) for part in np.array_split(range(len(rows)), num_shards)]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_order_matches_sequential_fisher_yates_for_small_and_large_buckets(spark):
    buckets = make_dataframe(
        spark, [(size,) for size in (*range(1, 40), 50_000)], "size BIGINT"
    ).repartition(2)
    indices = F.sequence(F.lit(0), F.col("size") - 1)
    swap_indices = F.transform(indices, lambda i: F.pmod(F.xxhash64("size", i), i + 1))
    ordered_df = with_fisher_yates_order(buckets, F.col("size"), F.col("size"))
    for row in ordered_df.withColumn("partners", swap_indices).collect():
        expected = list(range(row.size))
        for i, j in enumerate(row.partners):
            expected[i], expected[j] = expected[j], expected[i]
        assert row.order == expected


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        with_fisher_yates_order(spark.range(12_000), F.lit(4), F.col("id"))
        .groupBy("order")
        .count()
        .collect()
    )
    # 49.7 is the 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for _, count in counts) < 49.7
    )


def test_sample_corpus_has_balanced_shards_and_correct_row_sizes(spark, data_dir):
    rows = shuffled_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(rows, 40)
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 16
        for row in read_sample_rows(data_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes


def test_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(num_partitions: int, seed: int) -> list[int]:
        sharded_df = shuffle_into_shards(
            spark.range(5003, numPartitions=num_partitions), 7, seed, bucket_bytes=5000
        )
        rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
        assert_balanced_and_contiguous(rows, 7)
        assert not has_python_operator(get_physical_plan(sharded_df))
        return [row.id for row in rows]

    baseline_ids = get_shuffled_ids(1, 0)
    reseeded_ids = get_shuffled_ids(1, 1)
    assert baseline_ids == get_shuffled_ids(5, 0)
    assert (
        np.abs(
            np.corrcoef(
                [baseline_ids, reseeded_ids, range(5003), np.roll(baseline_ids, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.05
    )


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_duplicate_rows_are_distributed_across_all_shards(spark):
    skewed_df = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("id")
    )
    rows = shuffle_into_shards(skewed_df, 10, bucket_bytes=20_000).collect()
    assert_balanced_and_contiguous(rows, 10)
    null_counts = Counter(row.shard for row in rows if row.id is None)
    assert null_counts.total() == 2000 and all(
        150 < null_counts[shard] < 250 for shard in range(10)
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    ).withColumn("Slot", F.lit("replaced"))
    stored_df = write_shards(docs, str(tmp_path / "shards"), 3, bucket_bytes=50_000)
    assert_rows_equal(stored_df.select(docs.columns[:5]), make_edge_case_rows())
    assert_conflicting_columns_preserved(stored_df)
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(8))


@pytest.mark.parametrize("size", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, size):
    rows = write_shards(spark.range(size), str(tmp_path / "shards"), 5).collect()
    assert len(rows) == size
    assert_balanced_and_contiguous(rows, 5)
