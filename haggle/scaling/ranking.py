"""Deduplication, top-N and row numbering. Rows are reduced before the shuffle, so hot keys do not cause skew."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import constant_array
from haggle.session import checkpoint_dataframe


def build_sort_key(*columns: Column | str) -> Column:
    """Build a struct that sorts by the given columns in order, each with nulls last."""
    fields = []
    for index, column in enumerate(columns):
        fields += [
            F.lit(f"missing_{index}"),
            F.isnull(column),
            F.lit(f"value_{index}"),
            column,
        ]
    return F.named_struct(*fields)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Column,
    **figures: Column,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    extra_aggs = [expr.alias(name) for name, expr in figures.items()]
    # This is a sort-based aggregation. Leading with the key hash avoids comparing long strings.
    grouped = rows.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_cols), order).alias("chosen"), *extra_aggs
    )
    return deduplicated.select(
        *[name if name in keys else f"chosen.{name}" for name in rows.columns], *figures
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **figures: Column
) -> DataFrame:
    """Return the row with the minimum ``order`` per key, in batch or streaming. Null keys compare equal.

    ``figures`` are named aggregate expressions, computed over all rows of a key and appended as columns.
    """
    return _select_one_per_key(rows, keys, F.min_by, order, **figures)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the maximum ``order`` per key, in batch or streaming. Null keys compare equal."""
    return _select_one_per_key(rows, keys, F.max_by, order)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank as ``place``.

    For ``n`` up to 1000, Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_overall(rows: DataFrame, order: Column, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``order``, with their 1-based rank in a leading ``place`` column."""
    sortable_row = F.struct(order.alias("order"), F.struct(*rows.columns).alias("row"))
    ranked = (
        rows.orderBy(order)
        .limit(n)
        .select(F.posexplode(F.sort_array(F.collect_list(sortable_row))))
    )
    return ranked.select((F.col("pos") + 1).alias("place"), "col.row.*")


def with_sequential_ids(rows: DataFrame, after: int) -> DataFrame:
    """Prepend an ``id`` column of consecutive values starting at ``after + 1``, without a global sort."""
    indexed = checkpoint_dataframe(
        rows.withColumns(
            {
                "partition": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    # Only one row per partition is collected to the driver, regardless of the input size.
    partition_stats = (
        indexed.groupBy("partition")
        .agg(F.min("position"), F.count("*"))
        .orderBy("partition")
        .collect()
    )
    if after + sum(count for _, _, count in partition_stats) >= 2**63:
        raise OverflowError(f"Too few 64-bit ids are left after {after}")
    first_ids = accumulate(
        (count for _, _, count in partition_stats), initial=after + 1
    )
    offsets = {
        partition: first_id - start
        for (partition, start, _), first_id in zip(partition_stats, first_ids)
    }
    dense_offsets = [
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    ]
    offset = F.get(constant_array(dense_offsets, "bigint"), "partition")
    return indexed.select((F.col("position") + offset).alias("id"), *rows.columns)
