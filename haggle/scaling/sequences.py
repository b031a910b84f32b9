"""Skew-resistant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task. Here the rows are range-partitioned into equal-sized slices,
so a hot key spans many. Windows run within slices, and one carry-over value per slice accounts for earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.scaling.joins import join_on
from haggle.session import checkpoint_dataframe, get_shuffle_partitions


@dataclass(frozen=True)
class SlicedSequences:
    """Range-partitioned rows whose ``slice`` column increases with the sort order.

    ``key`` and ``order`` together must uniquely identify a row.
    """

    sliced: DataFrame
    key: str
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[Column | str]
    ) -> SlicedSequences:
        """Range-partition ``df`` into slices. Checkpointing keeps the sampled boundaries the same for all readers."""
        num_slices = get_shuffle_partitions(df.sparkSession)
        partitioned = checkpoint_dataframe(
            df.repartitionByRange(num_slices, key, *order).withColumn(
                "slice", F.spark_partition_id()
            )
        )
        return cls(partitioned.repartitionById(num_slices, "slice"), key, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, without the internal ``slice`` column."""
        return self.sliced.drop("slice")

    def max_before(self, output_col: str, value: Column) -> SlicedSequences:
        """Add the running maximum per key, excluding the current row; null for the key's first row."""
        return self._running(output_col, value, F.max, F.greatest, last_row=-1)

    def min_so_far(self, output_col: str, value: Column) -> SlicedSequences:
        """Add the running minimum per key, including the current row and ignoring nulls."""
        return self._running(output_col, value, F.min, F.least, last_row=0)

    def count_so_far(self, output_col: str, condition: Column) -> SlicedSequences:
        """Add the running count per key of rows that match ``condition``, including the current row."""
        indicator = F.when(condition, 1).otherwise(0)
        return self._running(
            output_col,
            indicator,
            F.sum,
            lambda count, offset: count + F.zeroifnull(offset),
            last_row=0,
        )

    def _running(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable,
        merge_func: Callable,
        last_row: int,
    ) -> SlicedSequences:
        slice_keys = [self.key, "slice"]
        slice_window = (
            Window.partitionBy(self.key)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        row_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        slice_totals = self.sliced.groupBy(*slice_keys).agg(
            agg_func(value).alias("total")
        )
        # Only the first key of a slice can have rows in earlier slices, so at most one row per slice is broadcast.
        carry_over = slice_totals.select(
            *slice_keys, agg_func("total").over(slice_window).alias("carried")
        ).dropna()
        partial_results = self.sliced.withColumn(
            output_col, agg_func(value).over(row_window)
        )
        joined = join_on(partial_results, F.broadcast(carry_over), slice_keys, "left")
        return replace(
            self,
            sliced=joined.withColumn(
                output_col, merge_func(F.col(output_col), F.col("carried"))
            ).drop("carried"),
        )
