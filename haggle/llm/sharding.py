"""Two-pass random shuffle of rows into shards, using only Spark SQL functions.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of all rows,
which is split into shards whose row counts differ by at most one. The rows cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from haggle.llm.rows import pack_rows, unpack_rows
from haggle.scaling.joins import broadcast_if_small
from haggle.session import checkpoint_dataframe, get_shuffle_partitions

BUCKET_BYTES = 8 * 2**20
BUCKETS_PER_TASK = 8
_ROW_BYTES = 128
# A swap chain continues with probability below 0.5 at each hop, and its positions strictly decrease.
_MAX_HOPS = 64
_LOW_BITS_MASK = 2**32 - 1


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def with_fisher_yates_order(
    buckets_df: DataFrame, size: Column, seed: Column
) -> DataFrame:
    """Add ``order``, a Fisher-Yates permutation of ``range(size)`` where step k swaps position k with one in [0, k].

    Swapping in SQL would copy the array at every step, so the steps are instead sorted by target position.
    Each step reads the index of the previous step with the same target or, if there is none, the value read by
    the target position's own step. A final read of every position yields the result in O(n log n).
    """
    size, accesses, reads = size.cast("long"), F.col("visits"), F.col("findings")

    def encode_access(step: Column) -> Column:
        position = F.when(
            step < size, F.pmod(F.xxhash64(seed, step), step + 1)
        ).otherwise(step - size)
        return F.shiftleft(position, 32) + step

    def encode_read(access: Column, index: Column) -> Column:
        position = F.shiftright(access, 32)
        previous = F.get(accesses, index - 1)
        value = F.when(
            F.shiftright(previous, 32) == position, previous.bitwiseAND(_LOW_BITS_MASK)
        )
        return F.shiftleft(access.bitwiseAND(_LOW_BITS_MASK), 32) + value.otherwise(
            size + position
        )

    def resolve_swap_chain(first_read: Column) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_HOPS),
            first_read.bitwiseAND(_LOW_BITS_MASK),
            lambda acc, _: F.when(acc < size, acc).otherwise(
                reads[acc - size].bitwiseAND(_LOW_BITS_MASK)
            ),
            lambda acc: F.when(acc < size, acc).otherwise(
                F.raise_error("Endless swaps; change the seed")
            ),
        )

    return (
        buckets_df.withColumn(
            "visits",
            F.sort_array(
                F.transform(F.sequence(F.lit(0), 2 * size - 1), encode_access)
            ),
        )
        .withColumn("findings", F.sort_array(F.transform(accesses, encode_read)))
        .withColumn(
            "order", F.transform(F.slice(reads, size + 1, size), resolve_swap_chain)
        )
        .drop("visits", "findings")
    )


def _with_shuffle_key(df: DataFrame, seed: int) -> DataFrame:
    """Pack each ``row`` with its estimated size (``bytes``) and a seeded hash of its values (``draw``)."""
    records = pack_rows(df)
    values = [
        (
            F.col("row")[field.name]
            if isinstance(field.dataType, AtomicType)
            else F.to_json(F.col("row")[field.name])
        )
        for field in df.schema
        if field.dataType.typeName() != "void"
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(value.cast("string"))) for value in values),
        F.lit(_ROW_BYTES),
    )
    return records.withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), *values, *map(F.isnull, values)),
            "bytes": row_bytes,
        }
    )


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each copy of a heavily duplicated row its own shuffle key to avoid bucket skew."""
    other_cols = [name for name in df.columns if name != "draw"]
    stride = F.ceil(F.sqrt("copies"))
    runs = (
        df.join(hot_keys, "draw")
        .dropDuplicates(["draw"])
        .withColumn("run", F.explode(F.sequence(F.lit(1), stride)))
    )
    copies = runs.repartition(
        get_shuffle_partitions(df.sparkSession), "draw", "run"
    ).withColumn("copy", F.explode(F.sequence("run", "copies", stride)))
    salted = copies.select(F.xxhash64("draw", "copy").alias("draw"), *other_cols)
    return df.join(hot_keys, "draw", "left_anti").unionByName(salted)


def _compute_bucket_offsets(bucket_counts: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each bucket's starting row offset with a two-level prefix sum over about sqrt(num_buckets) groups."""
    count = F.col("count")
    preceding = (Window.unboundedPreceding, -1)
    grouped = bucket_counts.withColumn(
        "group", _int_divide(F.col("bucket"), math.isqrt(num_buckets))
    )
    group_offset = F.sum(count).over(Window.orderBy("group").rowsBetween(*preceding))
    offset_in_group = F.sum(count).over(
        Window.partitionBy("group").orderBy("bucket").rowsBetween(*preceding)
    )
    groups = (
        grouped.groupBy("group")
        .agg(F.sum(count).alias("count"))
        .select("group", group_offset.alias("base"))
    )
    start = F.zeroifnull("base") + F.zeroifnull(offset_in_group)
    return grouped.join(groups, "group").select("bucket", start.alias("start"))


def _shard_and_slot(
    position: Column, total_rows: int, num_shards: int
) -> dict[str, Column]:
    size, remainder = divmod(total_rows, num_shards)
    in_larger = position < remainder * (size + 1)
    shard = F.when(in_larger, _int_divide(position, size + 1)).otherwise(
        _int_divide(position - remainder, max(size, 1))
    )
    return {
        "shard": shard.cast("int"),
        "slot": position - shard * size - F.least(shard, F.lit(remainder)),
    }


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Randomly assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    The order depends on the row values, ``seed`` and ``bucket_bytes``, but not on partitioning or cluster size.
    Any schema is supported, as are nulls and empty strings. Only existing ``shard`` and ``slot`` columns are replaced.
    Each duplicate row gets its own slot, and an oversized row just enlarges its bucket. With fewer rows than shards,
    including empty input, the trailing shards are empty. ``df`` is scanned twice and should be materialized.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    records = _with_shuffle_key(df, seed)
    keys = checkpoint_dataframe(records.select("draw", "bytes"))
    total_rows, total_bytes = keys.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    key_stats = keys.groupBy("draw").agg(
        F.count("*").alias("copies"), (F.sum("bytes") - F.max("bytes")).alias("extra")
    )
    hot_keys = checkpoint_dataframe(
        key_stats.filter(F.col("extra") > bucket_bytes // 8).drop("extra")
    )
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        records = _salt_hot_keys(records, hot_keys)
        keys = _salt_hot_keys(keys, hot_keys)

    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    num_tasks = max(
        math.ceil(num_buckets / BUCKETS_PER_TASK),
        min(num_buckets, get_shuffle_partitions(df.sparkSession)),
    )
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    # Union each bucket's offset in as an extra row of that bucket to avoid a join.
    offsets = _compute_bucket_offsets(keys.groupBy(bucket).count(), num_buckets)
    partitioned = (
        records.select(bucket, F.struct("draw", "row").alias("record"))
        .unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            "task", _int_divide(F.col("bucket") * num_tasks, num_buckets).cast("int")
        )
        .repartitionById(num_tasks, "task")
    )

    # collect_list order is nondeterministic, so sort first to make the permutation reproducible.
    sorted_records = F.array_sort(
        F.collect_list("record"),
        lambda a, b: (a["draw"] > b["draw"]).cast("int")
        - (a["draw"] < b["draw"]).cast("int"),
    )
    buckets_df = partitioned.groupBy("task", "bucket").agg(
        sorted_records.alias("records"), F.max("start").alias("start")
    )
    ordered = with_fisher_yates_order(
        buckets_df, F.size("records"), F.xxhash64(F.lit(seed), "bucket")
    )
    shuffled = F.transform("order", lambda index: F.col("records")[index]["row"])
    exploded = ordered.select(
        "start", F.posexplode_outer(shuffled).alias("place", "row")
    )
    return unpack_rows(
        exploded,
        **_shard_and_slot(F.col("start") + F.col("place"), total_rows, num_shards)
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle rows, write them to a new folder as Parquet partitioned by ``shard``, and return the written data.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
