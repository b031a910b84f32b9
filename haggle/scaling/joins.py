"""Joins that broadcast only what was measured, and that split hot keys when they must shuffle.

In all of them null keys are equal, and the key columns appear once in the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import constant_array
from haggle.session import checkpoint_dataframe, get_shuffle_partitions

# The most that is sent to every executor, and what a row and a field take in a hash table besides their text.
BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES, _FIELD_BYTES = 48, 8
# A key with this share of the rows is salted. Lesser skew is left to adaptive execution.
HOT_KEY_THRESHOLD = 0.01
_SKETCH_CAPACITY = 3000
# A Bloom filter is a table of blocks of 64-bit words. At its fullest it still stops five of six unwanted rows.
_BLOCK_WORDS, _KEYS_PER_WORD = 16, 16
_BLOCK_BYTES = _ROW_BYTES + _FIELD_BYTES * (4 + _BLOCK_WORDS)


def _fits(rows: DataFrame, limit: int) -> bool:
    """Whether rows take at most so many bytes, with nested values counted as JSON. They are computed to find out."""
    texts = [
        name for name, data_type in rows.dtypes if data_type in ("string", "binary")
    ]
    texts += [
        F.to_json(name) for name, data_type in rows.dtypes if data_type.endswith(">")
    ]
    fixed = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns))
    size = sum((F.zeroifnull(F.octet_length(name)) for name in texts), fixed)
    return (rows.agg(F.sum(size)).first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Measure rows that are cheap to compute, and mark them for a broadcast join or else a shuffle join."""
    return F.broadcast(rows) if _fits(rows, limit) else rows.hint("merge")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join in which null keys are equal."""
    renamed = {key: f"right_{key}" for key in keys}
    equal = [F.equal_null(key, other) for key, other in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), equal, how).drop(
        *renamed.values()
    )


def _estimate_hot_key_shares(rows: DataFrame, key_hash: Column) -> dict[int, float]:
    """The share of the rows that each hot key holds, from one pass with a counting sketch of fixed size."""
    leaders = F.call_function(
        "approx_top_k",
        key_hash,
        F.lit(round(1 / HOT_KEY_THRESHOLD)),
        F.lit(_SKETCH_CAPACITY),
    )
    candidates, total = rows.agg(leaders, F.count("*")).first()
    return {
        key: count / total
        for key, count in candidates or []
        if count >= HOT_KEY_THRESHOLD * total
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows that may crowd on a few keys to a table with few rows per key.

    The rows of each hot key are dealt over its share of the tasks by a hash of ``identity``, the columns that
    tell them apart. Only the table rows of hot keys are replicated, about four times per task in all.
    ``rows`` is read twice and should be stored or checkpointed.
    """
    key_hash = F.xxhash64(*keys)
    shares = _estimate_hot_key_shares(rows, key_hash)
    tasks = get_shuffle_partitions(rows.sparkSession)
    salts = constant_array(
        [1, *(math.ceil(4 * tasks * share) for share in shares.values())], "int"
    )
    ways = salts[F.array_position(constant_array(shares, "bigint"), key_hash)]
    salted = rows.withColumn("salt", F.pmod(F.hash(*identity), ways))
    replicated = table.withColumn("salt", F.explode(F.sequence(F.lit(0), ways - 1)))
    return join_on(salted, replicated, [*keys, "salt"], how).drop("salt")


class GroupSummary:
    """A few figures per group, computed once, to be attached to the groups' rows."""

    def __init__(
        self, figures: DataFrame, keys: Sequence[str], limit: int = BROADCAST_BYTES
    ):
        self.figures = checkpoint_dataframe(figures)
        self.keys = keys
        self.is_small = _fits(self.figures, limit)

    def attach(
        self, rows: DataFrame, identity: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join by broadcast if the summary is small, so that the rows stay in place, and else by ``salted_join``."""
        if self.is_small:
            return join_on(rows, F.broadcast(self.figures), self.keys, how)
        return salted_join(rows, self.figures.hint("merge"), self.keys, identity, how)


def apply_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Thin out a large table where it is scanned, through a Bloom filter of at most ``limit`` bytes.

    Every row with a wanted key stays, and so do a few others. If the keys are too many for the filter to help,
    which by default takes some 80 million, the result is ``rows`` itself.
    ``wanted`` is read twice and should be stored or checkpointed.
    """
    return split_by_bloom_filter(rows, wanted, keys, limit)[0]


def split_by_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """The rows that ``narrow_to`` keeps, and the rest, of which none has a wanted key. Each part scans ``rows``."""
    size = wanted.count()
    blocks = min(size // _BLOCK_WORDS + 1, limit // _BLOCK_BYTES)
    if size >= blocks * _BLOCK_WORDS * _KEYS_PER_WORD:
        return rows, rows.limit(0)
    # A key sets three bits in one word of one block.
    key_hash = f"xxhash64({', '.join(keys)})"
    probe = {
        "probe_block": F.expr(f"pmod({key_hash} >> 32, {blocks})"),
        "probe_word": F.expr(f"pmod({key_hash} >> 18, {_BLOCK_WORDS})"),
        "probe_bits": F.expr(
            " | ".join(
                f"shiftleft(1L, int({key_hash} >> {shift} & 63))"
                for shift in (0, 6, 12)
            )
        ),
    }
    words = ", ".join(
        f"bit_or(if(probe_word = {word}, probe_bits, 0))"
        for word in range(_BLOCK_WORDS)
    )
    bloom = (
        wanted.withColumns(probe).groupBy("probe_block").agg(F.expr(f"array({words})"))
    )
    is_set = F.expr(
        "probe_block = bloom_block AND bloom_words[probe_word] & probe_bits = probe_bits"
    )
    probed = rows.withColumns(probe)
    shared = F.broadcast(bloom.toDF("bloom_block", "bloom_words"))
    passed, stopped = (
        probed.join(shared, is_set, how).drop(*probe)
        for how in ("left_semi", "left_anti")
    )
    return passed, stopped
