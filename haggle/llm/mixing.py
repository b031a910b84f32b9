"""Mix sources to target weights using only Spark SQL functions, without sorting or shuffling documents.

Each document gets a seeded sampling hash. A source's target size is a number of full epochs plus a remainder, which
is filled by the documents whose hash is below a threshold. The threshold comes from a histogram of sizes by source
and hash prefix, in which only the boundary bucket is refined using the next hash bits.
All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import constant_array
from haggle.llm.rows import WORD_PATTERN, pack_rows, unpack_rows
from haggle.scaling.joins import GroupSummary, join_on, apply_bloom_filter
from haggle.scaling.sequences import SlicedSequences
from haggle.session import checkpoint_dataframe

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, ordered by source name (code point order, nulls last)."""
    return constant_array(weights, "double")[F.col("source_rank") % len(weights)]


def _sampling_hash(seed: int) -> Column:
    fallback_key = F.when(F.isnull("doc_id"), F.col("text"))
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", fallback_key), 64 - SAMPLING_HASH_BITS
    )


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for one mix. ``quotas`` holds each source's target size, full epochs and hash threshold."""

    ledger: DataFrame
    quotas: GroupSummary
    seed: int

    def accounts(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies`` per document."""
        with_quotas = self.quotas.attach(self.ledger, ["draw"])
        return with_quotas.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each document, preserving all columns."""
        with_quotas = self.quotas.attach(
            pack_rows(docs, source="source", draw=_sampling_hash(self.seed)), ["draw"]
        )
        return unpack_rows(
            with_quotas.withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
            )
        )


def _aggregate_sources(doc_metadata: DataFrame) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and zero-based ``source_rank`` (by name, nulls last)."""
    sizes = (
        doc_metadata.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("corpus", F.lit(0))
    )
    ranked = SlicedSequences.of(
        sizes, "corpus", [F.asc_nulls_last("source")]
    ).count_so_far("so_far", F.lit(True))
    return ranked.rows.select(
        "source", "source_size", (F.col("so_far") - 1).alias("source_rank")
    )


def _compute_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the size allocated per unit of weight after redistributing the excess from capped sources.

    Each iteration caps the sources that are saturated at the current estimate and spreads the remaining budget over
    the rest. This is Newton's method on a concave function, so the estimate rises to the exact value in a few
    aggregations over the sources.
    """
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = F.col("cap") <= size_per_weight * F.col("weight")
        remaining_expr = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, F.col("cap")))
        )
        weight_expr = F.sum(F.when(~is_capped, F.col("weight")))
        remaining, uncapped_weight, capped_count = sources.agg(
            remaining_expr, weight_expr, F.count_if(is_capped)
        ).first()
        if not uncapped_weight or capped_count == prev_capped_count:
            return size_per_weight
        size_per_weight = max(size_per_weight, remaining / uncapped_weight)
        prev_capped_count = capped_count


def _compute_target_sizes(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Compute the ``target`` size and its rounded value, ``wanted``, for each budget and source."""
    sizes_per_weight = constant_array(
        [_compute_size_per_weight(sources, budget) for budget in budgets], "double"
    )
    return (
        sources.select("*", F.posexplode(sizes_per_weight).alias("budget", "level"))
        .withColumn(
            "target",
            F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")),
        )
        .select(
            "budget",
            "source",
            "source_size",
            "target",
            F.round("target").cast("long").alias("wanted"),
        )
    )


def _compute_sampling_thresholds(
    doc_metadata: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold that brings the total sampled size closest to ``missing``, per budget and source."""
    remainder = F.col("missing")
    offset = F.col("before")
    size = F.col("size")
    has_single_hash = F.col("least") == F.col("greatest")
    preceding_window = (
        Window.partitionBy("source", "prefix")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = doc_metadata.filter(size > 0)
    pending = remainders.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = (
            candidates.groupBy("source", bucket.alias("bucket"))
            .agg(
                F.sum(size).alias("size"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
            .withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
            .withColumn("before", F.zeroifnull(F.sum(size).over(preceding_window)))
        )
        matched = join_on(pending, histogram, ["source", "prefix"]).filter(
            remainder.between(offset, offset + size - 1)
        )
        boundary = checkpoint_dataframe(
            matched.withColumn("missing", remainder - offset)
        )
        threshold = F.col("least") + (2 * remainder >= size).cast("long")
        resolved.append(
            boundary.filter(has_single_hash).select(
                "budget", "source", threshold.alias("threshold")
            )
        )
        pending = boundary.filter(~has_single_hash).select(
            "budget", "source", "missing", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
        candidates = checkpoint_dataframe(
            apply_bloom_filter(
                candidates.withColumn("prefix", bucket), pending, ["source", "prefix"]
            )
        )
    return reduce(DataFrame.union, resolved)


def plan_mixes(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> list[MixPlan]:
    """Build one mix plan per budget, where a budget is a fraction of the total corpus size.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, such as ``sqrt("source_size")``
    or ``cyclic_weights([1, 2, 3])``. ``size`` is the document size and defaults to the word count. No document is
    sampled more than ``max_epochs`` times, and each source is within half a document of its rounded target.

    Null is treated as a regular source. Null or negative weights and sizes count as 0, as do null or empty texts.
    Sources with zero weight or size are excluded. Even very long texts are included or excluded whole, with ties
    resolved by including them. Rows with the same ``doc_id``, or with a null ID and the same text, share a hash and
    so get the same number of copies within their source. Other columns pass through, and empty input gives an empty
    mix. No single task holds all sources, so ``source`` can be high-cardinality, such as the hosts of a web crawl.
    """
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    doc_metadata = checkpoint_dataframe(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        )
    )
    weighted = _aggregate_sources(doc_metadata).withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    targets = _compute_target_sizes(
        checkpoint_dataframe(weighted.withColumn("cap", cap)), budgets
    )

    epoch_size = F.greatest("source_size", F.lit(1))
    thresholds = _compute_sampling_thresholds(
        doc_metadata,
        targets.select(
            "budget", "source", (F.col("wanted") % epoch_size).alias("missing")
        ),
    )
    quotas = join_on(targets, thresholds, ["budget", "source"], "left").withColumns(
        {
            "epochs": F.call_function("div", F.col("wanted"), epoch_size),
            "threshold": F.zeroifnull("threshold"),
        }
    )
    budget_quotas = [
        quotas.filter(F.col("budget") == index).drop("budget", "wanted")
        for index in range(len(budgets))
    ]
    return [
        MixPlan(doc_metadata, GroupSummary(quota, ["source"]), seed)
        for quota in budget_quotas
    ]
