"""Test source mixing against iterative budget redistribution and sort-based sampling."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from haggle.functions.expressions import map_lookup
from haggle.llm.mixing import cyclic_weights, plan_mixes
from haggle.llm.queries import source_mix
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    has_python_operator,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan


def compute_redistributed_targets(
    sizes: dict, weights: dict, budget: float = 1.0
) -> dict:
    capped = {}
    while uncapped := {
        source: weight
        for source, weight in weights.items()
        if weight and source not in capped
    }:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    return {
        source: capped.get(source, scale * weight) for source, weight in weights.items()
    }


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_cyclic_mix(allocations) -> None:
    groups = group_by_source(allocations)
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    sorted_sources = sorted(groups, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for source, rows in groups.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[source]) <= max(row.size for row in rows) / 2 + 1
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_sample_corpus_mix_meets_targets(spark, data_dir):
    allocations = source_mix(spark, data_dir).collect()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(data_dir, "documents")
    }
    assert {row.doc_id: row.size for row in allocations} == word_counts
    assert all(row.taken == row.size * row.copies for row in allocations)
    assert_cyclic_mix(allocations)


def test_thresholds_match_sort_based_sampling_and_smaller_budgets_are_subsets(spark):
    rng = random.Random(0)
    sources = ["hot"] * 12_000 + ["warm"] * 3000 + ["tiny"] * 20 + ["unwanted"] * 500
    docs_df = make_dataframe(
        spark,
        [(i, "", None, source, rng.randint(0, 99)) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    weights = {"hot": 1.0, "warm": 2.0, "tiny": 5.0}
    budgets = (0.1, 0.9, 5.0)
    mixes = plan_mixes(
        docs_df, map_lookup("source", weights, "double"), budgets, size=F.col("n_chars")
    )

    sampling_keys = dict(mixes[0].ledger.select("doc_id", "draw").collect())
    previous_counts = Counter()
    for budget, mix in zip(budgets, mixes):
        groups = group_by_source(mix.accounts().collect())
        sizes = {source: rows[0].source_size for source, rows in groups.items()}
        for source, target in compute_redistributed_targets(
            sizes, weights | {"unwanted": 0}, budget
        ).items():
            sorted_rows = sorted(
                groups[source], key=lambda row: sampling_keys[row.doc_id]
            )
            errors = [
                abs(total - round(target))
                for total in accumulate(
                    [row.size for row in sorted_rows] * 3, initial=0
                )
            ]
            assert abs(
                sum(row.size * row.copies for row in sorted_rows) - round(target)
            ) == min(errors)
            assert [row.copies for row in sorted_rows] == sorted(
                (row.copies for row in sorted_rows), reverse=True
            )
        sampled_counts = Counter(
            row.doc_id
            for row in mix.sample(docs_df.repartition(3)).select("doc_id").collect()
        )
        assert sampled_counts == +Counter(
            {row.doc_id: row.copies for rows in groups.values() for row in rows}
        )
        assert previous_counts < sampled_counts
        previous_counts = sampled_counts


def test_mixes_thousands_of_sources_with_most_capped(spark):
    rng = random.Random(1)
    sources = [None, "\uffff", "😀", *(f"host{i}" for i in range(3000))]
    rows = [
        (doc_id, "", None, source, int(10 * rng.paretovariate(0.8)))
        for doc_id, source in enumerate(sources * 2)
    ]
    (mix,) = plan_mixes(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        cyclic_weights([1, 2, 3]),
        size=F.col("n_chars"),
    )
    allocations = mix.accounts().collect()
    assert (
        len(rows) / 2
        < sum(row.target == 3 * row.source_size for row in allocations)
        < len(rows)
    )
    assert_cyclic_mix(allocations)


def test_edge_case_mix_preserves_columns_without_shuffle_or_python_operators(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark,
            [*make_edge_case_rows(), (900, None, None, "wordless", 0)],
            DOCUMENTS_SCHEMA,
        )
    )
    (mix,) = plan_mixes(docs_df, cyclic_weights([1, 2, 3]))
    allocations = mix.accounts().collect()
    sample_df = mix.sample(docs_df)
    assert len(allocations) == docs_df.count()
    assert_cyclic_mix(allocations)
    assert sample_df.columns == docs_df.columns and sample_df.count() == sum(
        row.copies for row in allocations
    )
    assert_conflicting_columns_preserved(sample_df)
    assert not has_python_operator(
        get_physical_plan(sample_df)
    ) and "partitioning" not in get_physical_plan(sample_df)


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_dataframe(spark, [], DOCUMENTS_SCHEMA)
    (mix,) = plan_mixes(docs_df, cyclic_weights([1]))
    assert mix.accounts().isEmpty() and mix.sample(docs_df).isEmpty()
