"""Test embedding links and clusters against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from haggle.llm import embedding_dedup
from haggle.llm.embedding_dedup import cluster_embeddings, choose_lsh_params
from haggle.llm.queries import embedding_duplicates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    compute_component_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(values) for values in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = compute_component_ids(
        ids.tolist(), np.argwhere(np.triu(adjacency)).tolist()
    )
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            component_ids,
            (ids == component_ids).tolist(),
        )
    )


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(data_dir, "embeddings")]
    assert_rows_equal(
        embedding_duplicates(spark, data_dir), deduplicate_brute_force(rows)
    )


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_counts_links_once_with_dense_clusters_duplicates_and_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 32))
    tight_cluster = centroids[0] + rng.normal(size=(400, 32)) * rng.uniform(
        0.02, 0.35, (400, 1)
    )
    loose_cluster = centroids[1] + rng.normal(size=(150, 32)) * 0.3
    vectors = [
        *centroids,
        *tight_cluster,
        *loose_cluster,
        *tight_cluster[:40],
        *[centroids[2]] * 60,
    ]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = cluster_embeddings(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        within="label",
        recall=1 - 1e-9,
        block_vectors=100,
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), deduplicate_brute_force(rows))


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tiles, build_tiles = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiles.append(build_tiles(*args)) or tiles[-1],
    )
    vectors = 1 + 0.05 * np.random.default_rng(0).normal(size=(3000, 16))
    result_df = cluster_embeddings(
        make_dataframe(
            spark,
            [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
            EMBEDDINGS_SCHEMA,
        )
    )
    assert_rows_equal(
        result_df.select("n_links", "component_id").distinct(), [(2999, 0)]
    )
    assert tiles[0].isEmpty()


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(2000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.9301 if pair_id % 2 else 0.9299
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, first.tolist(), 0),
            (2 * pair_id + 1, (7 * second).tolist(), 0),
        ]
    duplicates = (
        cluster_embeddings(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
        .filter("NOT kept")
        .select("vec_id")
        .collect()
    )
    assert len(duplicates) >= 990 and all(row.vec_id % 4 == 3 for row in duplicates)


def test_lsh_params_maintain_bucket_size_and_recall_at_scale():
    for num_vectors in (10**3, 10**6, 10**9):
        num_bits, num_tables, _ = choose_lsh_params(num_vectors, 0.93, 0.99)
        assert (
            num_vectors / 2**num_bits <= 256
            and (1 - 0.8802**num_bits) ** num_tables < 0.0101
        )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (31, [1e-300, 1.1e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    result_df = cluster_embeddings(
        with_conflicting_columns(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)),
        within="label",
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert cluster_embeddings(make_dataframe(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        cluster_embeddings(make_dataframe(spark, [], EMBEDDINGS_SCHEMA), recall=1)
