"""Test quality metrics against a Python reference and the isolation forest against held-out labels. Low-quality text is synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from haggle.llm.isolation import IsolationForest
from haggle.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from haggle.llm.queries import document_quality
from haggle.llm.rows import WORD_PATTERN
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_base_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_starts = [
        start
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
    ]
    n_repeat_words = len(
        {start + offset for start in repeated_starts for offset in range(3)}
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_on_sample_corpus(spark, data_dir):
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"]))
        for row in read_sample_rows(data_dir, "documents")
    ]
    assert_rows_equal(document_quality(spark, data_dir).select(*BASE_COLUMNS), expected)


def test_model_predicts_held_out_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_anomaly_scores_increase_with_distance_even_on_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=(2000, 2)), np.zeros(2000)]
    )
    forest = IsolationForest.fit(points)
    scores = forest.scores(
        np.array([[offset, offset, 0.0] for offset in (0, 2, 4, 40)])
    )
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 and 0.8 < scores[-1] < 1
    assert forest.scores(np.array([[0, 0, 1.0]]))[0] > np.quantile(
        forest.scores(points), 0.99
    )


def test_base_rules_handle_edge_cases_and_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(50)]
    word_lists = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
        ["a\n \n \na\na \n#|<\na"],
    ]
    rows = make_edge_case_rows() + [
        (500, " ".join(words), None, None, None) for words in word_lists
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumn("kept", F.lit("mine"))
    assert_rows_equal(
        score_quality(docs, QualityModel()).select(*BASE_COLUMNS),
        [(row[0], *compute_base_metrics(row[1])) for row in rows],
    )

    filtered_df = drop_low_quality(docs, QualityModel())
    assert filtered_df.schema == docs.schema
    assert_rows_equal(
        filtered_df.select(docs.columns[:5]),
        [row for row in rows if not compute_base_metrics(row[1])[-1]],
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_model_tolerates_invalid_labels_and_drops_unseen_low_quality_patterns(spark):
    texts = [prose(seed) for seed in range(100)] + [
        prose(seed).replace(" ", " | ") for seed in range(100, 110)
    ]
    texts += [prose(200), prose(201).upper().replace(" ", "!!! ")]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(110)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (100, 1),
        (999, 0),
    ]
    docs = make_documents(spark, texts)
    model = fit_quality_model(docs, make_dataframe(spark, labels * 2, LABELS_SCHEMA))
    assert {row.doc_id for row in drop_low_quality(docs, model).collect()} == {
        *range(100),
        110,
    }
    assert (
        model.threshold
        == fit_quality_model(
            docs.repartition(5), make_dataframe(spark, labels, LABELS_SCHEMA)
        ).threshold
    )


@pytest.mark.parametrize(
    ("size", "labels"),
    [(0, []), (5, []), (5, [(0, 0)]), (5, [(n, 1) for n in range(5)])],
)
def test_model_handles_empty_input_and_missing_label_classes(spark, size, labels):
    docs = make_documents(spark, map(prose, range(size)))
    assert (
        drop_low_quality(
            docs, fit_quality_model(docs, make_dataframe(spark, labels, LABELS_SCHEMA))
        ).count()
        == size
    )
