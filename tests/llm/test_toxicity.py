"""Test gradients against finite differences and toxicity scores against held-out labels. Toxic words are synthetic."""

import random

import numpy as np
import pytest

from haggle.llm.queries import toxicity_scores
from haggle.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 90).split()
    words.insert(
        rng.randrange(len(words)), rng.choice(["zwixbrain", "zwixface", "Snurtq"])
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [prose(seed, 90) if seed % 2 else make_toxic_text(seed) for seed in range(300)]
        + [None],
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (300, 0),
        (None, 1),
        (1, None),
        (3, 9),
        (0, 0),
    ]
    return fit_toxicity_model(
        docs, make_dataframe(spark, labels, LABELS_SCHEMA), TrainingConfig(steps=100)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [prose(1, 150), make_toxic_text(2), "an be", ""]
    labels = np.array([0, 1, 1, 0])
    initial_model = ToxicityModel.untrained(texts * 5, rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_model.weights.items()
    }

    def compute_loss(overrides: dict) -> float:
        scores = ToxicityModel(initial_model.vocabulary, weights | overrides).scores(
            texts
        )
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    gradients = ToxicityModel(initial_model.vocabulary, weights).gradients(
        texts, labels
    )
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        loss_delta = (
            compute_loss({name: values + perturbation})
            - compute_loss({name: values - perturbation})
        ) / 2
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            loss_delta, rel=1e-4
        )


def test_detects_toxic_words_at_any_position_and_in_unseen_spellings(model):
    words = prose(1000, 200).split()
    texts = [
        " ".join([*words[:position], "SNURTQ!", *words[position:]])
        for position in range(201)
    ]
    assert model.scores([*texts, prose(1001, 80) + " zwixbrains"]).min() > 0.5
    assert model.scores([prose(seed) for seed in range(1000, 1100)]).max() < 0.3


def test_scoring_handles_edge_cases_and_toxic_word_at_end_of_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (999, prose(3, 100_000) + " zwixface", None, None, None),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA)), model
    )
    scored_rows = scored_df.select("doc_id", "text", "score").collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.score >= 0.3] == [999]
    assert scores[None] == pytest.approx(scores[""], rel=1e-4)
    assert_conflicting_columns_preserved(scored_df)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda clean, toxic, training: (clean, toxic)
    )
    docs = make_documents(
        spark, [f"{doc_id:0{10 if doc_id % 2 else 100}d}" for doc_id in range(200)]
    )
    labels = make_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    config = TrainingConfig(documents_per_label=30, bytes_per_label=1250)
    clean, toxic = fit_toxicity_model(docs, labels, config)
    assert (len(clean), len(toxic)) == (12, 30)
    assert (clean, toxic) == fit_toxicity_model(
        docs.repartition(3), labels.repartition(5), config
    )


@pytest.mark.parametrize("texts", [[], [prose(0)]])
def test_flags_nothing_without_training_data(spark, texts):
    docs = make_documents(spark, texts)
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, make_dataframe(spark, [], LABELS_SCHEMA), TrainingConfig(steps=30)
        ),
    )
    assert [row.score < 0.3 for row in scored_df.collect()] == [True] * len(texts)


def test_model_predicts_held_out_labels_on_sample_corpus(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9
