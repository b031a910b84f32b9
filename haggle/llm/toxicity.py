"""Toxicity scoring with a recurrent network over character and word features of overlapping text windows.

Each word is represented by two learned embeddings: a word embedding, and one pooled from its character n-grams,
which also covers out-of-vocabulary spellings. A document's score is the maximum over its windows. Labels are
per document, so training backpropagates only through each document's highest-scoring window.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import (
    sizes_to_offsets,
    apply_batch_udf,
    concat_ranges,
    to_valid_utf8,
)
from haggle.llm.recurrent import Adam, Weights, backward, forward, init_weights, sigmoid
from haggle.llm.rows import bounded_sample
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

WINDOW_WORDS, STRIDE_WORDS = 64, 48
NGRAM_LENGTHS = (3, 4, 5)
_GRAM_BITS = 17
_GRAM_MIXER = np.uint32(0x9E3779B1)
_CHARACTER_FEATURES = 8
_WORD_FEATURES = 4
_HIDDEN = 12
_VOCABULARY_WORDS, _LEAST_DOCUMENTS = 20_000, 5
# N-gram initialization: per-text count cap, exponent that favors toxic-only n-grams, and initial weight scale.
_WORDS_PER_TEXT = 6
_PURITY_POWER = 6
_TELLING_SIZE = 3
_WINDOW_BATCH_SIZE = 384
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and per-label sample limits, in whole documents and in bytes."""

    documents_per_label: int = 4000
    bytes_per_label: int = 24 * 2**20
    steps: int = 200
    clean_per_batch: int = 24
    toxic_per_batch: int = 8
    rate: float = 0.02
    embedding_decay: float = 0.1
    seed: int = 0


class _WindowedTexts:
    """A batch of texts encoded as overlapping windows of word IDs. ID 0 is the empty word, which pads short texts."""

    def __init__(self, texts: Sequence[str], vocabulary: pa.Array):
        tokenized = [_WORD.findall(text.lower()) for text in texts]
        encoded = pa.array(
            list(chain([""], *tokenized)), pa.string()
        ).dictionary_encode()
        self.words = (
            pc.index_in(encoded.dictionary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        self._hash_grams(encoded.dictionary)

        sizes = np.array([len(words) for words in tokenized], np.int64)
        last_starts = np.maximum(sizes - WINDOW_WORDS, 0)
        window_counts = 1 - (-last_starts // STRIDE_WORDS)
        self.first_windows = sizes_to_offsets(window_counts)[:-1]
        text_ids = np.repeat(np.arange(len(texts)), window_counts)[:, None]
        positions = np.minimum(
            STRIDE_WORDS * concat_ranges(window_counts)[:, None], last_starts[text_ids]
        ) + np.arange(WINDOW_WORDS)
        self.windows = encoded.indices.to_numpy()[
            (1 + sizes_to_offsets(sizes)[text_ids] + positions)
            * (positions < sizes[text_ids])
        ]

    def _hash_grams(self, words: pa.Array) -> None:
        """Hash the n-grams starting at each word's left boundary and at each character, truncated at its right boundary."""
        padded_text = (
            " "
            + " ".join(words.to_numpy(zero_copy_only=False))
            + " " * max(NGRAM_LENGTHS)
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        size = len(code_points) - max(NGRAM_LENGTHS)
        self.gram_counts = pc.utf8_length(words).to_numpy() + 1
        self.grams, hashes, in_word = (
            [],
            code_points[:size] * _GRAM_MIXER,
            np.ones(size, bool),
        )
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            next_chars = code_points[length - 1 : length - 1 + size]
            hashes = (hashes ^ hashes >> 15 ^ next_chars * in_word) * _GRAM_MIXER
            in_word &= next_chars != ord(" ")
            if length in NGRAM_LENGTHS:
                self.grams.append((hashes >> 32 - _GRAM_BITS).astype(np.intp))

    def vectors(self, weights: Weights) -> np.ndarray:
        """Return the input embedding for each distinct word."""
        position_embeddings = sum(
            weights["grams"].take(grams, axis=0) for grams in self.grams
        )
        char_embeddings = np.add.reduceat(
            position_embeddings, sizes_to_offsets(self.gram_counts)[:-1]
        )
        char_embeddings /= np.sqrt(self.gram_counts)[:, None]
        return np.hstack([char_embeddings, weights["words"][self.words]])

    def embedding_gradients(
        self, weights: Weights, vector_grads: np.ndarray
    ) -> Weights:
        """Backpropagate the gradient with respect to ``vectors`` to both embedding tables."""
        char_grads, word_grads = np.hsplit(vector_grads, [weights["grams"].shape[1]])
        position_grads = np.repeat(
            char_grads / np.sqrt(self.gram_counts)[:, None], self.gram_counts, axis=0
        )
        has_grad = position_grads.any(axis=1)
        grams = np.concatenate([grams[has_grad] for grams in self.grams])
        gram_grads = _scatter_add(
            grams,
            np.tile(position_grads[has_grad], (len(self.grams), 1)),
            weights["grams"],
        )
        return {
            "grams": gram_grads,
            "words": _scatter_add(self.words, word_grads, weights["words"]),
        }

    def logits(self, weights: Weights, vectors: np.ndarray) -> np.ndarray:
        """Compute the logit for each window."""
        batches = np.array_split(
            self.windows, len(self.windows) // _WINDOW_BATCH_SIZE + 1
        )
        return np.concatenate(
            [
                forward(weights, vectors.take(batch.T, axis=0)).logits
                for batch in batches
            ]
        )


def _scatter_add(
    indices: np.ndarray, updates: np.ndarray, like: np.ndarray
) -> np.ndarray:
    totals, width = np.zeros_like(like), like.shape[1]
    np.add.at(
        totals.ravel(),
        (width * indices[..., None] + np.arange(width)).ravel(),
        updates.astype(like.dtype).ravel(),
    )
    return totals


def _deduplicate_by_minhash(texts: Sequence[str]) -> list[str]:
    """Keep one text per word-trigram MinHash, so rare words in heavily duplicated examples do not appear predictive."""

    def compute_minhash(text: str) -> int:
        words = text.encode().split()
        return min(
            map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))),
            default=zlib.crc32(text.encode()),
        )

    return list({compute_minhash(text): text for text in texts}.values())


def _score_toxic_ngrams(
    clean_texts: Sequence[str], toxic_texts: Sequence[str]
) -> np.ndarray:
    """Score each n-gram hash from 0 to 1 by its association with toxic texts, weighted by statistical significance."""
    counts = np.zeros((2, 2**_GRAM_BITS))
    empty_vocabulary = pa.array([], pa.string())
    for label, texts in enumerate([clean_texts, toxic_texts]):
        for text in texts:
            grams, occurrences = np.unique(
                np.concatenate(_WindowedTexts([text], empty_vocabulary).grams),
                return_counts=True,
            )
            counts[label, grams] += np.minimum(occurrences, _WORDS_PER_TEXT)
    totals = counts.sum(axis=0)
    expected = np.outer(counts.sum(axis=1) + 1, totals) / (totals.sum() + 2)
    log_likelihood_ratio = (
        counts
        * np.log(np.divide(counts, expected, np.ones_like(counts), where=counts > 0))
    ).sum(axis=0)
    purity = np.maximum(counts[1] - expected[1], 0) / (expected[0] + 1)
    return purity**_PURITY_POWER * sigmoid(log_likelihood_ratio - math.log(len(totals)))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, consisting of a word vocabulary and the embedding and network weights."""

    vocabulary: pa.Array
    weights: Weights

    @classmethod
    def untrained(cls, texts: Sequence[str], rng: np.random.Generator) -> ToxicityModel:
        """Create a model with random network weights, zero embeddings and a vocabulary chosen by document frequency."""
        doc_frequencies = Counter(
            chain.from_iterable(
                dict.fromkeys(_WORD.findall(text.lower())) for text in texts
            )
        )
        words = [
            word
            for word, count in doc_frequencies.most_common(_VOCABULARY_WORDS)
            if count >= _LEAST_DOCUMENTS
        ]
        embeddings = {
            "grams": np.zeros((2**_GRAM_BITS, _CHARACTER_FEATURES), np.float32),
            "words": np.zeros((len(words) + 1, _WORD_FEATURES), np.float32),
        }
        network = init_weights(_CHARACTER_FEATURES + _WORD_FEATURES, _HIDDEN, rng)
        return cls(pa.array(words, pa.string()), network | embeddings)

    @classmethod
    def fit(
        cls,
        clean_texts: Sequence[str],
        toxic_texts: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train a model, initializing one embedding dimension with the n-gram toxicity scores.

        Without this initialization, the model memorizes a few dozen toxic examples before it learns their toxic terms.
        """
        rng = np.random.default_rng(config.seed)
        texts_by_label = _deduplicate_by_minhash(
            clean_texts or [""]
        ), _deduplicate_by_minhash(toxic_texts)
        model = cls.untrained(list(chain(*texts_by_label)), rng)
        model.weights["grams"][:, 0] = _TELLING_SIZE * _score_toxic_ngrams(
            *texts_by_label
        )
        labels = np.repeat(
            [0, 1],
            [config.clean_per_batch, config.toxic_per_batch if toxic_texts else 0],
        )
        optimizer = Adam(
            model.weights, dict.fromkeys(["grams", "words"], config.embedding_decay)
        )
        for step in range(config.steps):
            batch = [
                texts_by_label[label][rng.integers(len(texts_by_label[label]))]
                for label in labels
            ]
            optimizer.step(
                model.gradients(batch, labels),
                config.rate * min(1, 2 - 2 * step / config.steps),
            )
        return model

    def gradients(self, texts: Sequence[str], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss between the labels and the text scores."""
        windowed = _WindowedTexts(texts, self.vocabulary)
        vectors = windowed.vectors(self.weights)
        logits_per_text = np.split(
            windowed.logits(self.weights, vectors), windowed.first_windows[1:]
        )
        top_windows = windowed.windows[
            windowed.first_windows + [logits.argmax() for logits in logits_per_text]
        ].T
        trace = forward(self.weights, vectors[top_windows])
        logit_grads = ((sigmoid(trace.logits) - labels) / len(texts)).astype(
            vectors.dtype
        )
        gradients, input_grads = backward(self.weights, trace, logit_grads)
        return gradients | windowed.embedding_gradients(
            self.weights, _scatter_add(top_windows, input_grads, vectors)
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows."""
        windowed = _WindowedTexts(texts, self.vocabulary)
        logits = windowed.logits(self.weights, windowed.vectors(self.weights))
        return sigmoid(
            np.maximum.reduceat(logits, windowed.first_windows).astype(np.float64)
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[list[str]]:
    """Collect a bounded sample of distinct clean and toxic texts, ordered by a seeded hash."""
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = checkpoint_dataframe(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic = F.col("toxic")
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    limit = config.documents_per_label
    clean_ids, toxic_ids = (
        bounded_sample(
            doc_labels.filter(toxic == n), sample_key, limit, label_counts.get(n, 0)
        )
        for n in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    texts = (
        sampled_docs.groupBy("doc_id", "toxic")
        .agg(F.max(to_valid_utf8()).alias("text"))
        .drop("doc_id")
        .distinct()
    )
    sample = checkpoint_dataframe(
        texts.withColumn("draw", F.xxhash64(F.lit(config.seed), "text"))
    )

    text_sizes = sample.select("toxic", "draw", F.octet_length("text").alias("bytes"))
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    within_budget = F.col("bytes") <= config.bytes_per_label
    selected_keys = (
        text_sizes.filter(within_budget)
        .withColumn("bytes", cumulative_bytes)
        .filter(within_budget)
    )
    rows = (
        sample.join(F.broadcast(selected_keys), ["toxic", "draw"], "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return [
        rows.filter(pc.field("toxic") == label)["text"].to_pylist() for label in (0, 1)
    ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels``, which maps ``doc_id`` to a ``toxic`` value of 1 or 0; other rows are ignored.

    Text is the only model input. A document with conflicting labels is treated as toxic, and only one text is
    used per ``doc_id``. Without toxic examples, the model learns to classify everything as clean.
    """
    return ToxicityModel.fit(*_sample_training_examples(docs, labels, config), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over all windows of the full text, without a shuffle.

    Null and empty texts are scored as a single window of padding. Duplicate rows are preserved.
    Other columns pass through unless they are named ``score``. Empty input yields empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return docs.withColumn(
        "score", apply_batch_udf(lambda: score, pa.float64(), "text")
    )
