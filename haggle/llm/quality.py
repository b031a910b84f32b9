"""Filter documents by quality using heuristic rules and anomaly detection on text statistics.

Two base rules reject texts that are too short or too repetitive. The remaining texts are scored by an isolation
forest trained on the statistics of documents labelled good. The anomaly threshold is calibrated to best separate
good from bad documents across the full labelled set.
"""

import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import apply_batch_udf, apply_row_udf
from haggle.llm.isolation import IsolationForest
from haggle.llm.rows import bounded_sample, pack_rows, unpack_rows
from haggle.scaling.joins import apply_bloom_filter
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_SCORE_BINS = 1000


class TextStatistics(NamedTuple):
    """Per-text counts used for quality filtering. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_punctuation: int
    n_bare_marks: int
    n_sentence_marks: int


_STATISTICS_FIELD_TYPES = dict.fromkeys(TextStatistics._fields, pa.int64())


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def text_statistics(text: str) -> TextStatistics:
    """Compute statistics over the full text, ignoring blank lines. ``n_bare_marks`` counts punctuation-only words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    unpunctuated = data.translate(None, _PUNCTUATION)

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_chars(string.whitespace.encode()),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=count_chars(_CAPITALS),
        n_punctuation=len(data) - len(unpunctuated),
        n_bare_marks=len(words) - len(unpunctuated.split()),
        n_sentence_marks=count_chars(b".!?"),
    )


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Normalise the statistics to rates so that length alone does not make a document anomalous."""
    counts = TextStatistics(*(field.to_numpy() for field in statistics.flatten()))
    n_words, n_chars, n_lines = (
        np.maximum(total, 1)
        for total in (counts.n_words, counts.word_chars, counts.n_lines)
    )
    rates = [
        np.log(n_chars / n_words),
        counts.n_symbols / n_words,
        counts.n_dup_lines / n_lines,
        counts.n_repeat_words / n_words,
        counts.n_capitals / n_chars,
        counts.n_punctuation / n_chars,
        counts.n_bare_marks / n_words,
        counts.n_sentence_marks / n_words,
    ]
    return np.column_stack(rates)


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly threshold for rejecting documents. Without a forest, all scores are 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def scores(self, statistics: pa.StructArray) -> pa.Array:
        """Compute each document's anomaly score from its statistics."""
        return pa.array(
            self.forest.scores(_build_features(statistics))
            if self.forest
            else np.zeros(len(statistics))
        )


def _calibrate_threshold(labelled: DataFrame, model: QualityModel) -> float:
    """Find the threshold that minimises the sum of the false positive and false negative rates.

    Uses a score histogram of all labelled rows and picks the middle threshold on ties.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return model.scores(statistics)

    score_bin = F.floor(score("statistics") * _SCORE_BINS).alias("level")
    counts = np.zeros((2, _SCORE_BINS + 2))
    for is_good, bin_index, row_count in (
        labelled.select("is_good", score_bin)
        .groupBy("is_good", "level")
        .count()
        .collect()
    ):
        counts[int(is_good), bin_index + 1] = row_count
    bad_pass_rate, good_pass_rate = counts.cumsum(axis=1) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    errors = bad_pass_rate - good_pass_rate
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit a model to ``labels``, where ``quality`` is 1 (good) or 0 (bad) per ``doc_id``; other rows are ignored.

    The forest is trained on at most ``max_examples`` good documents, and the threshold is calibrated on all labelled
    documents. Both steps exclude documents that fail the base rules. A document with conflicting labels is treated as
    bad. With fewer than two good documents, no forest is trained and only the base rules apply. Texts are never
    shuffled.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("is_good")
    )
    labelled_ids = valid_labels.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    statistics = apply_row_udf(
        text_statistics, pa.struct(_STATISTICS_FIELD_TYPES), "text"
    ).alias("statistics")
    doc_statistics = apply_bloom_filter(
        docs.select("doc_id", "text"), labelled_ids, ["doc_id"]
    ).select("doc_id", statistics)
    labelled = checkpoint_dataframe(
        doc_statistics.filter(~_fails_base_rules(F.col("statistics"))).join(
            doc_labels, "doc_id"
        )
    )

    good_docs = labelled.filter("is_good")
    sample = bounded_sample(
        good_docs,
        F.xxhash64(F.lit(seed), "doc_id", "statistics"),
        max_examples,
        good_docs.count(),
    )
    examples = sample.toArrow()["statistics"].combine_chunks()
    if len(examples) < 2:
        return QualityModel()
    forest = IsolationForest.fit(_build_features(examples), seed=seed)
    return QualityModel(forest, _calibrate_threshold(labelled, QualityModel(forest)))


def _apply_quality_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        statistics = pa.array(
            list(map(text_statistics, texts.to_pylist())),
            pa.struct(_STATISTICS_FIELD_TYPES),
        )
        return pa.StructArray.from_arrays(
            [*statistics.flatten(), model.scores(statistics)],
            [*_STATISTICS_FIELD_TYPES, "anomaly"],
        )

    metrics = apply_batch_udf(
        lambda: compute_metrics,
        pa.struct(_STATISTICS_FIELD_TYPES | {"anomaly": pa.float64()}),
        "text",
    )
    base_failed = _fails_base_rules(F.col("measures"))
    passes_filter = ~base_failed & (F.col("measures.anomaly") < model.threshold)
    return pack_rows(docs, measures=metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_filter}
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``TextStatistics`` fields, the ``anomaly`` score, ``base_failed`` and ``kept``, without a shuffle.

    Texts are never truncated. Null or empty texts have all-zero counts and fail the base rules.
    A score equal to the threshold is rejected. Duplicate rows are preserved and get the same result.
    Other columns pass through unless their names collide with an output column, and empty input gives empty output.
    """
    metric_columns = {
        name: f"measures.{name}" for name in (*_STATISTICS_FIELD_TYPES, "anomaly")
    }
    return unpack_rows(
        _apply_quality_model(docs, model),
        **metric_columns,
        base_failed="base_failed",
        kept="kept",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return unpack_rows(_apply_quality_model(docs, model).filter("kept"))
