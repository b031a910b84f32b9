"""Train/test splitting and model evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and test set metrics. A metric is None if there are too few rows to compute it."""

    predictions: DataFrame
    quality: dict[str, float | None]


def report_evaluation(
    name: str, predictions_df: DataFrame, **metrics: float | None
) -> EvaluationResult:
    """Log a model's metrics and return them with the predictions."""
    log.info("%s: %s", name, metrics)
    return EvaluationResult(predictions_df, metrics)


def is_held_out(body: Column | str = "context") -> Column:
    """Flag about 20% of listing bodies as test data. Splitting by length keeps duplicates in the same split."""
    return F.length(body) % 5 == 0


def accuracy(
    test_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute the accuracy of the predictions and of the majority-class baseline."""
    correct_count = F.count_if(F.col(label_col) == F.col(prediction_col))
    label_counts_df = test_df.groupBy(label_col).agg(
        F.count("*").alias("rows"), correct_count.alias("right")
    )
    total = F.sum("rows")
    metrics_df = label_counts_df.agg(
        (F.sum("right") / total).alias("accuracy"),
        (F.max("rows") / total).alias("baseline_accuracy"),
    )
    return metrics_df.first().asDict()


def area_under_roc(
    test_df: DataFrame, is_positive: Column, score_col: str
) -> float | None:
    """Compute ROC AUC: the probability that a positive row outscores a negative one, with ties counting as half.

    Scores in [0, 1] are rounded to four decimals, so at most 10,001 rows of counts are collected to the driver.
    """
    score_bins = (
        test_df.groupBy(F.round(score_col, 4))
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .collect()
    )
    concordant_pairs = positives = negatives_below = 0
    for _, bin_positives, bin_negatives in sorted(score_bins):
        concordant_pairs += bin_positives * (negatives_below + bin_negatives / 2)
        positives += bin_positives
        negatives_below += bin_negatives
    return (
        concordant_pairs / (positives * negatives_below)
        if positives and negatives_below
        else None
    )
