"""Classifiers for partially labelled listing attributes: condition, dealer flag, storage size and sale status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.text import (
    extract_all_matches,
    build_keyword_pattern,
    empty_to_null,
)
from haggle.learning.evaluation import (
    EvaluationResult,
    accuracy,
    area_under_roc,
    report_evaluation,
    is_held_out,
)
from haggle.learning.pricing import BASE_STORAGE_GB, PriceModel, years_since_origin
from haggle.operators.cleaning import is_dealer_post
from haggle.reports.selection import filter_known_month
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules
from haggle.sources.tables import listed

TOKEN_BUCKETS = 2**15
# The model has one weight per label and bucket and is sent to every task. This limit caps its size at 256 MB.
MAX_LABELS = 1024


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes over a hashed ``tokens`` array column. Training is count-based, so row order has no effect."""

    labels: list
    hasher: HashingTF
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str) -> TokenClassifier:
        """Fit on all rows. Labels must be non-null; more than ``MAX_LABELS`` distinct values raise ValueError."""
        labels = sorted(
            value
            for (value,) in train_df.select(label_col).distinct().take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(
                f"{label_col} has over {MAX_LABELS} different values, and so is free text and not a class"
            )
        hasher = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=TOKEN_BUCKETS,
            binary=True,
        )
        if len(labels) < 2:
            return cls(labels, hasher, None)
        indexed_df = train_df.select(
            "tokens",
            (F.array_position(F.lit(labels), F.col(label_col)) - 1).alias("label"),
        )
        return cls(
            labels, hasher, NaiveBayes(smoothing=0.01).fit(hasher.transform(indexed_df))
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (the most likely label) and ``evidence`` (log likelihoods in label order)."""
        if self.model is None:
            return df.withColumns(
                {
                    "predicted": F.lit(next(iter(self.labels), None)),
                    "evidence": F.lit([0.0]),
                }
            )
        scored_df = self.model.transform(self.hasher.transform(df))
        predicted = F.get(F.lit(self.labels), F.col("prediction").cast("int")).alias(
            "predicted"
        )
        return scored_df.select(
            *df.columns, predicted, vector_to_array("rawPrediction").alias("evidence")
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _tokenize(text: Column | str) -> Column:
    """Extract Hangul sequences and whole Latin words, skipping numbers and random IDs in URLs."""
    return extract_all_matches(text, r"[가-힣]+|(?=[A-Za-z])\b[A-Za-z]+\b")


def condition_from_text(raw_df: DataFrame) -> EvaluationResult:
    """Train on one marketplace's seller-declared conditions and predict a condition for every distinct body."""
    condition = empty_to_null("condition")
    declared = F.when(F.min(condition) == F.max(condition), F.min(condition)).alias(
        "declared"
    )
    split = (
        F.when(F.isnull("declared"), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    # Group by the hash first so the sort-based aggregation avoids comparing long strings.
    bodies_df = (
        raw_df.filter(F.col("context") != "")
        .groupBy(F.xxhash64("context"), "context")
        .agg(declared)
    )
    split_df = checkpoint_dataframe(
        bodies_df.select("context", "declared", split.alias("role"))
    )
    tokenized_df = split_df.withColumn("tokens", _tokenize("context"))

    classifier = TokenClassifier.fit(
        tokenized_df.filter(F.col("role") == "train"), "declared"
    )
    predictions_df = classifier.classify(tokenized_df).select(
        "context", "declared", "role", F.col("predicted").cast("string")
    )
    metrics = accuracy(
        predictions_df.filter(F.col("role") == "test"), "declared", "predicted"
    )
    return report_evaluation("Conditions", predictions_df, **metrics)


def dealer_scores(raw_df: DataFrame, rules: CleaningRules = RULES) -> EvaluationResult:
    """Score each distinct body from 0 to 1 by its similarity to dealer posts, ignoring the dealer keywords.

    Lines containing those keywords are masked to prevent label leakage, so the model learns from the remaining text.
    """
    keyword_line_pattern = f"(?dm)^.*{build_keyword_pattern(rules.dealer_words)}.*"
    masked_body = F.when(
        F.col("flagged"), F.regexp_replace("context", keyword_line_pattern, "")
    ).otherwise(F.col("context"))
    bodies_df = raw_df.select("context").filter(F.col("context") != "").distinct()
    labelled_df = checkpoint_dataframe(
        bodies_df.withColumns(
            {"flagged": is_dealer_post("context", rules), "held_out": is_held_out()}
        )
    )
    tokenized_df = labelled_df.withColumn("tokens", _tokenize(masked_body))

    classifier = TokenClassifier.fit(tokenized_df.filter(~F.col("held_out")), "flagged")
    if classifier.model is None:
        score = F.lit(float(any(classifier.labels)))
    else:
        # Tokens in boilerplate phrases are correlated, so unscaled log odds would saturate most scores at 0 or 1.
        score = _sigmoid(
            (F.get("evidence", 1) - F.get("evidence", 0)) / F.sqrt(F.size("tokens") + 1)
        )
    scored_df = classifier.classify(tokenized_df).select(
        "context", "flagged", "held_out", score.alias("dealer_score")
    )
    auc = area_under_roc(scored_df.filter("held_out"), F.col("flagged"), "dealer_score")
    return report_evaluation("Dealer scores", scored_df, auc=auc)


def _premium_percent(limit: int, step: int = 1) -> Column:
    """Return the log-percent premium over the predicted price, clipped to +/- ``limit`` and rounded to ``step``."""
    percent = 100 * F.log(F.col("price") / F.col("predicted_price"))
    return (
        F.round(F.least(F.greatest(percent, F.lit(-limit)), F.lit(limit)) / step).cast(
            "int"
        )
        * step
    )


def impute_storage(
    offers_df: DataFrame, catalog: Catalog = CATALOG
) -> EvaluationResult:
    """Predict the storage size for offers without one (``missing``) and for held-out offers (``test``).

    The features are the phone model and the premium over the same phone's predicted price at base storage.
    They are crossed into a single token, so a large group of similar offers affects only its own predictions.
    """
    split_df = offers_df.withColumn(
        "role", F.when(F.isnull("storage_gb"), "missing").when(is_held_out(), "test")
    )
    price_model = PriceModel.fit(split_df.filter(F.isnull("role")), catalog)
    base_storage_df = split_df.withColumnRenamed("storage_gb", "stated_gb").withColumn(
        "storage_gb", F.lit(BASE_STORAGE_GB)
    )
    features_df = price_model.predict(base_storage_df).select(
        *LISTING_KEY,
        "model",
        "role",
        F.col("stated_gb").alias("storage_gb"),
        F.array(F.concat_ws(" ", "model", _premium_percent(limit=40, step=5))).alias(
            "tokens"
        ),
    )
    classifier = TokenClassifier.fit(features_df.filter(F.isnull("role")), "storage_gb")
    imputed_df = classifier.classify(features_df.filter(F.isnotnull("role"))).select(
        *LISTING_KEY,
        "model",
        "role",
        "storage_gb",
        F.coalesce("predicted", F.lit(BASE_STORAGE_GB)).alias("predicted_gb"),
    )
    metrics = accuracy(
        imputed_df.filter(F.col("role") == "test"), "storage_gb", "predicted_gb"
    )
    return report_evaluation("Storage sizes", imputed_df, **metrics)


def sale_probability(
    offers_df: DataFrame, cutoff_date: str, catalog: Catalog = CATALOG
) -> EvaluationResult:
    """Train on offers before the cutoff date and predict each remaining offer's probability of being marked sold.

    The probability decreases with the premium over the fair price and is lower for offers that have had less time
    to sell. The logistic regression is fitted on counts pre-aggregated by premium, day and outcome.
    """
    labelled_df = filter_known_month(offers_df).filter(F.col("status").isin(0, 1))
    is_training = F.col("offer_date") < cutoff_date
    priced_df = PriceModel.fit(labelled_df.filter(is_training), catalog).predict(
        labelled_df
    )
    features_df = priced_df.withColumn("premium", _premium_percent(limit=25))
    feature_cols = [F.col("premium").cast("double"), years_since_origin()]

    counts_df = checkpoint_dataframe(
        features_df.filter(is_training)
        .groupBy("status", F.array(*feature_cols).alias("terms"))
        .count()
    )
    # A small pseudocount per class keeps the fit finite when the training set is empty or has only one class.
    prior_df = listed(offers_df.sparkSession, "status", F.lit([0, 1])).select(
        "*", F.lit([0.0, 0.0]), F.lit(0.01)
    )
    estimator = LogisticRegression(
        labelCol="status", weightCol="count", family="binomial", regParam=1e-4, tol=1e-5
    )
    model = estimator.fit(
        counts_df.union(prior_df).withColumn("features", array_to_vector("terms"))
    )

    # Score with a column expression: the fitted model references its session, which is not always serializable.
    log_odds = (
        sum(
            feature * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        )
        + model.intercept
    )
    probability = F.round(_sigmoid(log_odds), 6).alias("sold_probability")
    scored_df = features_df.filter(~is_training).select(
        *LISTING_KEY, "price", "status", probability
    )
    return report_evaluation(
        "Sale probabilities",
        scored_df,
        auc=area_under_roc(scored_df, F.col("status") == 1, "sold_probability"),
    )
