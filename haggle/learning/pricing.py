"""Fair price regression, per-feature price factors and price forecasting."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.expressions import reusable, register_pickle_by_value
from haggle.learning.evaluation import EvaluationResult, report_evaluation
from haggle.reports.selection import filter_known_day, filter_known_month
from haggle.scaling.quantiles import median, build_price_histogram
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import (
    CATALOG,
    CONDITION_TAGS,
    PLAUSIBLE_BATTERY_RANGE,
    RULES,
    SOURCES,
    STORAGE_SIZES,
    Catalog,
)
from haggle.sources.tables import listed

register_pickle_by_value(__name__)

# Time is encoded as years since this date, and storage as doublings of this size.
TIME_ORIGIN = "2023-01-01"
BASE_STORAGE_GB = 128


def years_since_origin(date_col: Column | str = "offer_date") -> Column:
    """Convert a date to fractional years since ``TIME_ORIGIN``."""
    return F.datediff(date_col, F.lit(TIME_ORIGIN)) / 365


def _log_price_to_won(log_price: Column) -> Column:
    """Convert a log price to won, clamping it so that extrapolated prices stay finite and positive."""
    return F.round(
        F.exp(F.least(F.greatest(log_price, F.lit(0.0)), F.lit(math.log(2**31))))
    )


@reusable
def _build_feature_columns(catalog: Catalog) -> list[Column]:
    """Build the numeric features. Missing and unseen values are encoded as zeros, so every offer can be scored."""
    categories = {
        "model": catalog.models,
        "source": SOURCES,
        "storage_gb": STORAGE_SIZES.values(),
    }
    indicators = [
        F.equal_null(name, F.lit(value))
        for name, values in categories.items()
        for value in values
    ]
    indicators += [F.contains("feature_list", F.lit(tag)) for tag in CONDITION_TAGS]
    battery_wear = F.when(
        F.col("battery").between(*PLAUSIBLE_BATTERY_RANGE), 100 - F.col("battery")
    )
    years = years_since_origin()
    feature_cols = [
        *indicators,
        battery_wear.isNull(),
        F.zeroifnull(battery_wear),
        years.isNull(),
        F.zeroifnull(years),
    ]
    return [feature.cast("double") for feature in feature_cols]


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of the log price on model, marketplace, storage, tags, battery wear and date."""

    regression: LinearRegressionModel
    catalog: Catalog = CATALOG

    @classmethod
    def fit(cls, offers_df: DataFrame, catalog: Catalog = CATALOG) -> PriceModel:
        """Fit with the normal equation solver, which needs only one pass over the data."""
        feature_cols = _build_feature_columns(catalog)
        train_df = offers_df.select(
            F.log("price").alias("label"), F.array(*feature_cols).alias("traits")
        )
        # Two synthetic all-zero rows at the price limits anchor the intercept, the price with no known features.
        limits_df = listed(
            offers_df.sparkSession, "price", F.lit([RULES.min_price, RULES.max_price])
        )
        augmented_df = train_df.union(
            limits_df.select(
                F.log("price"), F.array_repeat(F.lit(0.0), len(feature_cols))
            )
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        return cls(
            estimator.fit(
                augmented_df.withColumn("features", array_to_vector("traits"))
            ),
            catalog,
        )

    @classmethod
    def load(cls, path: str, catalog: Catalog = CATALOG) -> PriceModel:
        """Load a saved model. ``catalog`` must be the one it was trained with."""
        return cls(LinearRegressionModel.load(path), catalog)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def predict(self, offers_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, rounded to the nearest won."""
        features = array_to_vector(F.array(*_build_feature_columns(self.catalog)))
        scored_df = self.regression.transform(
            offers_df.withColumn("features", features)
        )
        return scored_df.select(
            *offers_df.columns,
            _log_price_to_won(F.col("prediction")).alias("predicted_price"),
        )


def train_and_evaluate_price_model(
    offers_df: DataFrame, cutoff_date: str, model_path: str, catalog: Catalog = CATALOG
) -> EvaluationResult:
    """Train on offers before the cutoff date, save and reload the model, then score the remaining offers.

    Reports the mean absolute error alongside a baseline that predicts each phone model's median training price.
    """
    dated_df = filter_known_month(offers_df)
    train_df = dated_df.where(F.col("offer_date") < cutoff_date)
    test_df = dated_df.where(F.col("offer_date") >= cutoff_date)
    PriceModel.fit(train_df, catalog).save(model_path)
    predictions_df = (
        PriceModel.load(model_path, catalog)
        .predict(test_df)
        .select(*LISTING_KEY, "model", "price", "predicted_price")
    )

    # One row per catalog model, so this is always small enough to broadcast.
    medians_df = (
        build_price_histogram(train_df, "model")
        .groupBy("model")
        .agg(median().alias("median"))
    )
    errors_df = predictions_df.join(F.broadcast(medians_df), "model", "left").agg(
        F.avg(F.abs(F.col("price") - F.col("predicted_price"))).alias("model_error"),
        F.avg(F.abs(F.col("price") - F.col("median"))).alias("baseline_error"),
    )
    return report_evaluation(
        "Fair prices", predictions_df, **errors_df.first().asDict()
    )


def _fit_ridge_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one phone model's ridge regression from sums per storage size and tag set, within which only date varies."""
    design_pdf = pd.DataFrame(
        {"base": 1.0, "storage": np.log2(cells.storage_gb / BASE_STORAGE_GB)}
    )
    for tag in CONDITION_TAGS:
        design_pdf[tag] = cells.feature_list.str.contains(tag, regex=False).astype(
            float
        )
    static_features = design_pdf.to_numpy().T
    static_gram = (static_features * cells.offers.to_numpy()) @ static_features.T
    year_cross_products = static_features @ cells.years.to_numpy()
    gram = np.block(
        [
            [static_gram, year_cross_products[:, None]],
            [year_cross_products, cells.years_squared.sum()],
        ]
    )
    rhs = np.append(
        static_features @ cells.log_price.to_numpy(), cells.years_by_log_price.sum()
    )
    penalty = np.diag([0.0] + [1.0] * len(static_features))
    factors_pdf = pd.DataFrame(
        {
            "term": [*design_pdf, "year"],
            "factor": np.exp(np.linalg.solve(gram + penalty, rhs)),
        }
    )
    return factors_pdf.assign(model=cells.model.iloc[0], offers=cells.offers.sum())


def price_factors(offers_df: DataFrame) -> DataFrame:
    """Estimate per-model price multipliers for doubled storage, one elapsed year and each tag, all else equal.

    Spark pre-aggregates the offers by storage size and tag set, giving at most 1290 rows per model.
    """
    years = years_since_origin()
    log_price = F.log("price")
    valid_df = filter_known_month(offers_df).where(F.isnotnull("storage_gb"))
    stats_df = valid_df.groupBy("model", "storage_gb", "feature_list").agg(
        F.count("*").alias("offers"),
        F.sum(years).alias("years"),
        F.sum(years * years).alias("years_squared"),
        F.sum(log_price).alias("log_price"),
        F.sum(years * log_price).alias("years_by_log_price"),
    )
    schema = "model STRING, term STRING, factor DOUBLE, offers BIGINT"
    return stats_df.groupBy("model").applyInPandas(_fit_ridge_factors, schema)


def price_forecast(
    offers_df: DataFrame,
    start_date: str,
    horizon_weeks: int = 8,
    half_life_weeks: int = 26,
) -> DataFrame:
    """Forecast each model's weekly median price from ``start_date`` onward, alongside the actual median.

    Each model has its own intercept but all share one slope, which stabilizes models with few offers.
    Both are fitted to historical weekly log medians, weighted by offer count and recency.
    """
    week = (
        F.floor(F.datediff("offer_date", F.lit(start_date)) / 7)
        .cast("int")
        .alias("week")
    )
    histogram_df = build_price_histogram(filter_known_day(offers_df), "model", week)
    aggregations = [median().alias("actual_price"), F.sum("weight").alias("offers")]
    weekly_df = checkpoint_dataframe(
        histogram_df.groupBy("model", "week").agg(*aggregations)
    )

    weight = F.col("offers") * F.pow(2.0, F.col("week") / half_life_weeks)

    def weighted_mean_by_model(value: Column) -> Column:
        model_window = Window.partitionBy("model")
        return F.sum(weight * value).over(model_window) / F.sum(weight).over(
            model_window
        )

    log_price = F.log("actual_price")
    means = {
        "centre": weighted_mean_by_model(F.col("week")),
        "level": weighted_mean_by_model(log_price),
    }
    history_df = weekly_df.where(F.col("week") < 0).withColumns(means)
    week_offset = F.col("week") - F.col("centre")
    # The constant is a ridge penalty that shrinks the slope toward zero when there is little history.
    slope_expr = F.sum(weight * week_offset * (log_price - F.col("level"))) / (
        F.sum(weight * week_offset * week_offset) + 1000
    )
    weekly_slope = history_df.agg(F.zeroifnull(slope_expr)).first()[0]

    levels_df = history_df.groupBy("model").agg(
        F.first("centre").alias("centre"), F.first("level").alias("level")
    )
    horizon_df = levels_df.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1)))
    )
    return horizon_df.join(weekly_df, ["model", "week"], "left").select(
        "model",
        F.date_add(F.lit(start_date).cast("date"), F.col("week") * 7).alias(
            "week_start"
        ),
        _log_price_to_won(F.col("level") + weekly_slope * week_offset).alias(
            "forecast_price"
        ),
        "actual_price",
    )
