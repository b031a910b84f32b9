"""Validate ML results against brute-force implementations or by their accuracy on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haggle.learning import labels, limits, neighbours, pricing, queries, segments
from haggle.learning.queries import FORECAST_START, NEWEST_OFFERS_START
from haggle.operators.enrichment import OFFER_COLUMNS
from haggle.reports.inputs import materialize_offers
from haggle.session import checkpoint_dataframe
from haggle.settings import CONDITION_TAGS
from haggle.sources.tables import read_feeds
from tests.generated import generate_synthetic_offers
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    feed_row,
    make_dataframe,
    make_offers,
    make_raw_feed,
)

HISTOGRAM_SCHEMA = "model STRING, price INT, weight BIGINT"


@pytest.fixture(scope="module", params=["sample", "planted"])
def offers(spark, data_dir, request):
    if request.param == "planted":
        return checkpoint_dataframe(generate_synthetic_offers(spark))
    return materialize_offers(spark, data_dir, *OFFER_COLUMNS)


def replace_and_reorder(offers_df, condition, column, value):
    """Set `column` to `value` where `condition` holds, then repartition to change the row order."""
    return offers_df.withColumn(
        column, F.when(condition, value).otherwise(F.col(column))
    ).repartition(3)


def exact_auc(is_positive, scores):
    num_positives = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(scores) - num_positives)
    )


def test_price_model_beats_median_baseline_without_target_leakage(offers, tmp_path):
    result = pricing.train_and_evaluate_price_model(
        offers, NEWEST_OFFERS_START, str(tmp_path / "model")
    )
    predictions_pdf = result.predictions.toPandas()
    assert result.quality["model_error"] == pytest.approx(
        (predictions_pdf.price - predictions_pdf.predicted_price).abs().mean()
    )
    assert result.quality["model_error"] <= 0.7 * result.quality["baseline_error"]

    masked_df = replace_and_reorder(
        offers, F.col("offer_date") >= NEWEST_OFFERS_START, "price", 200_000
    )
    masked_result = pricing.train_and_evaluate_price_model(
        masked_df, NEWEST_OFFERS_START, str(tmp_path / "again")
    )
    assert_rows_equal(
        masked_result.predictions.drop("price"), result.predictions.drop("price")
    )


def test_price_model_handles_missing_and_unseen_feature_values(spark, offers):
    edge_cases = [
        {"model": "new", "source": "new", "storage_gb": None, "battery": -1},
        {"offer_date": None},
        {"offer_date": date.max},
    ]
    assert all(
        0 < row.predicted_price < 2**32
        for row in pricing.PriceModel.fit(offers)
        .predict(make_offers(spark, edge_cases))
        .collect()
    )


def test_price_factors_match_ridge_regression(spark, any_tables):
    offers_pdf = (
        run_reference_sql("described_offers", any_tables)
        .to_pandas()
        .dropna(subset=["month_start", "storage_gb"])
    )
    expected = []
    for model, group_pdf in offers_pdf.groupby("model"):
        years = (
            pd.to_datetime(group_pdf.offer_date) - pd.Timestamp("2023-01-01")
        ).dt.days / 365
        tag_features = {
            tag: group_pdf.feature_list.str.contains(tag) * 1.0
            for tag in CONDITION_TAGS
        }
        design_matrix = pd.DataFrame(
            {
                "base": 1.0,
                "storage": np.log2(group_pdf.storage_gb / 128),
                "year": years,
                **tag_features,
            }
        )
        weights = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(12)[1:]]),
            np.append(np.log(group_pdf.price), np.zeros(11)),
        )[0]
        expected += [
            (model, term, float(np.exp(weight)), len(group_pdf))
            for term, weight in zip(design_matrix, weights)
        ]
    assert_rows_equal(queries.price_factors(spark, any_tables), expected)


def test_forecast_beats_median_baseline_without_target_leakage(offers):
    forecast_df = pricing.price_forecast(offers, FORECAST_START)
    forecast_pdf = forecast_df.toPandas()
    train_pdf = offers.where(
        f"date_precision = 'day' AND offer_date < '{FORECAST_START}'"
    ).toPandas()
    baseline = forecast_pdf.model.map(train_pdf.groupby("model").price.median())
    assert sorted(forecast_pdf.week_start) == sorted(
        [date(2024, 5, 6) + timedelta(weeks=week) for week in range(8)] * 8
    )
    assert (
        forecast_pdf.forecast_price - forecast_pdf.actual_price
    ).abs().mean() <= 0.7 * (baseline - forecast_pdf.actual_price).abs().mean()

    masked_forecast_df = pricing.price_forecast(
        replace_and_reorder(
            offers, F.col("offer_date") >= FORECAST_START, "price", 200_000
        ),
        FORECAST_START,
    )
    assert_rows_equal(
        masked_forecast_df.drop("actual_price"), forecast_df.drop("actual_price")
    )


def test_sale_probability_meets_auc_and_calibration_thresholds_without_target_leakage(
    offers,
):
    result = labels.sale_probability(offers, NEWEST_OFFERS_START)
    predictions_pdf = result.predictions.toPandas()
    assert result.quality["auc"] == pytest.approx(
        exact_auc(predictions_pdf.status == 1, predictions_pdf.sold_probability),
        abs=1e-3,
    )
    assert result.quality["auc"] >= 0.58
    assert (
        abs(predictions_pdf.sold_probability.mean() - predictions_pdf.status.mean())
        <= 0.1
    )

    flipped_df = replace_and_reorder(
        offers,
        F.col("offer_date") >= NEWEST_OFFERS_START,
        "status",
        1 - F.col("status"),
    )
    assert_rows_equal(
        labels.sale_probability(flipped_df, NEWEST_OFFERS_START).predictions.drop(
            "status"
        ),
        result.predictions.drop("status"),
    )


def test_storage_imputation_beats_majority_baseline_without_target_leakage(offers):
    result = labels.impute_storage(offers)
    test_pdf = result.predictions.where("role = 'test'").toPandas()
    assert result.quality["accuracy"] == pytest.approx(
        (test_pdf.storage_gb == test_pdf.predicted_gb).mean()
    )
    assert (
        result.quality["accuracy"]
        >= test_pdf.storage_gb.value_counts(normalize=True).max() + 0.04
    )

    masked_df = replace_and_reorder(
        offers,
        F.expr("length(context) % 5 = 0 AND storage_gb IS NOT NULL"),
        "storage_gb",
        64,
    )
    assert_rows_equal(
        labels.impute_storage(masked_df).predictions.drop("storage_gb"),
        result.predictions.drop("storage_gb"),
    )


def test_condition_classifier_beats_majority_baseline(spark, data_dir):
    predictions_pdf = queries.condition_from_text(spark, data_dir).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.role == "test"]
    assert predictions_pdf.context.is_unique
    assert set(predictions_pdf.predicted) <= set(
        predictions_pdf[predictions_pdf.role == "train"].declared
    )
    assert (
        test_pdf.declared == test_pdf.predicted
    ).mean() >= test_pdf.declared.value_counts(normalize=True).max() + 0.08


def test_body_with_conflicting_conditions_is_unlabelled(spark):
    declared_conditions = [
        ("a", "보통"),
        ("a", ""),
        ("a", None),
        ("b", "보통"),
        ("b", "낡음"),
        ("12345", "낡음"),
        ("", "낡음"),
    ]
    result = labels.condition_from_text(
        make_raw_feed(
            spark,
            [
                feed_row(context=body, condition=condition)
                for body, condition in declared_conditions
            ],
        )
    )
    assert_rows_equal(
        result.predictions,
        [
            ("a", "보통", "train", "보통"),
            ("b", None, "unlabelled", "보통"),
            ("12345", "낡음", "test", "보통"),
        ],
    )


def test_condition_classifier_handles_hundreds_of_noisy_labels(spark):
    noisy_rows = [
        feed_row(context=f"기타 {index:03}", condition=f"typo {index}")
        for index in range(300)
    ]
    valid_rows = [
        feed_row(context=f"깨끗 {index:03}", condition="새것") for index in range(20)
    ]
    predictions_df = labels.condition_from_text(
        make_raw_feed(spark, noisy_rows + valid_rows)
    ).predictions
    assert predictions_df.where("predicted IS NOT NULL").count() == 320
    assert (
        predictions_df.where("declared = '새것' AND predicted = declared").count() == 20
    )


def test_dealers_are_detected_without_using_dealer_keyword_lines(spark, data_dir):
    body_variants = [
        "전국 당일 발송\n",
        "전국 당일 발송\n중고폰\r매입합니다",
        "전국 당일 발송\n정식 등록 업체",
    ]
    raw_df = read_feeds(spark, data_dir).unionByName(
        make_raw_feed(
            spark, [feed_row(context=body) for body in [*body_variants, "업체"]]
        )
    )
    scores_pdf = labels.dealer_scores(raw_df).predictions.toPandas()
    assert scores_pdf.dealer_score.between(0, 1).all()
    assert (
        scores_pdf[scores_pdf.context.isin(body_variants)].dealer_score.nunique() == 1
    )
    assert (
        exact_auc(
            scores_pdf[scores_pdf.held_out].flagged,
            scores_pdf[scores_pdf.held_out].dealer_score,
        )
        >= 0.8
    )


@pytest.fixture(scope="module")
def asking_prices():
    rng = np.random.default_rng(5)
    mixture = np.concatenate(
        [
            rng.lognormal(10, 0.5, 300),
            rng.lognormal(13.5, 0.3, 900),
            rng.lognormal(14, 1, 80),
        ]
    )
    samples = {
        "mixed": [*mixture.round(-3).astype(int), 1, 2**31 - 1],
        "flat": [5_000] * 9 + [900_000],
        "single": [700_000],
        "pair": [2_000, 3_000],
        "far apart": [1_000, 2**15, 2**30 + 1, 2**31 - 1],
    }
    return {model: pd.Series(prices) for model, prices in samples.items()}


def make_histogram_df(spark, prices_by_model):
    return make_dataframe(
        spark,
        [
            (model, *price_and_count)
            for model, prices in prices_by_model.items()
            for price_and_count in prices.value_counts().items()
        ],
        HISTOGRAM_SCHEMA,
    )


def test_token_classifier_learns_rare_labels_among_many_classes(spark):
    train_df = make_dataframe(
        spark,
        [([f"word{n}"], n) for n in (*range(150), *range(100))],
        "tokens ARRAY<STRING>, kind INT",
    )
    predictions_df = labels.TokenClassifier.fit(train_df, "kind").classify(train_df)
    assert predictions_df.where("kind >= 100 AND predicted = kind").count() == 50


def test_histogram_clipping_matches_iterative_mad_clipping_of_raw_prices(
    spark, asking_prices
):
    expected = []
    for model, prices in asking_prices.items():
        inliers, iterations = prices, 0
        while (
            0
            < 4 * (deviations := (inliers - inliers.median()).abs()).median()
            < deviations.max()
        ):
            inliers = inliers[deviations <= 4 * deviations.median()]
            iterations = iterations + 1
        expected.append(
            (
                model,
                len(prices),
                len(inliers),
                int(inliers.min()),
                inliers.median(),
                int(inliers.max()),
                iterations,
            )
        )
    assert max(row[-1] for row in expected) > 1
    assert_rows_equal(
        limits.clipped_price_ranges(make_histogram_df(spark, asking_prices), 4),
        expected,
    )


def test_price_floor_matches_exhaustive_threshold_search(spark, asking_prices):
    expected = []
    for model, prices in asking_prices.items():
        prices = prices[prices.between(1_000, 3_000_000)]
        log_prices = np.log(prices)
        costs = {
            threshold: (
                (log_prices - log_prices.groupby(prices < threshold).transform("mean"))
                ** 2
            ).sum()
            for threshold in sorted(set(prices))[1:]
        }
        if costs:
            floor = min(costs, key=costs.get)
            expected.append((model, len(prices), floor, int((prices < floor).sum())))
    assert_rows_equal(
        limits.accessory_price_floors(make_histogram_df(spark, asking_prices)), expected
    )


def test_count_asking_prices_counts_distinct_listings_regardless_of_verdict(spark):
    rows = [feed_row(context=None, price="5")] * 2 + [feed_row(context="", price="5.0")]
    rows += [
        feed_row(context="업체", price="5"),
        feed_row(price="0"),
        feed_row(title="케이스"),
    ]
    assert_rows_equal(
        limits.count_asking_prices(make_raw_feed(spark, rows)), [("iPhone14", 5, 2)]
    )


def test_segments_are_compact_and_deterministic(offers):
    segments_df = segments.offer_segments(offers)
    segments_pdf = segments_df.toPandas()
    features = pd.concat(
        [
            np.log(segments_pdf[["price", "storage_gb"]]),
            segments_pdf[["battery", "defects"]],
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(segments_pdf.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert sorted(set(segments_pdf.segment)) == list(range(8))
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )
    assert_rows_equal(segments.offer_segments(offers.repartition(5)), segments_df)


def test_identical_offers_form_one_segment(spark):
    assert_rows_equal(
        segments.offer_segments(make_offers(spark, [{}] * 3)).select("segment"),
        [(0,)] * 3,
    )


def distance(a, b):
    storage_doublings = abs(a["storage_gb"].bit_length() - b["storage_gb"].bit_length())
    tag_mismatches = sum(
        (tag in a["feature_list"]) != (tag in b["feature_list"])
        for tag in CONDITION_TAGS
    )
    days_apart = abs((a["offer_date"] - b["offer_date"]).days)
    return (
        days_apart
        + 6 * abs(a["battery"] - b["battery"])
        + 60 * storage_doublings
        + 30 * tag_mismatches
    )


def test_nearest_sold_offers_match_brute_force_search(spark):
    rng = random.Random(6)
    random_offers = [
        {
            "model": rng.choice("ab"),
            "status": rng.choice([0, 1]),
            "storage_gb": rng.choice([64, 128, 128, 1024]),
            "battery": rng.randint(80, 100),
            "feature_list": str(rng.sample(CONDITION_TAGS, rng.choice([0, 0, 1, 5]))),
            "offer_date": date(2024, 1, 1) + timedelta(rng.randrange(200)),
            "price": rng.randrange(200_000, 900_000),
        }
        for _ in range(400)
    ]
    tied_offers = [{"model": "a", "status": status} for status in (0, 1) * 100]
    edge_cases = [
        {"model": "few", "status": 1},
        {"model": "few", "status": 1, "offer_date": date(2011, 1, 1)},
        {"model": "few"},
        {"model": "unsold"},
    ]
    ineligible_offers = [
        {"model": "few", "status": 1, **overrides}
        for overrides in (
            {"battery": 49},
            {"storage_gb": None},
            {"date_precision": "month"},
            {"status": None},
        )
    ]
    offers_df = make_offers(
        spark, random_offers + tied_offers + edge_cases + ineligible_offers
    )
    offers_by_body = {
        row.context: row for row in offers_df.collect()[: -len(ineligible_offers)]
    }

    actual = neighbours.nearest_sold_offers(offers_df).collect()
    expected = []
    for unsold_offer in (row for row in offers_by_body.values() if row.status == 0):
        nearest_distances = sorted(
            distance(unsold_offer, row)
            for row in offers_by_body.values()
            if row.status == 1 and row.model == unsold_offer.model
        )[:5]
        expected += [
            (unsold_offer.context, rank, value)
            for rank, value in enumerate(nearest_distances, 1)
        ]
    assert_rows_equal(
        [(row.context, row.place, row.distance) for row in actual], expected
    )
    assert len({(row.context, row.sold_context) for row in actual}) == len(actual)
    for row in actual:
        unsold_offer, sold_offer = (
            offers_by_body[row.context],
            offers_by_body[row.sold_context],
        )
        assert (
            sold_offer.status,
            sold_offer.model,
            sold_offer.price,
            distance(unsold_offer, sold_offer),
        ) == (1, unsold_offer.model, row.sold_price, row.distance)
