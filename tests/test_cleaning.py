"""Test type casting, validation and deduplication of feed rows."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haggle.functions import casts
from haggle.functions.text import fingerprint
from haggle.operators import cleaning
from haggle.schemas import FEED_COLUMNS
from haggle.settings import CleaningRules
from tests.support import assert_rows_equal, evaluate, feed_row, make_raw_feed


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(configured, request):
    configured({"spark.sql.ansi.enabled": request.param})


def test_integer_parsing_allows_only_signs_whitespace_and_decimals(
    spark, either_ansi_mode
):
    valid_cases = {
        " 850000 ": 850_000,
        "\t+7\n": 7,
        "850000.9": 850_000,
        "-1.5": -1,
        "007": 7,
        "2147483647.9": 2**31 - 1,
    }
    invalid_inputs = [
        "850,000",
        "85만",
        "8.5e5",
        "True",
        "2147483648",
        "８５",
        "1 2",
        "1.2.3",
        "-",
        "",
        None,
    ]
    assert evaluate(
        spark, casts.parse_int_lenient("text"), [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_partial_dates_use_reversible_sentinel_years(spark, either_ansi_mode):
    cases = {
        "2024.03.20": ("2024-03-20", "day", date(2024, 3, 20)),
        "2023.10.00": ("1023-10-01", "month", date(2023, 10, 1)),
        "2023.00.00": ("0023-01-01", "year", date(2023, 1, 1)),
        "2022.00.00": ("0023-01-01", "year", date(2023, 1, 1)),
        "2023.00.15": ("1023-01-15", "month", date(2023, 1, 1)),
        "2020.05.00": ("1010-05-01", "unknown", None),
        "2005.03.20": ("1015-03-10", "unknown", None),
    }
    invalid_inputs = [
        "2023.02.30",
        "2023-05-07",
        "2023.5.7",
        " 2023.05.07",
        "2023.05.07\n",
        "2023.05.07.",
        "",
        None,
    ]
    encoded_date = casts.parse_feed_date(F.col("text"))
    parsed = F.struct(
        encoded_date.cast("string"),
        casts.date_precision(encoded_date),
        casts.unmarked_date(encoded_date),
    )
    assert evaluate(spark, parsed, [*cases, *invalid_inputs]) == [
        *cases.values(),
        *[(None, "unknown", None)] * len(invalid_inputs),
    ]


def test_validation_reports_first_failed_rule(spark):
    cases = [
        ("bad_date", feed_row(upload_date="어제", context=None, price="1")),
        ("no_body", feed_row(context="", price="1")),
        *[
            ("dealer", feed_row(context=f"{word} 아님", price="1"))
            for word in ("업체", "매입", "최저가", "최고가")
        ],
        *[
            ("bad_price", feed_row(price=price))
            for price in ("199999", "3000001", "나눔", None)
        ],
        *[("kept", feed_row(price=price)) for price in ("200000", "3000000")],
        ("kept", feed_row(title="최저가", status="True")),
    ]
    validated_df = cleaning.validate_rows(
        cleaning.cast_feed_columns(make_raw_feed(spark, [row for _, row in cases]))
    )
    assert [row.verdict for row in validated_df.collect()] == [
        verdict for verdict, _ in cases
    ]


def test_accepts_custom_cleaning_rules(spark):
    raw_df = make_raw_feed(spark, [feed_row(context="업체", price="5"), feed_row()])
    valid_df = cleaning.get_valid_rows(
        raw_df, CleaningRules(dealer_words=(), min_price=1, max_price=10)
    )
    assert_rows_equal(valid_df.select("context"), [("업체",)])


def test_quarantine_preserves_raw_values(spark):
    raw_df = make_raw_feed(spark, [feed_row(price="85만", location=""), feed_row()])
    assert_rows_equal(
        cleaning.get_quarantined_rows(raw_df).select("price", "location", "verdict"),
        [("85만", "", "bad_price")],
    )


def test_deduplication_keeps_latest_valid_posting(spark):
    rows = [
        feed_row(context="a", upload_date="2024.03.01", price="700000"),
        feed_row(context="a", upload_date="2024.03.02", price="900000", source="town"),
        feed_row(context="a", upload_date="2024.03.02", price="950000"),
        feed_row(context="a", upload_date="2024.03.03", price="100000"),
        feed_row(context="a", upload_date="2024.04.00"),
        feed_row(context="a "),
        feed_row(context="b", title=None, status=None),
        feed_row(context="b", title="", status="1"),
    ]
    cleaned_df = cleaning.clean(make_raw_feed(spark, rows)).select(
        "context", "price", "source", "status"
    )
    assert_rows_equal(
        cleaned_df,
        [
            ("a", 900_000, "town", 0),
            ("a ", 800_000, "app", 0),
            ("b", 800_000, "app", 1),
        ],
    )


_POSTINGS = st.builds(
    feed_row,
    title=st.sampled_from(["x", "", None]),
    context=st.sampled_from("ab"),
    price=st.sampled_from(["300000", "400000"]),
    status=st.sampled_from(["0", "1", None]),
    location=st.sampled_from(["가", "😊", "ｚ", None]),
    img_url=st.sampled_from(["1.jpg", None]),
)


@given(st.lists(_POSTINGS, min_size=10, max_size=40))
def test_deduplication_is_idempotent_and_order_independent(spark, rows):
    cleaned_df = cleaning.clean(make_raw_feed(spark, rows))
    assert_rows_equal(cleaning.deduplicate_postings(cleaned_df), cleaned_df)
    assert_rows_equal(
        cleaning.clean(make_raw_feed(spark, rows[::-1]).repartition(3)), cleaned_df
    )


def test_unions_feeds_by_name_or_position(spark):
    feed_df = make_raw_feed(spark, [feed_row()]).select(*FEED_COLUMNS, "condition")
    reordered_df = feed_df.select(*reversed(FEED_COLUMNS))
    renamed_df = feed_df.drop("condition").toDF(*"abcdefg")
    expected = [
        (source, *[feed_row()[name] for name in FEED_COLUMNS])
        for source in ("app", "cafe")
    ]
    assert_rows_equal(
        cleaning.union_feeds({"app": feed_df, "cafe": reordered_df}), expected
    )
    assert_rows_equal(
        cleaning.union_feeds({"app": feed_df, "cafe": renamed_df}, by_position=True),
        expected,
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("", "ab"),
        ("a:", "b"),
        ("a", ":b"),
        (None, None),
    ]
    assert len(
        set(evaluate(spark, F.hex(fingerprint("a", "b")), pairs, "a STRING, b STRING"))
    ) == len(pairs)
