"""Tests for lenient re-parsing of prices, dates and attributes."""

import unicodedata

from pyspark.sql import functions as F

from haggle.learning.pricing import PriceModel
from haggle.operators import repair
from haggle.operators.enrichment import OFFER_COLUMNS
from haggle.reports.inputs import materialize_offers
from tests.support import assert_rows_equal, feed_row, make_offers, make_raw_feed


def test_repair_values_normalizes_only_recognized_formats(spark):
    cases = {
        "price": dict.fromkeys(
            ["85만", "85 만원", "850,000원", "８５００００", "8.5e5", "850000.0"],
            "850000",
        )
        | {
            "85.55만": "855500",
            "-850000": "-850000",
            "9" * 30: "9" * 30,
            "가격 제안": "가격 제안",
            None: None,
        },
        "upload_date": dict.fromkeys(
            ["2024-03-05", "24.3.5", " 2024.03.05", "2024. 3. 5."], "2024.03.05"
        )
        | {"2024.03.00": "2024.03.00", "1999.03.05": "1999.03.05", "3일 전": "3일 전"},
        "status": {"True": "1", "false": "0", "예약중": "예약중"},
    }
    for column, expected in cases.items():
        repaired_df = repair.repair_values(
            make_raw_feed(
                spark, [feed_row(**{column: raw_value}) for raw_value in expected]
            )
        )
        assert [row[column] for row in repaired_df.collect()] == list(expected.values())


def test_recovers_only_rows_rejected_for_formatting(spark):
    unrecoverable_rows = [
        feed_row(price="5만"),
        feed_row(price="85만", context="매입"),
        feed_row(upload_date="24-2-30"),
    ]
    unrecoverable_rows += [
        feed_row(upload_date=ambiguous_date)
        for ambiguous_date in ("03/05/24", "11/05/24", "31-5-00")
    ]
    raw_df = make_raw_feed(
        spark,
        [
            feed_row(),
            feed_row(price="85만"),
            feed_row(upload_date="24-3-5"),
            *unrecoverable_rows,
        ],
    )
    assert_rows_equal(
        repair.recover_rejected_rows(raw_df).select("price", "dropped_as"),
        [(850_000, "bad_price"), (800_000, "bad_date")],
    )


def test_attribute_extraction_respects_units(spark):
    cases = {
        ("아이폰 14  프로", "1년 사용, 128GB\n배터리 사이클 87번"): (
            "iPhone14Pro",
            128,
            -1,
        ),
        ("아이폰14256GB", "배터리 87 256기가"): ("iPhone14", 256, 87),
        ("아이폰14 1 TB", "배터리 79% 였다가 배터리 갈아서 １００%"): (
            "iPhone14",
            1024,
            100,
        ),
        ("아이폰14", "64,000원 주고 산 보조배터리 80%\nhttps://chat.example/o/a512b"): (
            "iPhone14",
            None,
            -1,
        ),
        ("아이폰14 512", unicodedata.normalize("NFD", "베터리 최대 성능은 지금 91%")): (
            "iPhone14",
            512,
            91,
        ),
    }
    reextracted_df = repair.reextract_attributes(
        make_offers(spark, [{"title": title, "context": body} for title, body in cases])
    )
    assert [row[-3:] for row in reextracted_df.collect()] == list(cases.values())


def test_corrected_attributes_reduce_price_prediction_error(spark, data_dir):
    offers_df = materialize_offers(spark, data_dir, *OFFER_COLUMNS)
    corrected_columns = {
        name: F.col(f"likely_{name}") for name in ("model", "storage_gb", "battery")
    }
    corrections_df = repair.find_attribute_corrections(offers_df)

    def compute_mae_on_corrected_rows(features_df):
        predictions_df = PriceModel.fit(features_df).predict(
            features_df.join(corrections_df, ["title", "context"], "left_semi")
        )
        return predictions_df.agg(
            F.avg(F.abs(F.col("price") - F.col("predicted_price")))
        ).first()[0]

    assert compute_mae_on_corrected_rows(
        repair.reextract_attributes(offers_df).withColumns(corrected_columns)
    ) < 0.9 * compute_mae_on_corrected_rows(offers_df)
