"""Generators for synthetic test tables."""

import random
from datetime import date, datetime, timedelta

from haggle.settings import CATALOG, DEFECT_TAGS, SOURCES
from tests.support import (
    create_data_folder,
    make_failed_fetch,
    feed_row,
    make_offers,
    make_product_fetch,
    make_search_fetch,
)

TITLES = [
    "아이폰14 128GB",
    "아이폰14 128GB",
    "아이폰14",
    "아이폰13 미니 1TB",
    "아이폰13 아이폰14 프로 1",
    "Case 케이스",
    "",
    None,
]


def _generate_feed_rows(rng):
    choice = rng.choice
    dates = [
        f"{date(2024, 1, 31) + timedelta(offset):%Y.%m.%d}"
        for offset in (0, 0, 1, 6, 7, 14, 27, 28, 29, 30, 31, 120)
    ]
    for _ in range(250):
        contact_urls = "".join(
            f" https://chat.example/o/{rng.randrange(60)}"
            for _ in range(choice([0] * 20 + [1, 2]))
        )
        yield feed_row(
            title=choice(TITLES),
            context=choice(
                [
                    "미개봉",
                    "기스 있음 256",
                    "배터리 49%",
                    "배터리 95%",
                    "부품용",
                    "업체",
                ]
            )
            + choice("abcdefgh")
            + contact_urls,
            price=choice(
                ["200000", "500000", "500000", "500001", "3000000", "3000001"]
            ),
            upload_date=choice([*dates, "2024.02.00", "2023.00.00", "2020.02.00"]),
            location=choice([None, " ", "\t서울 중구", "서울", "😊", "ｚ"]),
            status=choice(["0", "0", "1", "1", "2", None]),
            img_url=choice(
                [None, None, None, "/static/none.png", f"{rng.randrange(300)}.jpg"]
            ),
        )


def create_edge_case_data_folder(path):
    """Create a data folder with ties, gaps, nulls, duplicates and boundary values for the rules."""
    rng = random.Random(7)
    choice = rng.choice
    # Timestamps around midnight and around the daylight saving gap in the session time zone.
    timestamps = [
        datetime(2024, 3, 10) + timedelta(days=days, hours=hours, microseconds=micros)
        for days in (-1, 0, 1, 13, 14, 40)
        for hours in (0, 2.5)
        for micros in (-1, 0)
    ]
    product_fetches = [
        choice(
            [
                make_failed_fetch(num, ts),
                *[
                    make_product_fetch(
                        num, ts, choice([1, 500_000, 600_000]), choice([0, 0, 1])
                    )
                ]
                * 3,
            ]
        )
        for num in range(40)
        for ts in (
            timestamps if num == 0 else rng.sample(timestamps, choice([0, 1, 2, 4]))
        )
    ]
    search_fetches = [
        make_search_fetch(
            rng.choices(range(45), k=choice([0, 6])), ts, choice([1, 125, 126])
        )
        for ts in timestamps
    ]
    return create_data_folder(
        path,
        search_terms=[("K", "phone"), ("twin", "phone"), ("unused", "tablet")],
        search_pages=search_fetches + search_fetches[::3],
        product_pages=product_fetches + product_fetches[::3],
        url_queue=[
            (row_id, choice([0, rng.randrange(45)]), "s", choice(["K", "k", "other"]))
            for row_id in range(80)
        ],
        posts=[
            (
                rng.randrange(90),
                choice(TITLES),
                None,
                choice([1, 2]),
                choice([*timestamps, None]),
                None,
                choice([0, 1]),
            )
            for _ in range(70)
        ],
        **{f"feed_{source}": list(_generate_feed_rows(rng)) for source in SOURCES},
    )


def generate_synthetic_offers(spark):
    """Generate offers priced by model, storage, condition and date, including some edge cases.

    The probability of a sale decreases as the price premium increases.
    """
    rng = random.Random(11)
    edge_cases = [
        {"storage_gb": None},
        {"battery": 350},
        {"status": None},
        {"offer_date": None, "date_precision": "unknown"},
    ]
    offers = []
    for i in range(3000):
        model_tier = rng.randrange(8)
        storage_tier = rng.choice([0, 0, 1, 2])
        num_defects = rng.choice([0, 0, 1, 2])
        battery = rng.randint(80, 100)
        days = rng.randrange(547)
        premium = rng.gauss(0, 0.05)
        fair_price = (
            600_000
            * 1.1**model_tier
            * 1.15**storage_tier
            * 0.95**num_defects
            * (battery / 100)
            * 0.9993**days
        )
        base_offer = {
            "context": f"{i:04}{'.' * rng.randrange(5)}",
            "model": CATALOG.models[model_tier],
            "storage_gb": 128 << storage_tier,
            "feature_list": str(list(DEFECT_TAGS[:num_defects])),
            "battery": battery,
            "offer_date": date(2023, 1, 1) + timedelta(days),
            "price": round(fair_price * (1 + premium)),
            "status": int(rng.random() < 0.5 - 4 * premium),
        }
        offers.append(base_offer | (rng.choice(edge_cases) if i % 20 == 0 else {}))
    return make_offers(spark, offers)
