"""Test each exact report against hand-computed results on small synthetic inputs with ties and boundary values."""

from datetime import date, timedelta

import pytest

from haggle.queries import QUERIES
from haggle.schemas import FEED_COLUMNS
from haggle.settings import SOURCES
from tests.support import (
    NOON,
    assert_rows_equal,
    create_data_folder,
    make_failed_fetch,
    feed_row,
    make_product_fetch,
    make_search_fetch,
)

PHONE = "아이폰14 128GB"
NEW = "iPhone14"
OLD = "iPhone13"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
CHAT_URL_PREFIX = "https://chat.example/o/"
TITLES = ["Galaxy galaxy 급처", "GALAXY s2", "pixel", "pixel", "아이폰14 급처"]
CONTACT_TEXTS = [
    f"매입 {CHAT_URL_PREFIX}c",
    f"매입 {CHAT_URL_PREFIX}c",
    f"{CHAT_URL_PREFIX}c {CHAT_URL_PREFIX}b",
    f"{CHAT_URL_PREFIX}b {CHAT_URL_PREFIX}aZ",
    f"{CHAT_URL_PREFIX}ab",
    "업체",
]
CSV_HEADER = ",".join(FEED_COLUMNS)
FEED_CSV = f"{CSV_HEADER}\n,a,500000,2024.07.01\n,known,500000,2024.07.01,,,"


def posting(body, thousands=500, day="2024.01.01", title=PHONE, **changes):
    return feed_row(
        title=title, context=body, price=f"{thousands}000", upload_date=day, **changes
    )


def make_feed_tables(*rows):
    return {
        f"feed_{source}": [row for row in rows if row["source"] == source]
        for source in SOURCES
    }


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def make_post_row(row_id, title):
    return row_id, title, "", 1, NOON, None, 0, None


def single_offer_stats(price):
    """Return the offer count, sold count, and min, max, mean and median price for one unsold offer."""
    return 1, 0, price, price, float(price), float(price)


MARKET_FEEDS = make_feed_tables(
    posting("a 배터리 95%", 400, status="1", location="서울 강남"),
    posting("b 배터리 94%", 600, status="1", source="cafe"),
    posting("c", 450, "2024.01.31", location="부산"),
    posting("d 기스 있음", 300, "2024.01.00", location="부산", source="site"),
    posting("e", 540, "2024.02.01", location=None),
    posting("f 미개봉", 900, "2023.00.00", "아이폰13", location=" ", source="town"),
)
WEEKS = [(2, 500_000.0)] * 7 + [(0, None)] * 23 + [(1, 450_000.0), (2, 495_000.0)]
FOUR_WEEKS = [(2, 500_000.0)] * 28 + [(0, None)] * 2 + [(1, 450_000.0), (2, 495_000.0)]
SEARCH_FETCHES = [
    make_search_fetch([1, 1, 4]),
    make_search_fetch([], noon_plus(hours=1)),
    make_search_fetch([2], noon_plus(hours=12), 125),
]
CRAWL_TABLES = {
    "search_terms": [("k", "phone")],
    "url_queue": [
        (1, 1, "s", "K"),
        (2, 1, "s", "j"),
        (3, 2, "s", "k"),
        (4, 3, "s", "k"),
        (5, 4, "s", "k"),
    ],
    "posts": [
        make_post_row(1, "아이폰14"),
        make_post_row(1, "아이폰14"),
        make_post_row(3, "아이폰14"),
        make_post_row(2, "케이스"),
        make_post_row(9, "아이폰13"),
    ],
    "search_pages": SEARCH_FETCHES * 2,
    "product_pages": [
        make_product_fetch(1, NOON, 500_000),
        make_product_fetch(1, noon_plus(hours=1), 400_000),
        make_failed_fetch(1, noon_plus(hours=2)),
        make_product_fetch(1, noon_plus(hours=3), 400_000),
        make_product_fetch(1, noon_plus(hours=24), 500_000, sold=True),
        make_product_fetch(2, NOON, 200_000),
        make_product_fetch(2, noon_plus(hours=48, microseconds=-1), 200_000),
        make_product_fetch(3, NOON, 300_000),
        *[make_failed_fetch(3, noon_plus(hours=hour)) for hour in (1, 2, 2)],
    ],
}
TWO_WEEK_FETCHES = [
    make_product_fetch(1),
    make_product_fetch(2, NOON, 200_000),
    make_product_fetch(3, noon_plus(days=14), 199_999),
]
REPOST_FEEDS = make_feed_tables(
    posting("a", 500, "2024.01.01", source="town", img_url="p"),
    posting("a", 490, "2024.01.01", source="cafe", img_url="q"),
    posting("a", 480, "2024.01.15", source="town"),
    posting("a", 470, "2024.01.30", source="town"),
    posting("a", 600, "2023.05.00", status="1"),
    posting("b", img_url="q"),
    posting("c", img_url="/static/none"),
    posting("d", img_url="/static/none"),
)
DEMAND_FEEDS = make_feed_tables(
    posting("w", 900, "2024.01.30", f"{PHONE} 삽 니 다"),
    posting("w", 500, "2024.01.31", f"{PHONE} 삽 니 다"),
    posting("x", 1, "2024.02.01", "아이폰14 구해요"),
    posting("y", 200, "2024.01.31", "아이폰14 구해요"),
    posting("a", 500, "2024.01.01"),
    posting("b", 500, "2024.01.31", f"{PHONE} 케이스 포함"),
    posting("c", 501, "2024.01.31", "아이폰14"),
    posting("d", 200, "2024.01.31", f"{PHONE} 필름 증정 케이스"),
    posting("찾고 있어요", title=" "),
    posting("e", title=None),
)

REPORT_CASES = {
    "period_price_stats": (
        MARKET_FEEDS,
        [
            ("day", JANUARY, NEW, 2, 2, 400_000, 600_000, 500_000.0, 500_000.0),
            ("day", date(2024, 1, 31), NEW, *single_offer_stats(450_000)),
            ("day", FEBRUARY, NEW, *single_offer_stats(540_000)),
            ("month", JANUARY, NEW, 4, 2, 300_000, 600_000, 437_500.0, 425_000.0),
            ("month", FEBRUARY, NEW, *single_offer_stats(540_000)),
            ("year", JANUARY, NEW, 5, 2, 300_000, 600_000, 458_000.0, 450_000.0),
            ("year", date(2023, 1, 1), OLD, *single_offer_stats(900_000)),
        ],
    ),
    "price_guide": (
        MARKET_FEEDS,
        [
            (NEW, "128GB", "plain", 4, 437_500.0, 495_000.0, 555_000.0, 500_000.0),
            (NEW, "128GB", "flawed", 1, 300_000.0, 300_000.0, 300_000.0, None),
            (NEW, "128GB", "all", 5, 400_000.0, 450_000.0, 540_000.0, 500_000.0),
            (NEW, "all", "all", 5, 400_000.0, 450_000.0, 540_000.0, 500_000.0),
            (OLD, "unknown", "sealed", 1, 900_000.0, 900_000.0, 900_000.0, None),
            (OLD, "unknown", "all", 1, 900_000.0, 900_000.0, 900_000.0, None),
            (OLD, "all", "all", 1, 900_000.0, 900_000.0, 900_000.0, None),
            ("all", "all", "all", 6, 412_500.0, 495_000.0, 585_000.0, 500_000.0),
        ],
    ),
    "tag_price_effects": (
        MARKET_FEEDS,
        [(NEW, "기스", 1, 300 / 425, (1450 / 425 + 1) / 4)],
    ),
    "battery_price_bands": (
        MARKET_FEEDS,
        [
            (NEW, "95-100", 1, 0.2, 400_000.0, 1.0),
            (NEW, "90-94", 1, 0.2, 600_000.0, 1.5),
            (NEW, "unknown", 3, 0.6, 450_000.0, 1.125),
        ],
    ),
    "regional_prices": (
        MARKET_FEEDS,
        [
            ("서울", 2, 1000 / 900, NEW),
            ("부산", 2, 750 / 900, NEW),
            ("-", 2, 1440 / 1350, OLD),
        ],
    ),
    "marketplace_price_gaps": (
        make_feed_tables(
            posting("a", 300),
            posting("b", 500),
            posting("c", 400, source="cafe"),
            posting("d", 800, source="town"),
        ),
        [(NEW, 128, 4, 400_000.0, 400_000.0, None, 800_000.0, "app", 2.0)],
    ),
    "moving_price_trend": (
        MARKET_FEEDS,
        [(NEW, JANUARY + timedelta(n), *WEEKS[n], *FOUR_WEEKS[n]) for n in range(32)],
    ),
    "price_index": (
        MARKET_FEEDS,
        [
            (NEW, JANUARY, 0, 1.0, 100.0),
            (NEW, FEBRUARY, 1, 1620 / 1450, 162_000 / 1450),
        ],
    ),
    "sell_through": (
        MARKET_FEEDS,
        [
            (NEW, 1, 2, 0, 0.0),
            (NEW, 2, 1, 1, 1.0),
            (NEW, 3, 1, 0, 0.0),
            (NEW, 4, 1, 1, 1.0),
        ],
    ),
    "frequent_tag_sets": (
        make_feed_tables(
            posting("기스 있음", 300, title="아이폰14"),
            *[posting("x" * size, title="아이폰14") for size in range(1, 200)],
        ),
        [("iPhone14,기스", 2, 1, 0.005, 300_000.0)],
    ),
    "comparable_sales": (
        MARKET_FEEDS,
        [
            (PHONE, "c", NEW, date(2024, 1, 31), 450_000, 2, 500_000.0, 0.9),
            (PHONE, "e", NEW, FEBRUARY, 540_000, 0, None, None),
        ],
    ),
    "bargain_offers": (
        make_feed_tables(
            *map(posting, "bacdef", [400, 400, 500, 600, 700, 800]),
            posting("g", 300, status="1"),
        ),
        [
            (NEW, JANUARY, rank, PHONE, body, 400_000, 500_000.0, 100_000.0)
            for rank, body in [(1, "a"), (2, "b")]
        ],
    ),
    "price_outliers": (
        make_feed_tables(
            *map(posting, "abcde", [400, 500, 600, 700, 1000]),
            *[
                posting(body, price, title="아이폰14")
                for body, price in zip("abcde", [400, 500, 600, 700, 1001])
            ],
        ),
        [("아이폰14", "e", NEW, None, 1_001_000, 200_000.0, 1_000_000.0, "high")],
    ),
    "cleaning_funnel": (
        make_feed_tables(
            *[
                posting(None, day="x"),
                posting("", 1),
                posting("매입", 1),
                posting("a", 3001),
                posting("a", 3000),
            ],
            *[
                posting("a", 200, source="town", file_name="t"),
                posting("a", title=None, source="town", file_name="t"),
            ],
        ),
        [
            ("app", "iphone14_app.csv", 5, 1, 1, 1, 1, 1, 1, 1),
            ("town", "t", 2, 0, 0, 0, 0, 2, 2, 1),
            ("all", "all", 7, 1, 1, 1, 1, 3, 2, 1),
        ],
    ),
    "feed_profile": (
        make_feed_tables(
            *[
                feed_row(**dict.fromkeys(FEED_COLUMNS, value))
                for value in ["b", "b", "a", "a", "", " ", "😊가", None]
            ]
        ),
        [("app", name, 8, 1, 2, 5, 2, "a", 2) for name in FEED_COLUMNS]
        + [
            (source, name, 0, 0, 0, 0, None, None, 0)
            for source in SOURCES[1:]
            for name in FEED_COLUMNS
        ],
    ),
    "catalog_gaps": (
        make_feed_tables(*[posting("a", title=title) for title in TITLES]),
        [(1, "galaxy", 2, 0), (2, "pixel", 1, 0), (3, "s2", 1, 0)],
    ),
    "doubtful_attributes": (
        make_feed_tables(
            *map(posting, ["배터리 49%", "배터리 50%", "256"]),
            *[
                posting("1 Tb", title="아이폰14"),
                posting("1년", title="아이폰13 아이폰14"),
            ],
        ),
        [
            (PHONE, "배터리 49%", "battery_range", NEW, 128, 49),
            (PHONE, "256", "storage_conflict", NEW, 128, -1),
            ("아이폰13 아이폰14", "1년", "storage_unit", NEW, 1024, -1),
            ("아이폰13 아이폰14", "1년", "two_families", NEW, 1024, -1),
        ],
    ),
    "condition_agreement": (
        make_feed_tables(
            *[
                posting(body, condition="새것")
                for body in ["미개봉 부품용", "미개봉 부품용", "부품용 기스 있음", ""]
            ],
            *[posting("a", condition=""), posting("a")],
        ),
        [("새것", "sealed", 1, 0.5), ("새것", "parts", 1, 0.5), ("-", "plain", 2, 1.0)],
    ),
    "extraction_rejects": (
        CRAWL_TABLES,
        [
            (4, 3, "no_article", noon_plus(hours=2), NOON, 2),
            (5, 4, "no_page", None, None, 0),
        ],
    ),
    "crawl_coverage": (
        CRAWL_TABLES,
        [("k", 0, 123, 3, 1, 4, 3, 125, True)]
        + [("k", 500_000 * n, 125, 0, 0, 0, 0, None, False) for n in range(1, 6)],
    ),
    "queue_audit": (
        CRAWL_TABLES,
        [
            ("k", "doubled", 1, 1, 2),
            ("k", "posted", 1, 1, 1),
            ("j", "posted", 1, 1, 1),
            ("k", "waiting", 1, 1, 0),
            ("k", "unfetched", 1, 1, 0),
            ("-", "orphan", 1, 0, 1),
        ],
    ),
    "keyword_yield": (CRAWL_TABLES, [("k", NEW, 2, 1), ("j", "None", 1, 0)]),
    "fetch_latency": (
        CRAWL_TABLES,
        [
            (NOON.date(), 2, 1, 0.0, 0),
            (noon_plus(days=1).date(), 1, 1, 129_599.0, 129_599),
        ],
    ),
    "listing_history": (
        CRAWL_TABLES,
        [
            (1, 1, 500_000, 0, NOON, noon_plus(hours=1), 1),
            (1, 2, 400_000, 0, noon_plus(hours=1), noon_plus(hours=24), 2),
            (1, 3, 500_000, 1, noon_plus(hours=24), None, 1),
            (2, 1, 200_000, 0, NOON, None, 2),
            (3, 1, 300_000, 0, NOON, None, 1),
        ],
    ),
    "daily_stock": (
        {"product_pages": TWO_WEEK_FETCHES},
        [(noon_plus(days=day).date(), NEW, 2, 200_000, 500_000.0) for day in range(14)],
    ),
    "time_to_sale": (CRAWL_TABLES, [(NEW, 0, 3, 0, 1, 1.0), (NEW, 1, 2, 1, 1, 0.5)]),
    "cross_posted_listings": (
        REPOST_FEEDS,
        [(PHONE, "a", "app,cafe,town", 5, 470_000, 600_000, True, "cafe")],
    ),
    "repost_episodes": (
        REPOST_FEEDS,
        [(PHONE, "a", JANUARY, date(2024, 1, 15), 2, 490_000, 480_000)],
    ),
    "repost_clusters": (REPOST_FEEDS, [(PHONE, "a", "p", 2), (PHONE, "b", "p", 2)]),
    "dealer_networks": (
        make_feed_tables(*map(posting, CONTACT_TEXTS)),
        [(f"{CHAT_URL_PREFIX}a", 3, 1, 2)],
    ),
    "audit_feed_deliveries": (
        make_feed_tables(posting("known", title=None))
        | {
            "feed_files": [
                *[(f"{name}_site.csv", NOON, FEED_CSV) for name in "ba"],
                (
                    "c_app.csv",
                    noon_plus(days=1),
                    f"{CSV_HEADER}\n,a,500000,2024.07.01,,,,\n,b,1,2024.07.01,,,",
                ),
                (
                    "d_town.csv",
                    NOON,
                    ",".join(f'"{name}"' for name in reversed(FEED_COLUMNS)),
                ),
                ("e_town.csv", NOON, ""),
            ]
        },
        [
            ("a_site.csv", "site", "expected", 2, 1, 0, 2, 1, None),
            ("b_site.csv", "site", "expected", 2, 1, 0, 2, 0, "a_site.csv"),
            ("c_app.csv", "app", "different", 2, 0, 1, 1, 0, None),
            ("d_town.csv", "town", "reordered", 0, 0, 0, 0, 0, None),
            ("e_town.csv", "town", "missing", 0, 0, 0, 0, 0, None),
        ],
    ),
    "listing_intent": (
        DEMAND_FEEDS,
        [
            (f"{PHONE} 삽 니 다", "w", "wanted", NEW, True),
            ("아이폰14 구해요", "x", "wanted", NEW, False),
            ("아이폰14 구해요", "y", "wanted", NEW, True),
            (PHONE, "a", "sale", NEW, True),
            (f"{PHONE} 케이스 포함", "b", "sale", NEW, True),
            ("아이폰14", "c", "sale", NEW, True),
            (f"{PHONE} 필름 증정 케이스", "d", "accessory", NEW, True),
            (" ", "찾고 있어요", "wanted", None, False),
            (None, "e", "unknown", None, False),
        ],
    ),
    "match_wanted_ads": (
        DEMAND_FEEDS,
        [
            (
                f"{PHONE} 삽 니 다",
                "w",
                NEW,
                128,
                date(2024, 1, 31),
                500_000,
                2,
                f"{PHONE} 케이스 포함",
                "b",
                500_000,
            ),
            (
                "아이폰14 구해요",
                "x",
                NEW,
                None,
                FEBRUARY,
                None,
                2,
                f"{PHONE} 케이스 포함",
                "b",
                500_000,
            ),
            (
                "아이폰14 구해요",
                "y",
                NEW,
                None,
                date(2024, 1, 31),
                200_000,
                0,
                None,
                None,
                None,
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_ahead):
    folder = tmp_path_factory.mktemp("by_hand")
    return start_ahead(
        lambda name: QUERIES[name](
            spark, create_data_folder(folder / name, **REPORT_CASES[name][0])
        ).collect()
    )


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_matches_hand_computed_result(results, name):
    assert_rows_equal(results[(name,)].result(), REPORT_CASES[name][1])
