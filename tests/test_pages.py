"""Tests for parsing search and product pages. The malformed HTML is synthetic."""

import time
from datetime import datetime
from urllib.parse import quote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haggle.functions import page_text
from haggle.functions.markup import extract_item_links, extract_product_parts
from haggle.operators import extraction
from haggle.settings import SITE
from tests.support import (
    NOON,
    assert_rows_equal,
    evaluate,
    make_failed_fetch,
    make_dataframe,
    make_product_fetch,
    make_product_html,
)

PRODUCT_URL = f"{SITE.product_prefix}7"


def parts(spark, pages, field):
    return evaluate(
        spark, extract_product_parts(F.lit(PRODUCT_URL), "text")[field], pages
    )


@given(st.lists(st.text(), max_size=30))
def test_queries_are_url_encoded_as_path_segments(spark, generated_queries):
    queries = ["".join(map(chr, range(128))), "%7E", "아이폰 14+", *generated_queries]
    assert evaluate(spark, page_text.encode_path_segment("text"), queries) == [
        quote(text, safe="") for text in queries
    ]


def test_extracts_listing_numbers_from_links_and_urls(spark):
    links = {
        "/product/007": 7,
        f"/product/{2**63 - 1}": 2**63 - 1,
        f"/product/{2**63}": None,
    }
    links |= dict.fromkeys(
        [
            "/product/1?x",
            "/product/-1",
            "/product/１",
            "/product/1\n",
            "/product/",
            "",
            None,
        ]
    )
    assert evaluate(
        spark, page_text.extract_listing_number_from_link("text"), links
    ) == list(links.values())
    urls = {PRODUCT_URL: 7} | dict.fromkeys(
        [
            f"{PRODUCT_URL}?from=share",
            f"{SITE.product_prefix}007",
            PRODUCT_URL.replace("market", "mirror"),
        ]
    )
    assert evaluate(
        spark, page_text.extract_listing_number_from_url(F.col("text")), urls
    ) == list(urls.values())


def test_extracts_visible_text(spark):
    cases = {
        "<article>a<b>b</b>  c\n d<br>e<p></p><p>f<p>g</article>": "ab c d\ne\nf\ng",
        "<article>&lt;p&gt;&nbsp;&#xAC00;&#10;&amp;amp; 1 < 2</article>": "<p> 가 &amp; 1 < 2",
        "<article>a<!-- </article> -->b<script>'</article>'</script>c<STYLE>p{}</style >d</article>": "abcd",
        "<article>\N{IDEOGRAPHIC SPACE}a </article>": "\N{IDEOGRAPHIC SPACE}a",
        "<article>a<article>b</article>c</article><article>d</article>": "a\nb\nc",
        "<article><p>a<p>b</p>c</p>d</article>": "a\nb\nc\nd",
        "<main><article>a</span></main>b": "a",
        "<article><span><div>a</span>b</article>": "a\nb",
        '<article>cut <a href="/of': "cut",
        "<article>cut <!-- off": "cut",
        "<article></article>": "",
        "<p>none</p>": None,
        None: None,
    }
    assert parts(spark, cases, "article_text") == list(cases.values())


def test_image_urls_are_resolved_against_page_url(spark):
    cases = {
        '<img src="/a.jpg?w=1&amp;q=2&copy=3">': "https://market.example/a.jpg?w=1&q=2&copy=3",
        "<IMG SRC='//img.example/a.jpg' />": "https://img.example/a.jpg",
        "<img src=a.jpg><img src=b.jpg>": "https://market.example/product/a.jpg",
        '<img src="//[broken">': "//[broken",
        '<img data-src="/a.jpg">': None,
    }
    pages = [make_product_html(gallery=gallery) for gallery in cases]
    assert parts(spark, pages, "img_url") == list(cases.values())
    assert all(parts(spark, pages, "has_image"))
    pages_without_gallery_image = [
        '<div class="col-span-12"><img></div>',
        '<div class="col-span-1"></div><img>',
    ]
    assert parts(spark, pages_without_gallery_image, "has_image") == [False, False]


_MARKUP_STRATEGY = st.sampled_from(
    [
        *"<>/\"'=& ",
        "<!--",
        "-->",
        "<script>",
        "<h1>",
        "<article>",
        "</div>",
        "<div class=col-span-1>",
    ]
)


@given(
    st.lists(
        st.lists(_MARKUP_STRATEGY | st.text(max_size=2), max_size=20).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_parser_tolerates_malformed_markup(spark, pages):
    pathological_pages = [
        "<a " * 50_000,
        "<div>" * 50_000,
        "<!--" * 50_000,
        "<article>&#" + "9" * 5_000 + ";",
    ]
    parsed_col = F.struct(
        extract_item_links("text"), extract_product_parts(F.lit(PRODUCT_URL), "text")
    )
    assert len(evaluate(spark, parsed_col, pages + pathological_pages)) == len(
        pages + pathological_pages
    )


def test_valid_page_is_parsed_into_typed_snapshot(spark):
    article = "<p>배터리 91%</p><h3>거래희망지역</h3><span>서울</span><div>거래희망지역 밖은 택배</div>"
    pages_df = make_dataframe(
        spark,
        [make_product_fetch(7, price=1_250_000, sold=True, article=article)],
        "product_pages",
    )
    expected_post = (
        "아이폰14",
        "배터리 91%\n",
        1_250_000,
        datetime(2024, 3, 15, 12),
        "\n서울\n",
        1,
        "https://market.example/1.jpg",
    )
    assert_rows_equal(
        extraction.parse_snapshots(pages_df),
        [(PRODUCT_URL, NOON, 7, "ok", *expected_post, "3일 전")],
    )


def test_invalid_page_gets_first_matching_verdict_and_null_fields(spark):
    cases = [
        ("no_article", None),
        ("bad_header", "<h1>a</h1><article></article>"),
        ("bad_header", make_product_html(meta="", price="나눔")),
        ("bad_price", make_product_html(price="무료나눔", gallery="")),
        ("bad_price", make_product_html(price="9,999,999,999원")),
        ("no_image", make_product_html(gallery="", meta="일주일 전 · 조회")),
        ("bad_age", make_product_html(meta="일주일 전 · 조회")),
        ("bad_age", make_product_html(meta="12345일 전 · 조회")),
    ]
    snapshots_df = extraction.parse_snapshots(
        make_dataframe(
            spark, [(PRODUCT_URL, html, NOON) for _, html in cases], "product_pages"
        )
    )
    assert [row[3:] for row in snapshots_df.collect()] == [
        (verdict, *[None] * 8) for verdict, _ in cases
    ]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Seoul"])
def test_relative_dates_use_wall_clock_fetch_time(spark, configured, zone):
    configured({"spark.sql.session.timeZone": zone})
    cases = {
        "10일 전 · 조회 12 · 찜 0": (datetime(2024, 3, 8, 12), "2024.03.08"),
        "5시간 전 · 조회": (NOON, "2024.03.18"),
        "3주 전 · 조회": (NOON, "2024.02.00"),
        "3달 전 · 조회": (NOON, "2023.12.00"),
        "2년 전 · 조회": (NOON, "2022.00.00"),
        "100달 전 · 조회": (NOON, "2024.03.18"),
        "2024.03.15 · 조회": (datetime(2024, 3, 15), "2024.03.15"),
        "2024-03-15 · 조회": (datetime(2024, 3, 15), "2024.03.15"),
        "2024-03.15 · 조회": (None, None),
        "2024.03.15": (None, None),
        "3일 전": (None, None),
        "어제 · 조회": (None, None),
    }
    age = page_text.extract_age_text("meta")
    fetched_at = F.col("fetched_at")
    dates_col = F.struct(
        page_text.parse_posted_at(age, fetched_at),
        page_text.format_age_as_feed_date(age, fetched_at),
    )
    fetches = [(meta, NOON) for meta in cases]
    assert evaluate(
        spark, dates_col, fetches, "meta STRING, fetched_at TIMESTAMP_NTZ"
    ) == list(cases.values())


def test_queue_rows_are_accepted_or_rejected_based_on_latest_fetch(spark):
    next_day = NOON.replace(day=19)
    queue_df = make_dataframe(
        spark,
        [(row_id, num, "s", "k") for row_id, num in enumerate([1, 1, 2, 3])],
        "url_queue",
    )
    fetches = [
        make_failed_fetch(1),
        make_product_fetch(1, next_day),
        make_product_fetch(1, next_day),
        make_product_fetch(2),
        make_failed_fetch(2, next_day),
    ]
    outcomes_df = extraction.extract(
        queue_df, make_dataframe(spark, fetches, "product_pages")
    )
    assert_rows_equal(
        extraction.get_accepted_posts(outcomes_df).select("id"), [(0,), (1,)]
    )
    assert_rows_equal(
        extraction.get_rejected_rows(outcomes_df),
        [(2, 2, "no_article", next_day, NOON), (3, 3, "no_page", None, None)],
    )


def test_superseded_and_unqueued_fetches_are_not_parsed(spark, monkeypatch):
    parser_inputs = []
    original_read = extraction.read_page_parts
    monkeypatch.setattr(
        extraction,
        "read_page_parts",
        lambda pages_df, site: parser_inputs.append(pages_df)
        or original_read(pages_df, site),
    )
    fetches = [
        make_product_fetch(num, NOON.replace(day=day))
        for num in (1, 2)
        for day in range(1, 9)
    ]
    outcomes_df = extraction.extract(
        make_dataframe(spark, [(7, 1, "s", "k")], "url_queue"),
        make_dataframe(spark, fetches, "product_pages"),
    )
    assert_rows_equal(
        outcomes_df.select("id", "fetched_at"), [(7, NOON.replace(day=8))]
    )
    assert_rows_equal(
        [row for pages_df in parser_inputs for row in pages_df.collect()], [fetches[7]]
    )


def test_list_items_close_at_next_sibling_and_deep_nesting_parses_in_linear_time(spark):
    grid = '<main><div class="w-full text"><ul class="grid">'
    pages = [
        f'{grid}<li><p>ad<li><a href="1">',
        f'{grid}<li><ul><li><a href="1"></ul><li><a href="2">',
        f'{grid}<li>{"<b>" * 100_000}{"</i>" * 100_000}<a href="1">',
    ]
    start_time = time.monotonic()
    assert evaluate(spark, extract_item_links("text"), pages) == [
        [None, "1"],
        ["1", "1", "2"],
        ["1"],
    ]
    assert time.monotonic() - start_time < 30
