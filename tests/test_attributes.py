"""Example-based and property-based tests for extracting attributes from listing text."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haggle.functions import attributes
from haggle.operators.enrichment import ATTRIBUTE_COLUMNS, enrich, with_attributes
from haggle.settings import (
    CATALOG,
    CONDITION_TAGS,
    DEFECT_TAGS,
    IPHONE_15,
    Catalog,
    Family,
)
from tests.support import NOON, evaluate, make_dataframe

TITLE_AND_BODY_SCHEMA = "title STRING, context STRING"

EXPECTED_MODELS = {
    "iPhone14": {
        "아이폰14 128GB": "iPhone14",
        "IPHONE 14 plus": "iPhone14Plus",
        "아이폰 14 프로 256": "iPhone14Pro",
        "아이폰14프로 Max": "iPhone14ProMax",
        "아이폰\N{NO-BREAK SPACE}14\N{IDEOGRAPHIC SPACE}프로": "iPhone14Pro",
        "아이폰 14  프로": "iPhone14",
        "아이폰14프로, 아이폰14 일괄": "iPhone14",
        "아이폰 140": "iPhone14",
        "갤럭시 S23": "None",
        None: "None",
    },
    "iPhone13": {
        "아이폰13 미니": "iPhone13Mini",
        "iphone13 64": "iPhone13",
        "iPhone 13 Pro": "iPhone13Pro",
        "아이폰13프로맥스": "iPhone13ProMax",
        "아이폰13 플러스": "None",
    },
    "iPhone15": {"아이폰15 프로 맥스": "iPhone15ProMax", "아이폰14": "None"},
}


@pytest.mark.parametrize("family", EXPECTED_MODELS)
def test_model_label_uses_first_matching_rule(spark, family):
    label = attributes.model_label("text", CATALOG.with_family(IPHONE_15).only(family))
    assert evaluate(spark, label, EXPECTED_MODELS[family]) == list(
        EXPECTED_MODELS[family].values()
    )


def test_catalog_order_takes_precedence_over_title_position(spark):
    assert evaluate(
        spark, attributes.model_name("text"), ["아이폰13 팔고 아이폰14 프로 삽니다"]
    ) == ["iPhone14Pro"]


def test_storage_uses_first_standalone_size_and_prefers_title(spark):
    cases = {
        ("아이폰14 256GB", "128기가"): 256,
        ("아이폰14", "512 또는 64"): 512,
        ("아이폰14 1TB", None): 1024,
        ("아이폰14", "1년 사용 128GB"): 1024,
        ("아이폰14 1024GB", ""): None,
        ("아이폰14128GB", None): None,
        ("２128", "64９"): None,
        ("𝟐128", "64𝟗 😊512"): 512,
        ("끝이 12", "8 시작"): None,
        (None, "64"): 64,
    }
    assert evaluate(
        spark, attributes.storage_gb("title", "context"), cases, TITLE_AND_BODY_SCHEMA
    ) == list(cases.values())


def test_tags_are_rendered_in_rule_order(spark):
    cases = {
        (
            "128",
            "미개봉 기스 있음 부품용 애케플 포함",
        ): "['128GB', '미개봉', '애플케어플러스']",
        ("", "부품용\n찍힘 존재\n기스 약간 정도"): "['기스', '찍힘', '부품용']",
        (
            "",
            "파손 있음\n흠집 있음\n잔상 있음\n깨짐 있음",
        ): "['깨짐', '잔상', '흠집', '파손']",
        ("", "기스 없음"): "[]",
        ("", "기스 없고 찍힘 있음"): "['기스', '찍힘']",
        ("", "미개봉 아님"): "['미개봉']",
        ("", "기스abcdefghij있음"): "['기스']",
        ("", "기스abcdefghijk있음"): "[]",
        ("", f"기스{'😊' * 10}있음"): "['기스']",
        ("", "기스\n있음"): "[]",
        ("", "기스\r있음"): "['기스']",
        ("", "애캐플abcdefghijklmno까지"): "['애플케어플러스']",
        ("", "케어abcdefghijklmnop까지"): "[]",
        ("미개봉", None): "[]",
    }
    rendered_tags = attributes.render_tags(
        attributes.feature_tags(attributes.storage_gb("title", "context"), "context")
    )
    assert evaluate(spark, rendered_tags, cases, TITLE_AND_BODY_SCHEMA) == list(
        cases.values()
    )


def test_battery_health(spark):
    cases = {
        "배터리 효율 87%": 87,
        "배터리 100퍼센트": 100,
        "배터리 92": 92,
        "미개봉 배터리 80%": 100,
        "배터리 85% 배터리 교체후 99%": 99,
        "배터리 85%\n배터리 99%": 85,
        "배터리 70\n배터리 99%": 99,
        "배터리 70\n%\n배터리 99%": 70,
        "배터리 사이클 123회": 23,
        "배터리 충전 횟수 350회": 350,
        "배터리 87 256GB": 56,
        "배터리 ８７%": 87,
        "배터리 １００%": 0,
        "배터리 ٨٧%": 87,
        "배터리 𝟖𝟕%": 87,
        "배터리 9%": -1,
        None: -1,
    }
    assert evaluate(spark, attributes.battery_health("text"), cases) == list(
        cases.values()
    )


def test_extracts_attributes_at_end_of_long_line(spark):
    body = "배터리 기스 케어 #태그 " * 20_000 + "흠집 있음 배터리 83% 512"
    row = with_attributes(
        make_dataframe(
            spark, [("", body, None)], f"{TITLE_AND_BODY_SCHEMA}, location STRING"
        )
    ).first()
    assert (row.storage_gb, row.battery, "흠집" in row.tags) == (512, 83, True)


_FRAGMENTS = st.sampled_from(
    [
        *CONDITION_TAGS,
        "있",
        "정도",
        "케어",
        "까지",
        "배터리",
        "1",
        "128",
        "87",
        "%",
        " ",
        "\n",
    ]
)


@given(
    st.lists(
        st.lists(_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=30,
        max_size=60,
    )
)
def test_attributes_are_consistent_for_arbitrary_text(spark, bodies):
    enriched_df = with_attributes(
        make_dataframe(
            spark,
            [(None, body, None) for body in bodies],
            f"{TITLE_AND_BODY_SCHEMA}, location STRING",
        )
    )
    for row in enriched_df.withColumn(
        "listed", attributes.parse_tags("feature_list")
    ).collect():
        storage_tags = [f"{row.storage_gb}GB"] if row.storage_gb else []
        assert (
            row.tags
            == row.listed
            == storage_tags + [tag for tag in CONDITION_TAGS if tag in row.tags]
        )
        assert row.feature_list == str(row.tags)
        has_defect = not set(DEFECT_TAGS).isdisjoint(row.tags)
        if "미개봉" in row.tags:
            assert (row.grade, row.battery, has_defect) == ("sealed", 100, False)
        else:
            assert row.grade == (
                "parts" if "부품용" in row.tags else "flawed" if has_defect else "plain"
            )


@pytest.fixture
def posts(spark):
    titles_and_locations = [
        ("아이폰14 프로", None),
        ("아이폰14", ""),
        ("아이폰14", " "),
        ("Pixel 8", "부산"),
        (None, "부산"),
    ]
    return make_dataframe(
        spark,
        [
            (1, title, "기스 있음", 1, NOON, location, 0, None)
            for title, location in titles_and_locations
        ],
        "posts",
    )


def test_enrich_accepts_content_or_context_column(posts):
    enriched_df = enrich(posts, "iPhone14")
    assert tuple(enriched_df.columns) == ATTRIBUTE_COLUMNS
    assert [(row.feature_list, row.location) for row in enriched_df.collect()] == [
        ("['기스']", location) for location in "-- "
    ]
    assert (
        enrich(posts.withColumnRenamed("content", "context"), "iPhone14").collect()
        == enriched_df.collect()
    )
    with pytest.raises(ValueError, match="context"):
        enrich(posts.drop("content"), "iPhone14")


def test_enrich_accepts_custom_catalog_and_rejects_unknown_family(posts):
    catalog = Catalog((Family("Pixel", (("Pixel8", r"pixel\s?8"),)),))
    assert enrich(posts, "Pixel", catalog).select(F.collect_list("model")).first()[
        0
    ] == ["Pixel8"]
    with pytest.raises(ValueError, match="Unknown product family"):
        enrich(posts, "Pixel")
