"""Tests for negation-aware tagging, phrase discovery and location normalization."""

import unicodedata

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haggle.functions import meaning
from haggle.functions.hangul import compose_hangul
from haggle.learning import places, queries, wording
from haggle.sources.tables import read_table
from tests.support import assert_rows_equal, evaluate, make_dataframe


def decomposed(text):
    return unicodedata.normalize("NFD", text)


@given(
    st.lists(
        st.text(
            st.characters(min_codepoint=0xAC00, max_codepoint=0xD7A3)
            | st.sampled_from("a \n😊ㅠ")
        ),
        max_size=20,
    )
)
def test_compose_hangul_recomposes_nfd_text(spark, texts):
    assert evaluate(
        spark, compose_hangul(F.col("text")), [*map(decomposed, texts), None]
    ) == [*texts, None]


def test_compose_hangul_matches_nfc_for_partial_syllables_and_isolated_jamo(spark):
    texts = ["사\u11b8니다", "삽\u11b8", "\u1109\u1109\u1161\u11b8\u11b8", "a\u1161"]
    assert evaluate(spark, compose_hangul(F.col("text")), texts) == [
        unicodedata.normalize("NFC", text) for text in texts
    ]


def test_extracts_only_asserted_condition_tags(spark):
    cases = {
        "기스 없고 찍힘 있음": ["찍힘"],
        "파손 없고 박스 있음": [],
        "기스나 찍힘 없어요": [],
        "기스와 찍힘이 조금 있어요": ["기스", "찍힘"],
        "흠집 있지만 쓰는 데 지장 없어요": ["흠집"],
        "잔상 아주 작게 두어개 있어요": ["잔상"],
        "깨짐\n있습니다": ["깨짐"],
        "깨짐\n전혀 없습니다": [],
        "액정에 기스 약간\n모서리에 찍힘": ["기스", "찍힘"],
        "액정 무기스": [],
        "기스 보입니다": ["기스"],
        "기스 안 보여요": [],
        "기스는 보이지 않아요": [],
        "기스가 없지는 않아요": ["기스"],
        "기스 X 박스 있음": [],
        "무기스 풀박스 있음": [],
        "기스는 사진으로 보세요 박스 있어요": [],
        "미개봉 새 제품, 상자에 찍힘 있어요": ["미개봉"],
        "비닐도 안 뜯은 미개봉이에요": ["미개봉"],
        "미개봉은 아니고 기스 있어요": ["기스"],
        "케이블은 미개봉입니다": [],
        "미개봉급 상태": [],
        "전원이 안 켜져서 부품용입니다": ["부품용"],
        "부품용 아님": [],
        "애케플 24.01까지 남았어요": ["애플케어플러스"],
        "케어는 없고 박스는 있어요": [],
        "케어 가입 안 했어요": [],
        "케어 가입되어 있지 않아요": [],
        "애플케어 미가입": [],
        "애케플은 끝났고 박스 있어요": [],
    }
    assert (
        dict(
            zip(
                cases,
                evaluate(
                    spark, meaning.extract_asserted_condition_tags(F.col("text")), cases
                ),
            )
        )
        == cases
    )


def test_predicate_applies_only_to_its_subject(spark):
    cases = {
        "애플케어 가입 가능합니다": [],
        "기스 많아요": ["기스"],
        "액정 파손되었습니다": ["파손"],
        "잔상 심합니다": ["잔상"],
        "기스 방지 필름 붙어 있어요": [],
        "파손 보험 가입되어 있어요": [],
        "미개봉 사서 1년 썼어요": [],
        "테두리에 흠집이 꽤 많은 편이에요": ["흠집"],
        "떨어뜨려서 뒷판에 깨짐 발생했습니다": ["깨짐"],
        "키보드 잔상이 남아요": ["잔상"],
        "찍힘 심해서 싸게 내놓아요": ["찍힘"],
        "후면 파손으로 싸게 팔아요": ["파손"],
        "파손으로 수리한 적 없어요": [],
        "기스 조심해서 썼어요": [],
        "기스 많지 않아요": ["기스"],
        "파손된 곳 없습니다": [],
        "파손되지 않았어요": [],
        "기스 생긴 적 없어요": [],
        "흠집 날까봐 케이스 끼우고 있었어요": [],
        "파손 우려가 있어 직거래만 합니다": [],
        "배송 중 파손 시 책임은 구매자에게 있습니다": [],
        "기스 있으면 환불해 드려요": [],
        "찍힘 여부는 사진에 있습니다": [],
        "기스 확인용 영상 있어요": [],
        "케이스에 기스 있어요": [],
        "기스는 필름 아래에 하나 있어요": ["기스"],
        "파손 보험 있고 모서리 찍힘 있어요": ["찍힘"],
        "애케플 가입하실 수 있어요": [],
        "케어는 원하시면 이번 달까지 가입할 수 있습니다": [],
        "애플케어 가입했습니다": ["애플케어플러스"],
        "애케플 내년 3월까지라 수리 가능해요": ["애플케어플러스"],
        "케어 작년까지 있었는데 만료됐어요": [],
        "미개봉으로 구매해서 두 달 사용했습니다": [],
        "미개봉 사서 그대로 보관만 했어요": ["미개봉"],
        "미개봉으로 받았고 사용 안 했어요": ["미개봉"],
        "미개봉이었는데 확인하려고 뜯었어요": [],
    }
    assert (
        dict(
            zip(
                cases,
                evaluate(
                    spark, meaning.extract_asserted_condition_tags(F.col("text")), cases
                ),
            )
        )
        == cases
    )


def test_tags_defects_in_except_for_phrases_but_not_questions_or_repairs(spark):
    cases = {
        "하단에 찍힘 한 군데 보이네요": ["찍힘"],
        "생활 기스 외에는 깨끗합니다": ["기스"],
        "모서리 찍힘 빼고는 하자 없어요": ["찍힘"],
        "미세한 흠집 말고는 문제 없습니다": ["흠집"],
        "잔상 제외하면 이상 없어요": ["잔상"],
        "기스 하나 없이 깨끗해요": [],
        "액정 파손 상태입니다": ["파손"],
        "뒷판 파손폰입니다": ["파손"],
        "파손 상태 아닙니다": [],
        "파손 이력 없습니다": [],
        "흠집 찾아보기 힘들어요": [],
        "기스 걱정 안 하셔도 됩니다": [],
        "잔상 있는지 모르겠어요": [],
        "기스 있나요?": [],
        "깨짐 있었는데 수리했어요": [],
        "액정 파손 있었으나 정품으로 교체했습니다": [],
        "잔상 있었는데 아직 수리 안 했어요": ["잔상"],
        "찍힘 있고 배터리는 교체했어요": ["찍힘"],
        "기스 살짝 났어요": ["기스"],
        "애케플 25년 2월까지입니다": ["애플케어플러스"],
        "애플케어 들어놨어요": ["애플케어플러스"],
        "애플케어 안 들었어요": [],
        "케어 있는지 모르겠습니다": [],
        "단순 개봉이라 미개봉 아니에요": [],
        "노 기스입니다": [],
        "무기스 상태입니다": [],
        "잔상 말고 기스 있어요": ["기스"],
        "기스 있었고 배터리만 교체했어요": ["기스"],
        "찍힘 있는지라 싸게 팔아요": ["찍힘"],
    }
    assert (
        dict(
            zip(
                cases,
                evaluate(
                    spark, meaning.extract_asserted_condition_tags(F.col("text")), cases
                ),
            )
        )
        == cases
    )


def test_flags_only_asserted_dealer_keywords(spark):
    dealer_texts = [
        "정식 등록 업체입니다",
        "깨진 폰도 최고가 매입",
        "당일 매입합니다 예약은 받지 않아요",
    ]
    private_seller_texts = [
        "개인이고 업체 아닙니다",
        "매입 문의는 받지 않아요",
        "업체 연락 사절합니다",
        "찾아보니 제가 최저가네요",
        "개인",
    ]
    dealer_texts += [
        "최고가 매입 수수료 없음",
        "중고폰 매입 차감 없이 진행",
        "전국 최저가 거품 없습니다",
        "매입 기종 가리지 않아요",
    ]
    private_seller_texts += [
        "매입업자분들은 연락하지 마세요",
        "업체X 개인 판매",
        "매입은 안 합니다",
        "업체나 업자 절대 아니에요",
    ]
    flags = evaluate(
        spark,
        meaning.has_asserted_dealer_keyword(F.col("text")),
        dealer_texts + private_seller_texts,
    )
    assert flags == [True] * len(dealer_texts) + [False] * len(private_seller_texts)


def test_negation_aware_tags_match_declared_condition_better_than_plain_tags(
    spark, data_dir
):
    declared_conditions_df = (
        read_table(spark, data_dir, "feed_app")
        .select("context", "condition")
        .dropna()
        .distinct()
    )
    tagged_pdf = (
        queries.negation_aware_tags(spark, data_dir)
        .join(declared_conditions_df, "context")
        .toPandas()
    )

    def compute_agreement(tags):
        is_sealed = tags.str.contains("미개봉")
        has_defect = tags.str.contains("기스|깨짐|잔상|흠집|파손|찍힘")
        return (tagged_pdf.condition[is_sealed] == "새것").mean(), (
            ~tagged_pdf.condition[has_defect].isin(["새것", "거의새것"])
        ).mean()

    assert all(
        aware_rate > plain_rate
        for aware_rate, plain_rate in zip(
            compute_agreement(tagged_pdf.tags), compute_agreement(tagged_pdf.plain_tags)
        )
    )


def test_discovers_synonyms_wordings_spellings_and_compounds(spark):
    sentence_counts = {
        "액정에 기스 조금 있어요": 30,
        "액정에 스크래치 조금 있어요": 5,
        "뒷면에 흠집 보입니다": 4,
        "뒷면 파손 없습니다": 9,
        "배터리 {n}%": 30,
        decomposed("베터리 {n}%"): 5,
        "밧데리 {n}%": 2,
        "애플케어 적용 중": 6,
        "직거래 환영 합니다": 40,
    }
    bodies = [
        (f"{sentence.format(n=80 + n)}\n#{n}",)
        for sentence, count in sentence_counts.items()
        for n in range(count)
    ]
    phrases_df = wording.discover_phrases(
        wording.distinct_bodies(
            make_dataframe(spark, bodies * 2 + [(None,), ("",)], "context STRING")
        )
    )
    assert_rows_equal(
        phrases_df.select("topic", "kind", "phrase", "mentions"),
        [
            ("defect", "synonym", "스크래치", 5),
            ("defect", "wording", "(defect) 보입니다", 4),
            ("battery", "spelling", "베터리", 5),
            ("care_plan", "compound", "애플케어", 6),
        ],
    )


def test_phrase_discovery_does_not_limit_clause_length_or_candidate_count(spark):
    clauses = [
        f"기스 {'아주 ' * 12}{chr(ord('가') + offset)}쪽에 보입니다"
        for offset in range(25)
    ]
    bodies = [(f"{clause}\n#{i}",) for clause in clauses for i in range(3)]
    phrases_df = wording.discover_phrases(
        wording.distinct_bodies(make_dataframe(spark, bodies, "context STRING"))
    )
    assert_rows_equal(
        phrases_df.select("phrase"),
        [(clause.replace("기스", "(defect)"),) for clause in clauses],
    )


def test_resolves_spelling_variants_to_canonical_locations(spark):
    gangnam = ("서울특별시", "강남구", "신사동")
    jung = ("대구광역시", "중구", "삼덕동")
    cases = {
        "서울특별시 강남구 신사동": (*gangnam, "unique", 1.0),
        "\n서울특별시\N{NO-BREAK SPACE}강남구  신사동 ": (*gangnam, "unique", 1.0),
        decomposed("서울특별시 강남구 신사동"): (*gangnam, "unique", 1.0),
        "서울특별시 은평구 신사동": ("서울특별시", "은평구", "신사동", "unique", 1.0),
        "대구광역시 중구 삼덕동": (*jung, "unique", 1.0),
        "대구광역시중구삼덕동": (*jung, "unique", 1.0),
        "삼덕동": (*jung, "unique", 1.0),
        "서울 강남": (*gangnam[:2], None, "unique", 1.0),
        "대구": ("대구광역시", None, None, "unique", 1.0),
        "신사동": (*gangnam, "likeliest", 0.75),
        "수원시팔달구인계동": ("수원시", "팔달구", "인계동", "parsed", None),
        "전국 택배": (None, None, None, "unknown", None),
        " ": (None, None, None, "unknown", None),
    }
    resolved_df = places.canonical_locations(
        make_dataframe(spark, [(text,) for text in [*cases, None]], "location STRING")
    )
    assert_rows_equal(
        resolved_df, [(text, 1, *expected) for text, expected in cases.items()]
    )
