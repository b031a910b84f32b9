"""Negation-aware extraction of condition tags from Korean text.

Korean puts the predicate last. The presence of a feature (a defect, a care plan) is therefore determined by the
first predicate after it in its clause, unless that predicate belongs to an intervening noun. A state (sealed,
for parts, dealer) applies whenever it is mentioned, unless the context negates it, puts it in the past or
attributes it to something else. Input text must use composed Hangul.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle import settings
from haggle.functions.attributes import tag_array
from haggle.functions.text import build_keyword_pattern, contains_any
from haggle.settings import RULES, CleaningRules

# Polite sentence endings and punctuation. A dot inside a date does not end a clause.
CLAUSE_END = r"니다|[어아에예해네세려]요|[!?\n]|\.(?![0-9])"
# Negation terms: "there is none", "not", "is not" and the shorthand X.
NEGATION = (
    r"없|않|(?<![가-힣])안(?:\s|보|되|들)|아[니닙님닌]|(?<![A-Za-z])[Xx](?![A-Za-z])"
)
# Suffixes that negate the preceding predicate, as in "보이지 않아요" (cannot be seen).
_NEGATION_SUFFIX = r"[가-힣]{0,2}\s?(?:있\s?)?[지진](?:는|도)?\s?않|\s?안\s?[했됐되돼함됨]|[은는]?\s?아[니닙님닌]"
# Suffixes that make a predicate hypothetical or a question: if, can, lest, planned, recommended, please do, whether.
_HYPOTHETICAL = (
    r"[가-힣]{0,3}?(?:면(?![가-힣])|\s?수\s?[도는]?\s?있|[을일길]?까\s?봐)|[이도은]?\s?(?:가능|예정|추천|하세요)"
    r"|[었았]?(?:[는은을]지(?!라)|나요|[는은]가요|습니까)"
)
# Phrases that negate any occurrence: "no place that is ...", "never was ...".
_NO_OCCURRENCE = (
    r"[가-힣]{0,2}\s?(?:곳|적|부분|데|거|건|것)[은는이도가]?\s?(?:전혀\s?|하나도\s?)?없"
)

# Presence terms: there is, exists, about so many, can be seen, came about, happened, occurred, remains, got.
_PRESENT = (
    r"있|존재|정도|보[입이여임]|생[겼긴김]|났|발생|남[아았음습]|되[었어]|[됐됨된]"
)
# Many, severe, slight, except within "careful", "assured" or "reserve". A negated degree still implies the defect.
_DEGREE = r"많|(?<![조안])심[하해합함한]|(?<!예)약[해합함]"
# Covered: included, until, there is, applies, enrolled, is left, taken out. Lapsed: ended, expired, cancelled, no plan.
_COVERED = r"포함|까지|있|적용|가입|남[아았음]|들어\s?[놨놓뒀]"
LAPSED = r"끝[났나남]|만료|해지|미(?:가입|포함|적용)"

# Cable, charger, earphones, case, film and accessories, whose condition is independent of the phone's.
_ACCESSORY = r"케이블|충전기|이어폰|케이스|필름|구성품"
# Prevention, protection, insurance, compensation, worry, risk, caution, whether, liability, video, receipt, box.
# The next predicate belongs to such a noun, unless the noun is only a location (at, under, on or inside it).
_OTHER_NOUN = rf"(?:방지|보호|보험|보상|걱정|우려|위험|주의|여부|책임|영상|영수증|박스|{_ACCESSORY})(?!\s?(?:에|아래|밑|위|안쪽))"
# A state that is negated ("is not") or only approximate ("as good as").
_NEGATED_STATE = (
    r"(?:\s?(?:제품|상품))?[은는이가]?\s?(?:아[니닙님닌]|[Xx](?![A-Za-z]))|급|\s?수준"
)
_REST_OF_CLAUSE = rf"(?:(?!{CLAUSE_END}).){{0,40}}?"
# The item was bought, received or previously in this state, but has since been used or opened.
_PAST_STATE = (
    r"(?:\s?(?:제품|상품|폰))?(?:으?로|[을를])?\s?(?:사서|샀|구[매입]|받[아았]|이었|였)"
    rf"{_REST_OF_CLAUSE}(?<!안\s?|미)(?:썼|쓰[던다]|사용|뜯었|개봉)(?!{_NEGATION_SUFFIX}|{_NO_OCCURRENCE})"
)
# A past defect followed by a repair, replacement or refurbishment, other than of the battery or an accessory.
_REPAIRED = rf"[었던](?:(?!{CLAUSE_END}|배터리|{_ACCESSORY}).){{0,40}}?(?:수리|교체|리퍼)를?\s?(?:했|받았|완료|함)"
# "Apart from" a defect implies that it exists, even if the rest of the clause is negated.
_EXCEPT_FOR = r"(?:\s?(?:약간|살짝|조금|하나))?[을를만]?\s?(?:이?외(?:에는|엔|는)|빼(?:고는|곤|면)|말(?:고는|곤)|제외하면)"
# Contrast, as in "not X, but Y".
_INSTEAD = r"\s?말고\s"
# "It is" after a defect, optionally with "state", "phone" or "product" in between.
_COPULA = r"\s?(?:상태|폰|제품)?(?:입니다|이에요|예요|이라서|인데)"
# Contact that a private seller may refuse: traders, people, enquiries, contact, calls, messages, offers.
_CONTACT_TERMS = r"업체|업자|분들?|문의|연락|전화|문자|쪽지|제안"
# Refusal terms: declined, forbidden, refused, am not, do not take or do, please do not, and the shorthand X.
_REFUSAL = r"사절|사양|금지|거절|아[니닙님닌]|안\s?[받하합해함]|[받하주]지\s?[않마말]|[Xx](?![A-Za-z])"


def _build_predicate_pattern(subject: str, predicates: str, affirmation: str) -> str:
    """Build a regex for a subject whose own first predicate matches ``affirmation`` or is a double negative.

    The predicate may start the next line. The prefixes 무 and 노 ("no") negate the subject directly.
    """
    gap = rf"(?:(?!{predicates}|{NEGATION}|{_OTHER_NOUN}|{CLAUSE_END}).)*+\n?"
    return rf"(?dU)(?<![무노]){subject}{gap}(?:{affirmation}|없(?:{_NEGATION_SUFFIX}))"


def _has_defect(body: Column, defect: str) -> Column:
    """Return whether a defect is asserted and unrepaired, implied, given as a cause, or mentioned at a line's end."""
    subject = rf"{defect}(?<!(?:{_ACCESSORY})에만?\s?{defect})(?!{_INSTEAD})"
    affirmation = rf"(?:(?:{_PRESENT})(?!{_NEGATION_SUFFIX}|{_NO_OCCURRENCE})|{_DEGREE})(?!{_HYPOTHETICAL}|{_REPAIRED})"
    asserted_re = _build_predicate_pattern(
        subject, f"{_PRESENT}|{_DEGREE}|{defect}", affirmation
    )
    line_end_re = rf"(?U)(?<![무노]){subject}(?:\h?(?:약간|살짝|조금))?\h*+(?:\r?\n(?!(?:전혀 |하나도 )?(?:{NEGATION}))|\z)"
    causal_re = rf"(?dU)(?<![무노]){subject}(?:으?로\s|\s?때문)(?!{_REST_OF_CLAUSE}(?:없|{_OTHER_NOUN}))"
    implied_re = rf"(?U)(?<![무노]\s?){subject}(?:{_EXCEPT_FOR}|{_COPULA})"
    is_affirmed = (
        body.rlike(asserted_re)
        | body.rlike(line_end_re)
        | body.rlike(causal_re)
        | body.rlike(implied_re)
    )
    return body.contains(defect) & is_affirmed


def _has_active_care_plan(body: Column) -> Column:
    """Return whether a care plan is asserted and not described later in its clause as lapsed or merely available."""
    plan_re = build_keyword_pattern(settings.CARE_WORDS)
    affirmation = rf"(?:{_COVERED})(?!{_NEGATION_SUFFIX}|{_HYPOTHETICAL}|{_REST_OF_CLAUSE}(?:끝났|만료[됐되]|해지[했됐]|가입(?:{_HYPOTHETICAL})))"
    asserted_re = _build_predicate_pattern(
        plan_re, f"{_COVERED}|{LAPSED}|{plan_re}", affirmation
    )
    return contains_any(body, settings.CARE_WORDS) & body.rlike(asserted_re)


def _is_asserted(body: Column, keyword: str) -> Column:
    accessory_re = rf"(?:{_ACCESSORY})[은는이가도만]?\s?{keyword}"
    return body.contains(keyword) & body.rlike(
        rf"(?U){keyword}(?<!{accessory_re})(?!{_NEGATED_STATE}|{_PAST_STATE})"
    )


def extract_asserted_condition_tags(body: Column) -> Column:
    """Extract the condition tags that the body asserts, in the same order as the keyword-based rules."""
    defects = [
        F.when(_has_defect(body, defect), defect) for defect in settings.DEFECT_TAGS
    ]
    damage_tags = F.concat_ws(
        ",",
        *defects,
        F.when(_is_asserted(body, settings.FOR_PARTS_TAG), settings.FOR_PARTS_TAG),
    )
    condition_tags = F.when(
        _is_asserted(body, settings.SEALED_TAG), settings.SEALED_TAG
    ).otherwise(damage_tags)
    return tag_array(
        condition_tags, F.when(_has_active_care_plan(body), settings.CARE_PLAN_TAG)
    )


def has_asserted_dealer_keyword(body: Column, rules: CleaningRules = RULES) -> Column:
    """Return whether the body has a dealer keyword that is not negated, refused or preceded by a personal "I"."""
    keyword_re = build_keyword_pattern(rules.dealer_words)
    refusal_re = (
        rf"(?:[은는이가도나의,/\h]|{_CONTACT_TERMS}|절대|정중히){{0,12}}(?:{_REFUSAL})"
    )
    return contains_any(body, rules.dealer_words) & body.rlike(
        rf"(?dU)(?<!제가\s?){keyword_re}(?!{refusal_re})"
    )
