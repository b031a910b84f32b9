"""Extract phone attributes from the Korean title and body of a listing.

These rules match keywords and ignore negation; see ``haggle.functions.meaning`` for negation-aware rules.
The regex flag ``U`` makes ``\\d`` and ``\\s`` Unicode-aware, and ``d`` makes line feed the only line terminator.
"""

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle import settings
from haggle.functions.expressions import reusable
from haggle.functions.text import (
    extract_all_matches,
    build_keyword_pattern,
    contains_any,
    empty_to_null,
)
from haggle.settings import CATALOG, Catalog


@reusable
def model_name(title: Column | str, catalog: Catalog = CATALOG) -> Column:
    """Return the model of the first catalog rule that matches anywhere in the title, or null if none does."""
    rules = [rule for family in catalog.families for rule in family.rules]
    matches = [
        F.when(F.regexp_like(title, F.lit(f"(?iU){pattern}")), model)
        for model, pattern in rules
    ]
    return F.coalesce(*matches) if matches else F.lit(None).cast("string")


def model_label(title: Column | str, catalog: Catalog = CATALOG) -> Column:
    """Return ``model_name`` for reports, replacing null with the string ``None``."""
    return F.coalesce(model_name(title, catalog), F.lit(settings.NO_MODEL))


@reusable
def storage_gb(*texts: Column | str) -> Column:
    """Extract the first storage size, in gigabytes, searching the text columns in order."""
    # The lookahead skips non-digits faster. Java measures lookbehind in UTF-16 code units, and
    # some Unicode digits take two.
    pattern = rf"(?U)(?=[0-9])(?<!\d{{1,2}}){settings.STORAGE_PATTERN}"
    size_text = F.regexp_extract(F.concat_ws("\n", *texts), pattern, 1)
    size_map = F.create_map(
        *map(F.lit, chain.from_iterable(settings.STORAGE_SIZES.items()))
    )
    return F.try_element_at(size_map, size_text)


def storage_tag(size: Column | str) -> Column:
    """Format a storage size as a tag such as ``128GB``, preserving nulls."""
    return F.concat(size, F.lit("GB"))


def is_sealed(body: Column | str) -> Column:
    """Return whether the body contains the sealed keyword, regardless of what it refers to."""
    return F.contains(body, F.lit(settings.SEALED_TAG))


def is_for_parts(body: Column | str) -> Column:
    """Return whether the body contains the for-parts keyword."""
    return F.contains(body, F.lit(settings.FOR_PARTS_TAG))


def _has_affirmed_keyword(
    body: Column | str, words: tuple[str, ...], affirmation: str
) -> Column:
    """Return whether a keyword is followed by the affirmation. A substring check skips the regex for most rows."""
    stems = [word for word in words if word[:-1] not in words]
    return contains_any(body, stems) & F.regexp_like(
        body, F.lit(f"(?d){build_keyword_pattern(words)}{affirmation}")
    )


@reusable
def has_defect(body: Column | str, defect: str) -> Column:
    """Return whether the defect keyword is closely followed by an affirmation on the same line."""
    return _has_affirmed_keyword(body, (defect,), settings.DEFECT_AFFIRMATION)


def has_care_plan(body: Column | str) -> Column:
    """Return whether a care plan keyword is closely followed by a coverage term on the same line."""
    return _has_affirmed_keyword(body, settings.CARE_WORDS, settings.CARE_AFFIRMATION)


def tag_array(*tags: Column) -> Column:
    """Collect the non-null tags into an array. Unlike ``array_compact``, this supports codegen."""
    return extract_all_matches(F.concat_ws(",", *tags), "[^,]+")


def defect_tags(body: Column | str) -> list[Column]:
    """Return one column per defect, holding its tag if the body affirms it and null otherwise."""
    return [F.when(has_defect(body, defect), defect) for defect in settings.DEFECT_TAGS]


@reusable
def feature_tags(size: Column | str, body: Column | str) -> Column:
    """Return all tags in order: storage, then either sealed or the defects and for-parts, then the care plan."""
    damage_tags = F.concat_ws(
        ",", *defect_tags(body), F.when(is_for_parts(body), settings.FOR_PARTS_TAG)
    )
    return tag_array(
        storage_tag(size),
        F.when(is_sealed(body), settings.SEALED_TAG).otherwise(damage_tags),
        F.when(has_care_plan(body), settings.CARE_PLAN_TAG),
    )


def render_tags(tags: Column | str) -> Column:
    """Serialize a tag array to a string such as ``['128GB', '기스']``, or ``[]`` if it is empty."""
    quoted = F.concat(F.lit("['"), F.array_join(tags, "', '"), F.lit("']"))
    return F.replace(quoted, F.lit("''"), F.lit(""))


def parse_tags(feature_list: Column | str) -> Column:
    """Parse a serialized feature list into an array of tags."""
    return extract_all_matches(feature_list, "'([^']+)'", 1)


def parse_condition_tags(feature_list: Column | str) -> Column:
    """Extract the condition tags (all except storage) from a serialized feature list."""
    return extract_all_matches(
        feature_list, build_keyword_pattern(settings.CONDITION_TAGS)
    )


def count_listed_defects(feature_list: Column | str) -> Column:
    """Count the defect tags in a serialized feature list."""
    return F.regexp_count(
        feature_list, F.lit(build_keyword_pattern(settings.DEFECT_TAGS))
    )


@reusable
def condition_grade(body: Column | str) -> Column:
    """Return the first grade that applies: ``sealed``, ``parts``, ``flawed`` (any defect) or ``plain``."""
    return (
        F.when(is_sealed(body), "sealed")
        .when(is_for_parts(body), "parts")
        .when(F.coalesce(*defect_tags(body)).isNotNull(), "flawed")
        .otherwise("plain")
    )


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return the non-ASCII decimal digits (all in the first two Unicode planes) and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


@reusable
def battery_health(body: Column | str) -> Column:
    """Extract battery health as a percentage: 100 if sealed, otherwise the stated value, or -1 if missing.

    Uses the last valid mention on the first line that has one. The pattern before the number is greedy,
    so ``100`` is captured as ``00`` and mapped back to 100. There is no range check.
    """
    matches = [
        F.regexp_extract(body, f"(?dmU){pattern}", 1)
        for pattern in settings.BATTERY_PATTERNS
    ]
    percent_text = F.regexp_replace(
        F.coalesce(*map(empty_to_null, matches)), "^00$", "100"
    )
    percent = F.translate(percent_text, *_build_digit_translation()).try_cast("int")
    mentions_battery = F.contains(body, F.lit(settings.BATTERY_WORD))
    return F.coalesce(
        F.when(is_sealed(body), 100).when(mentions_battery, percent),
        F.lit(settings.NO_BATTERY),
    )
