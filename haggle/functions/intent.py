"""Classify a listing's intent as a phone sale, an accessory sale or a wanted ad."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle import settings
from haggle.functions.hangul import compose_hangul
from haggle.functions.text import contains_any

SALE = "sale"
WANTED = "wanted"
ACCESSORY = "accessory"
UNKNOWN = "unknown"


def normalize_text(text_col: str) -> Column:
    """Compose Hangul and remove all whitespace. Null becomes an empty string."""
    return F.regexp_replace(
        compose_hangul(F.coalesce(text_col, F.lit(""))), r"\p{IsWhite_Space}+", ""
    )


def classify_intent(normalized_title_col: str, body_col: str) -> Column:
    """Classify intent from the title, falling back to the body only if the title is missing.

    An accessory followed by "included" or "given away" is bundled with a phone, so it is not an accessory sale.
    """
    title = F.col(normalized_title_col)
    after_bundle_words = reduce(
        lambda acc, word: F.substring_index(acc, word, -1), settings.BUNDLE_WORDS, title
    )
    return (
        F.when(contains_any(title, settings.WANTED_WORDS), WANTED)
        .when(contains_any(after_bundle_words, settings.ACCESSORY_WORDS), ACCESSORY)
        .when(title != "", SALE)
        .when(normalize_text(body_col).contains(settings.WANTED_PHRASE), WANTED)
        .when(normalize_text(body_col).contains(settings.ACCESSORY_PHRASE), ACCESSORY)
        .otherwise(UNKNOWN)
    )
