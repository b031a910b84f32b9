"""Hangul composition. Some devices store syllables as decomposed jamo (letters), which breaks keyword matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle.functions.text import extract_all_matches

# Hangul composition constants from the Unicode standard, section 3.12.
_FIRST_SYLLABLE = 0xAC00
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_BEFORE_FIRST_TAIL = 0x11A7
_VOWELS, _TAILS = 21, 28
_LEAD = r"[\x{1100}-\x{1112}]"
_VOWEL = r"[\x{1161}-\x{1175}]"
_TAIL = r"[\x{11A8}-\x{11C2}]"
_DECOMPOSED_SYLLABLE = f"{_LEAD}{_VOWEL}{_TAIL}?|[가-힣]{_TAIL}"


def _compose_syllable(chars: Column) -> Column:
    """Compose a syllable from two or three jamo, or from an open syllable and a trailing consonant."""
    first, vowel, last = (
        F.ascii(F.substring(chars, position, 1)) for position in (1, 2, -1)
    )
    lead_vowel_index = ((first - _FIRST_LEAD) * _VOWELS + vowel - _FIRST_VOWEL) * _TAILS
    base_index = F.when(first >= _FIRST_SYLLABLE, first - _FIRST_SYLLABLE).otherwise(
        lead_vowel_index
    )
    code_point = (
        _FIRST_SYLLABLE + base_index + F.greatest(last - _BEFORE_FIRST_TAIL, F.lit(0))
    )
    return F.when(
        base_index % _TAILS == 0, F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")
    ).otherwise(chars)


def compose_hangul(text: Column) -> Column:
    """Replace decomposed Hangul jamo with precomposed syllables."""
    segments = extract_all_matches(
        text, f"(?s){_DECOMPOSED_SYLLABLE}|(?:(?!{_DECOMPOSED_SYLLABLE}).)++"
    )
    composed = F.transform(
        segments,
        lambda x: F.when(x.rlike(_DECOMPOSED_SYLLABLE), _compose_syllable(x)).otherwise(
            x
        ),
    )
    return F.when(
        text.rlike(f"[{_VOWEL}{_TAIL}]"), F.array_join(composed, "")
    ).otherwise(text)
