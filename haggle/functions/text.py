"""General string expressions."""

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_trim(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace, including line breaks."""
    return F.btrim(text, F.lit(string.whitespace))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a literal substring. Returns null for null text."""
    conditions = [F.contains(text, F.lit(keyword)) for keyword in keywords]
    return (
        reduce(operator.or_, conditions)
        if conditions
        else F.when(F.isnotnull(text), False)
    )


def build_keyword_pattern(keywords: Iterable[str]) -> str:
    """Build a regex that matches any of the keywords literally."""
    return f"(?:{'|'.join(map(re.escape, keywords))})"


def extract_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all regex matches as an array, which is empty if nothing matches."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def fingerprint(*cols: Column | str) -> Column:
    """Hash string columns into a 32-byte SHA-256 surrogate key for cheaper shuffles and sorts.

    Lengths are hashed too, to distinguish null from the empty string and keep column boundaries unambiguous.
    """
    lengths = [F.coalesce(F.octet_length(col), F.lit(-1)) for col in cols]
    return F.unhex(F.sha2(F.concat_ws(":", *lengths, *cols), 256))
