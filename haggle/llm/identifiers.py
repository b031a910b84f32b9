"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in a text in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from haggle.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents the search from restarting at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain over the local part, without overlapping the previous match."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _NON_DIGIT.sub("", found)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_NON_DIGIT.sub("", found)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start, then ``IDENTIFIER_KINDS`` order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def canonical_value(text: str, span: Span) -> str:
    """Normalize a span to ``kind:value``, ignoring letter case and card or phone number formatting."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_NON_DIGIT.sub('', raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"
