"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text range in code points (end exclusive) and the replacement used to redact it."""

    kind: str
    start: int
    end: int
    replacement: str


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by start, then kind.

    A match that fails validation is not rescanned for a shorter match. Spans of different kinds may overlap.
    """
    spans = [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (prefilter_chars, pattern, is_valid) in _DETECTORS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalize_identifier(text: str, span: Span) -> str:
    """Return a canonical key for the identifier in ``span``, ignoring case and digit separators."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Maps each kind to (prefilter characters, pattern, validator). A valid match contains a prefilter character, and only
# matches with a captured group count. An optional group lets the regex consume a non-matching run in one pass instead
# of retrying at every character.
_DETECTORS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        bool,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": ("0123456789", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    "phone": ("+", re.compile(r"\+([0-9][ ().0-9-]+[0-9])"), _is_phone),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)
