"""Rule-based detection of the PII kinds that a regex and a validator can identify unambiguously."""

import re
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "account", "secret", "name", "address", "birthdate")

LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    reversed_digits = list(map(int, reversed(digits)))
    return (
        sum(reversed_digits[::2])
        + sum(LUHN_DOUBLES[digit] for digit in reversed_digits[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


# The email and IP patterns also consume character runs that do not form a valid match. Otherwise the regex engine would
# rescan such a run from each of its characters.
_PATTERNS_AND_VALIDATORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (
        re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
        lambda match: "." in match and all(map(_is_valid_octet, match.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda match: len(match) >= 14
        and 14 <= len(_extract_digits(match)) <= 19
        and passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_rule_based_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind independently, and return those that pass validation."""
    return sort_spans(
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS_AND_VALIDATORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def sort_spans(spans) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
