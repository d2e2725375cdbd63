"""Regex-based detection of structured PII: email addresses, IPs, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_DIGIT = re.compile("[0-9]")


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return bool(match["rest"]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _DIGIT.findall(match[0])
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Each kind maps to (prefilter for a required character, pattern, match validator). The optional
# ``rest`` group consumes an invalid run in one pass; retrying at every offset would be quadratic.
_PATTERNS_BY_KIND = {
    "email": (
        re.compile("@"),
        re.compile(
            r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"
        ),
        lambda match: bool(match["rest"]),
    ),
    "ip": (_DIGIT, re.compile(r"[0-9][0-9]*+(?P<rest>(?:\.[0-9]++){3})?"), _is_ip),
    "card": (_DIGIT, re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+"),
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_DIGIT.findall(match[0])) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, grouped by kind.

    Invalid matches are dropped and not rescanned. Spans of different kinds may overlap.
    """
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _PATTERNS_BY_KIND.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
