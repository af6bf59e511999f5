"""Rule-based detection of PII by format alone. Matches are redacted regardless of model scores.

Each kind uses leftmost, non-overlapping matching, in time linear in the text length. A match that
fails validation is dropped, and no part of it is rescanned.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text range `[start, end)` in code points, tagged with a PII kind."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield spans of emails, IPv4 addresses, Luhn-valid cards and `+`-prefixed phone numbers."""
    yield from _find_emails(text)
    for match in _DOTTED_QUAD.finditer(text):
        if all(map(is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _DIGIT_RUN.finditer(text):
        if (
            len(match[0]) >= 14
            and 14 <= len(extract_digits(match[0])) <= 19
            and passes_luhn(match[0])
        ):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_NUMBER.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def extract_digits(value: str) -> str:
    """Return `value` with everything except the digits 0-9 removed."""
    return _NOT_DIGIT.sub("", value)


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length represents a value of at most 255."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def passes_luhn(value: str) -> bool:
    """Return whether the digits in `value` pass the Luhn checksum."""
    digits = list(map(int, extract_digits(value)))
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its checksum is valid."""
    characters = [c for c in value if c.isascii() and c.isalnum()]
    remainder = 0
    for number in (int(c, 36) for c in characters[4:] + characters[:4]):
        remainder = (remainder * (10 if number < 10 else 100) + number) % 97
    return remainder


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each @; searching for the local part would be quadratic."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()
