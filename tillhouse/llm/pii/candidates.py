"""Generate high-recall PII candidate spans and extract the features used to score them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from tillhouse.llm.pii.rules import (
    RULE_KINDS,
    Span,
    iban_remainder,
    is_octet,
    passes_luhn,
)

PII_KINDS = (*RULE_KINDS, "iban", "national_id", "birth_date", "secret")

# Context keywords that indicate each kind of PII, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "security", "taxpayer", "passport", "insurance"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": ("token", "key", "secret", "password", "passwd", "bearer", "apikey"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "version",
    "release",
    "section",
    "commit",
    "checksum",
    "sha",
    "timestamp",
    "total",
)

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3

# The model misclassifies secrets that are much longer than its training examples, so long secrets
# are also scored in chunks of a typical length.
_LONG_SECRET_LENGTH = 256
_SECRET_CHUNK_LENGTH = 40

_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_HEXADECIMAL = re.compile(r"[0-9a-fA-F]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/.])\d\d?\1\d\d?\b|\d\d?([-/.])\d\d?\2(?:19|20)\d\d\b"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one kind from matches of `pattern`, or its capture group if any.

    Every match contains `trigger`, a simpler pattern used as a vectorized Arrow prefilter.
    Matching is linear in the text length: an unbounded quantifier either ends its pattern or is
    only tried from the start of a run.
    """

    kind: str
    trigger: str
    pattern: str

    def propose(self, text: str) -> Iterator[Span]:
        """Yield candidate spans, which may overlap those from other generators."""
        for match in re.finditer(self.pattern, text):
            yield Span(self.kind, *match.span(match.lastindex or 0))


_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|key)["']? ?[:=] ?["']?"""

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_AT}[^ .]+{_DOT}[^ ]",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}",
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]+\.", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        r":[0-9a-fA-F]*:",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}\b",
    ),
    CandidateGenerator("card", r"[0-9]{13}", r"\b[0-9]{13,19}\b"),
    CandidateGenerator(
        "card", r"[0-9]{4}[ .-][0-9]{4}", r"\b[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}\b"
    ),
    CandidateGenerator(
        "phone",
        r"[0-9][0-9 ()./-]{5}",
        r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,18}[0-9]\b",
    ),
    CandidateGenerator(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+(])(?:\+[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "national_id", r"[0-9][ -]?[0-9]{4}", r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"
    ),
    CandidateGenerator(
        "birth_date", r"[0-9][-/.][0-9]+[-/.]", r"\b[0-9]{1,4}(?:[-/.][0-9]{1,4}){2}\b"
    ),
    CandidateGenerator(
        "secret",
        r"[0-9][A-Za-z0-9_+/-]{9}|[A-Za-z0-9_+/-]{10}[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}(?![\w+/-])={0,2}",
    ),
    CandidateGenerator(
        "secret", _SECRET_ASSIGNMENT, rf"""{_SECRET_ASSIGNMENT}([^\s"',;]{{6,}})"""
    ),
)


def iter_scoring_spans(span: Span) -> Iterator[Span]:
    """Yield the span itself and, if it is a long secret, fixed-length chunks that cover it."""
    yield span
    if span.kind == "secret" and span.end - span.start > _LONG_SECRET_LENGTH:
        for start in range(span.start, span.end, _SECRET_CHUNK_LENGTH):
            end = min(start + _SECRET_CHUNK_LENGTH, span.end)
            yield Span(span.kind, end - _SECRET_CHUNK_LENGTH, end)


def span_features(text: str, span: Span, chunk: Span | None = None) -> list[float]:
    """Return a span's kind, format and context features, using the format of `chunk` if given."""
    chunk = chunk or span
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *_format_features(text[chunk.start : chunk.end]),
        *_context_features(span.kind, before, text[span.end : span.end + 2]),
    ]


def _format_features(value: str) -> list[float]:
    digit_runs = _NUMBER.findall(value)
    char_counts = Counter(value)
    length = len(value)
    return [
        length,
        len(digit_runs),
        sum(map(len, digit_runs)),
        max(map(len, digit_runs), default=0),
        min(map(len, digit_runs), default=0),
        sum(map(len, digit_runs[-1:])),
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_counts[char] for char in " -./:_@(["),
        value.count(" dot "),
        value[0] == "+",
        value[0] == "0",
        passes_luhn(value),
        iban_remainder(value) == 1,
        all(map(is_octet, digit_runs)),
        bool(_HEXADECIMAL.fullmatch(value)),
        bool(_DATE.match(value)),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words = set(_LETTERS.findall(before.lower())[-_CONTEXT_WORDS:])
    return [
        not words.isdisjoint(CONTEXT_KEYWORDS[kind]),
        not words.isdisjoint(NON_PII_KEYWORDS),
        any(
            not words.isdisjoint(keywords)
            for other_kind, keywords in CONTEXT_KEYWORDS.items()
            if other_kind != kind
        ),
        before.rstrip(" \"'").endswith((":", "=")),
        before[-1:] in ("-", ".", "/", ":") and before[-2:-1].isdigit(),
        after[:1] in ("-", ".", "/", ":") and after[1:].isdigit(),
    ]
