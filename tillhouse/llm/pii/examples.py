"""Generate synthetic labelled texts to train a detector when no annotated corpus is available.

Each text is a random value surrounded by filler words. The value is either PII or a hard negative
such as an order number, a version or a checksum. Some templates are PII by format alone, and others
only when preceded by a context keyword.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, PII_KINDS
from tillhouse.llm.pii.rules import iban_remainder, passes_luhn
from tillhouse.runtime.scratch import materialize

# In a template, {d4} expands to four random digits, and likewise for the other alphabets. {word},
# {year}, {month}, {day} and {octet} expand to a random value of that type.
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "U": string.ascii_uppercase,
    "N": string.ascii_uppercase + string.digits,
    "n": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
}
_NUMBER_RANGES = {
    "year": (1930, 2030),
    "month": (1, 12),
    "day": (1, 28),
    "octet": (0, 255),
}

_DATE_TEMPLATES = (
    "{year}-{month}-{day}",
    "{month}/{day}/{year}",
    "{day}.{month}.{year}",
)
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        "{word}@{word}.com",
        "{word}.{word}{d2}@{word}.{word}.org",
        "é{word}.{d2}@{word}{d1}.{word}.fr",
        "{word} [at] {word} [dot] com",
        "{word}(at){word}(dot)net",
        "{word}.{word}[at]{word}.de",
        "{word} at {word} dot com",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "{x4}:{x3}::{x2}",
        "{x4}:{x4}:{x2}::{x4}:{x4}",
        "{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}",
    ),
    "card": (
        "{d16}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "{d4}.{d4}.{d4}.{d4}",
    ),
    "phone": (
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "{d3}.{d3}.{d4}",
        "+1 ({d3}) {d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d11}",
        "0{d1} {d2} {d2} {d2} {d2}",
    ),
    "iban": (
        "DE00{d18}",
        "GB00 {U4} {d4} {d4} {d4} {d2}",
        "FR00 {d4} {d4} {d4} {d4} {d4} {d3}",
    ),
    "national_id": ("{d3}-{d2}-{d4}",),
    "secret": ("{word}_{n36}", "{word}-{word}-{n24}", "{n40}"),
}
_CONTEXTUAL_PII_TEMPLATES = {
    "email": ("{word} at {word}.com",),
    "card": ("{d13}", "{d15}", "{d19}", "{d4} {d6} {d5}"),
    "phone": ("{d10}", "{d3}-{d4}", "0{d3} {d7}", "0{d2}/{d7}", "{d3} {d3} {d3}"),
    "national_id": ("{d9}", "{d3} {d2} {d4}"),
    "birth_date": _DATE_TEMPLATES,
    "secret": (
        "{x32}",
        "{x40}",
        "{X40}",
        "{x64}",
        "{N20}",
        "{b43}=",
        "{n12}",
        "{word}{d4}!",
    ),
}
_NON_PII_TEMPLATES = (
    "{year}-{month}-{day} {d2}:{d2}:{d2}",
    "{year}-{year}",
    "{year} {year} {year}",
    "{d2} {d1} {d3} {d2} {d2} {d1}",
    "{d4}.{d2}",
    "{d1}.{d9}",
    "{d7}",
    "{d8}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "{d2}.{d1}.9{d2}.{d3}",
    "{d1}.{d2}.{d2}",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
    "{U2}{d14}",
    "{word}-{word}-{word}-{word}-{year}",
    "{word}/{word}/{word}_{word}{d1}",
    "{word}@{d1}.{d2}.{d1}",
    "{word} at {word}.{word}",
    "key: {word}{word}",
    "token = {word}.{word}()",
)
_SEPARATORS = (" ", ": ", " is ", " number ", "=", ' = "', ": '")
_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", '" ', "!! ")

_PLACEHOLDER_PATTERN = re.compile(r"\{([A-Za-z]+)([0-9]*)\}")
_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Return `count` deterministic rows of `text` and its PII `spans`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(random.Random(seed))
                    for seed in batch[0].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    examples = spark.range(count, numPartitions=count // 2_000 + 1).mapInArrow(
        generate_batches, _EXAMPLE_SCHEMA
    )
    # Two Python UDFs in one task would each start a worker, which the executor then keeps alive.
    return materialize(examples, "examples")


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice(PII_KINDS)
    unambiguous = _UNAMBIGUOUS_PII_TEMPLATES.get(kind, ())
    contextual = _CONTEXTUAL_PII_TEMPLATES.get(kind, ())
    templates = rng.choice(
        [group for group in (unambiguous, contextual, _NON_PII_TEMPLATES) if group]
    )
    keywords = rng.choice(
        [
            (),
            NON_PII_KEYWORDS,
            () if templates is _NON_PII_TEMPLATES else CONTEXT_KEYWORDS[kind],
        ]
    )
    value = _PLACEHOLDER_PATTERN.sub(
        lambda match: _fill(rng, *match.groups()), rng.choice(templates)
    )

    negated_by_context = keywords is NON_PII_KEYWORDS and kind not in ("email", "iban")
    is_pii = keywords is CONTEXT_KEYWORDS[kind] or (
        templates is unambiguous and not negated_by_context
    )
    if is_pii:
        value = _with_check_digits(rng, kind, value)

    prefix = "".join(_random_word(rng) + " " for _ in range(rng.randrange(4)))
    if keywords:
        prefix += rng.choice((str.lower, str.title, str.upper))(rng.choice(keywords))
    if keywords or rng.random() < 0.2:
        prefix = prefix.rstrip() + rng.choice(_SEPARATORS)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return prefix + value + rng.choice(_SUFFIXES) + _random_word(rng), (
        [span] if is_pii else []
    )


def _fill(rng: random.Random, placeholder: str, length: str) -> str:
    if placeholder in _ALPHABETS:
        return "".join(rng.choices(_ALPHABETS[placeholder], k=int(length)))
    if placeholder in _NUMBER_RANGES:
        return str(rng.randint(*_NUMBER_RANGES[placeholder])).zfill(rng.choice((1, 2)))
    return _random_word(rng)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _with_check_digits(rng: random.Random, kind: str, value: str) -> str:
    """Set valid check digits on all IBANs and most cards. A mistyped card number is still PII."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.6:
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    return value
