"""Apply the PII rules and a detector to a corpus in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii.candidates import CANDIDATE_GENERATORS, PII_KINDS
from tillhouse.llm.pii.detector import PiiDetector
from tillhouse.llm.pii.rules import find_rule_spans
from tillhouse.llm.texts import apply_text_udf

_RULE_TRIGGER = r"@|[0-9][ ().-]*[0-9]"
_TRIGGERS = (*(generator.trigger for generator in CANDIDATE_GENERATORS), _RULE_TRIGGER)

_SPANS_SQL_TYPE = "array<struct<kind string, start bigint, end bigint, by_rule boolean, chance double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
            "chance": pa.float64(),
        }
    )
)


def find_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a `spans` column of detected PII, sorted by start offset and then in `PII_KINDS` order.

    Each span has a `kind`, `start` and `end` offsets in code points, a `by_rule` flag for rule
    matches, and its PII probability in `chance`. Spans may overlap. A null or empty text has no
    spans, and long texts are never truncated. All rows and columns are preserved regardless of
    document id, except that an existing `spans` column is replaced.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = [[] for _ in range(len(texts))]
        for index, _, spans in _scan(texts, detector):
            spans_per_text[index] = spans
        return pa.array(spans_per_text, _SPANS_ARROW_TYPE)

    return documents.withColumn("spans", apply_text_udf(find_spans, _SPANS_SQL_TYPE))


def redact_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null texts stay null, and all rows
    and all other columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for index, text, spans in _scan(texts, detector):
            redacted_texts[index] = "".join(_iter_redacted_parts(text, spans)).encode(
                errors="surrogateescape"
            )
        return pa.array(redacted_texts, pa.binary())

    redacted = apply_text_udf(redact, "binary").cast("string")
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def _scan(
    texts: pa.Array, detector: PiiDetector
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield the index, decoded text and sorted spans of each text that contains PII."""
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(_TRIGGERS))
    )
    texts = texts.take(matched_indices)
    trigger_matches = zip(
        *(pc.match_substring_regex(texts, trigger).to_pylist() for trigger in _TRIGGERS)
    )
    for index, text_bytes, (*generator_mask, rules_triggered) in zip(
        matched_indices, texts.to_pylist(), trigger_matches
    ):
        text = text_bytes.decode(errors="surrogateescape")
        rule_spans = list(find_rule_spans(text)) if rules_triggered else []
        model_spans = detector.select(
            text, rule_spans, compress(CANDIDATE_GENERATORS, generator_mask)
        )
        spans = [(*span, True, 1.0) for span in rule_spans]
        spans += [
            (*span, False, probability) for span, probability in model_spans.items()
        ]
        if spans:
            yield index, text, sorted(
                spans, key=lambda s: (s[1], PII_KINDS.index(s[0]), s[2])
            )


def _iter_redacted_parts(text: str, spans: Iterable[tuple]) -> Iterator[str]:
    cursor = 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]
