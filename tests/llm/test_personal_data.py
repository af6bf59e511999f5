"""Test rule-based and boosted-tree PII detection. Addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.comparison import collect_row_counts
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, read_stored_rows
from tillhouse.llm.pii.boosting import fit_boosted_trees
from tillhouse.llm.pii.candidates import CANDIDATE_GENERATORS
from tillhouse.llm.pii.detector import fit_default_detector, fit_detector
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.pii.redaction import find_personal_data, redact_personal_data
from tillhouse.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "😀 write to ann.lee@mail.example.com, please": "😀 write to [EMAIL], please",
    "or to ann [at] example [dot] com today": "or to [EMAIL] today",
    "from 192.0.2.17 and 2001:db8::17 again": "from [IP] and [IP] again",
    "paid with 4111 1111 1111 1111 once": "paid with [CARD] once",
    "both 4111111111111111 5500000000000004 work": "both [CARD] [CARD] work",
    "call (202) 555-0143 or +1 202 555 0188 now": "call [PHONE] or [PHONE] now",
    "SSN 123-45-6789, born 1984-07-21 there": "SSN [NATIONAL_ID], born [BIRTH_DATE] there",
    "to DE89370400440532013000 soon": "to [IBAN] soon",
    'token = "0f3a9c1be47d2850a6c3f19b7e40d5a2c8b1e6f7" here': 'token = "[SECRET]" here',
}

NON_PII_TEXTS = [
    "commit 0f3a9c1be47d2850a6c3f19b7e40d5a2c8b1e6f7 fixed it",
    "released 2021-07-21 and again in 2019-2023",
    "order number 2025550143 came to 1234.50 in all",
    "ISBN 978-3-161-48410-0 has 1048576 letters",
]


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "card":
        luhn_terms = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return (
            14 <= len(digits) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
        )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 10 <= len(digits) <= 15


def reference_rule_spans(text: str | None) -> list[tuple]:
    text = text or ""
    pii_types = [
        pii_type for pii_type in PATTERNS if pii_type != "email" or "@" in text
    ]
    matches = [
        (pii_type, match)
        for pii_type in pii_types
        for match in re.finditer(PATTERNS[pii_type], text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_default_detector(spark)


def test_rule_spans_match_reference_and_prose_is_not_flagged(spark, corpus):
    rows = personal_data(spark, corpus).collect()
    expected = Counter()
    spans_by_digest = {}
    for doc_id, text in read_stored_rows(corpus):
        spans = [":".join(map(str, span)) for span in reference_rule_spans(text)]
        counts = (
            sum(span.startswith(pii_type) for span in spans) for pii_type in PATTERNS
        )
        digest = sha256(",".join(spans).encode()).hexdigest()
        expected[doc_id, *counts, digest] += 1
        spans_by_digest[digest] = set(spans)
    assert Counter(row[:6] for row in rows) == expected
    assert all(
        spans_by_digest[row.base_sha256] <= set(row.spans.split(",")) for row in rows
    )
    candidate_ids = {
        doc_id
        for doc_id, text in read_stored_rows(corpus)
        if re.search(r"\d\d|@", text or "")
    }
    assert {row.doc_id for row in rows if row.spans} <= candidate_ids


def test_rule_spans_match_reference_on_fuzzed_text(spark, detector):
    fragments = [
        *"@@..- +(a%é",
        "b.c",
        "1.",
        "0255.",
        "256",
        "7",
        "4111 1111",
        "11111111",
        "+1 202",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), detector
    ).collect()
    for row in rows:
        assert [span[:3] for span in row.spans if span.by_rule] == reference_rule_spans(
            row.text
        )
    assert {span[0] for text in texts for span in reference_rule_spans(text)} == set(
        PATTERNS
    )


def test_redacts_by_format_and_context_and_preserves_other_text(spark, detector):
    long_runs = ["7" * 100_000, "a" * 100_000 + "@", "9" * 5_000 + ".1.1.1"]
    non_pii_docs = [*EDGE_CASE_DOCUMENTS, *enumerate([*NON_PII_TEXTS, *long_runs])]
    docs_df = make_documents_df(spark, [*non_pii_docs, *enumerate(REDACTIONS)])
    redacted_df = redact_personal_data(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = Counter([*non_pii_docs, *enumerate(REDACTIONS.values())])
    assert (
        collect_row_counts(redacted_df.select("doc_id", "text")) - expected == Counter()
    )


def test_long_secrets_are_fully_redacted(spark, detector):
    # These tokens are randomly generated test data, not real credentials.
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=length)) for length in (257, 300, 10_000)]
    templates = ("token={} here", 'key: "{}" here', "see {} here")
    cases = [(template, token) for template in templates for token in tokens]
    docs_df = make_documents_df(
        spark, enumerate(template.format(token) for template, token in cases)
    )
    redacted = dict(
        redact_personal_data(docs_df, detector).select("doc_id", "text").collect()
    )
    assert redacted == {
        i: template.format("[SECRET]") for i, (template, _) in enumerate(cases)
    }


def test_high_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 10_000).tail(2_000)
    expected = {(row.text, *span) for row in examples for span in row.spans}
    predicted = {
        (row.text, *span) for row in examples for span in detector.select(row.text, [])
    }
    assert len(predicted & expected) >= 0.96 * max(len(predicted), len(expected))
    for generator in CANDIDATE_GENERATORS:
        candidate_texts = [
            row.text for row in examples if any(generator.propose(row.text))
        ]
        assert candidate_texts and all(
            re.search(generator.trigger, text) for text in candidate_texts
        )


def test_rejects_training_data_without_pii_spans(spark):
    with pytest.raises(ValueError, match="more personal"):
        fit_detector(generate_synthetic_examples(spark, 200).filter("size(spans) = 0"))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3_000, 3))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0)
    trees = fit_boosted_trees(features[:2_000], labels[:2_000])
    assert np.mean((trees.log_odds(features[2_000:]) > 0) == labels[2_000:]) > 0.97
