"""Test LSH-based license detection against brute-force scoring of every template and text."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpora import make_documents_df, random_words, read_stored_rows
from tillhouse.llm import licenses
from tillhouse.llm.license_templates import LICENSES, TERMS, License
from tillhouse.llm.queries import license_notices


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


TEMPLATE_SHINGLES = {
    license: list(map(shingles, license.templates)) for license in sorted(LICENSES)
}


def reference_license_scan(text: str | None) -> tuple:
    text_shingles = shingles(text)
    best_scores = {
        license: max(len(s & text_shingles) / len(s) for s in sets)
        for license, sets in TEMPLATE_SHINGLES.items()
    }
    matches = {license: score for license, score in best_scores.items() if score >= 0.8}
    terms = max((license.terms for license in matches), key=TERMS.index, default=None)
    return [license.name for license in matches], list(matches.values()), terms


def assert_matches_reference(actual_df, documents: list[tuple]) -> None:
    expected = Counter(
        repr((doc_id, *reference_license_scan(text))) for doc_id, text in documents
    )
    assert Counter(repr(tuple(row)) for row in actual_df.collect()) == expected


def test_license_scan_matches_reference(spark, corpus):
    assert_matches_reference(license_notices(spark, corpus), read_stored_rows(corpus))


def test_full_edited_and_truncated_templates_match_reference_at_each_offset(spark):
    texts = []
    for words in (
        template.split() for license in LICENSES for template in license.templates
    ):
        middle = len(words) // 2
        for passage in (
            words,
            [*words[:middle], "edited", *words[middle + 1 :]],
            words[:middle],
        ):
            padded_passages = (
                [*random_words(1, n), *passage, *random_words(2, n % 3)]
                for n in range(9)
            )
            texts += [" ".join(text).upper() for text in padded_passages]
    documents = list(enumerate(texts))
    assert sum(bool(reference_license_scan(text)[0]) for text in texts) > len(texts) / 3
    assert_matches_reference(
        licenses.scan_licenses(make_documents_df(spark, documents)), documents
    )


@pytest.mark.parametrize(
    "similarity", [licenses.min_window_similarity(1, 0.8), 0.5, 0.9]
)
def test_lsh_bands_meet_false_negative_bound(similarity):
    bands = licenses.choose_bands(similarity, 1e-6)
    assert bands.collision_probability(similarity) >= 1 - 1e-6
    assert bands.count * bands.rows <= 128 and (bands.rows > 1) == (similarity >= 0.5)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan_licenses(
            make_documents_df(spark, []), [License("X", "reserved", ("X only",))]
        )


def test_multi_pass_scan_matches_reference(spark, cluster_like):
    templates = [template for license in LICENSES for template in license.templates]
    documents = [*enumerate(templates), (0, " and ".join(templates)), (1, None)]
    documents += [(None, templates[-1])] * 40
    docs_df = make_documents_df(spark, documents)
    chars_per_pass = sum(map(len, templates)) // 3
    assert_matches_reference(
        licenses.scan_licenses(docs_df, characters_per_pass=chars_per_pass), documents
    )
    with pytest.raises(ValueError, match="over 10 characters"):
        licenses.scan_licenses(docs_df, characters_per_pass=10)
