"""Corpus directory fixtures shared by all operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, random_words, write_corpus

EDGE_CASE_BENCHMARK = [
    (10, " ".join(random_words(2, 30)[5:]).upper().replace("É", "é")),
    (9, ", ".join(random_words(2, 12))),
    (9, "one"),
    (None, "a text without"),
    (3, None),
    (4, "?!"),
    (5, "line line"),
    (5, "line line"),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://planet/",
    "HTTP://A.Example.NET/en/x?next=http://example.com/de/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://example.com?x=/de/",
    "http://example.com/de/#/en/",
    "http://É.org/fr/é\nmore",
    "http://casino.org/fr/",
    "http://free-bets.example.org/en/",
    "http://alphabets.example.org/en/",
    "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (4, 1),
        (4, 1),
        (9, 1),
        (7, 0),
        (8, 0),
        (6, None),
        (None, 0),
        (404, 0),
        (4, 0),
    ]
    pages = [*enumerate(EDGE_CASE_URLS), (None, "http://net/"), (5, "http://net/")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_DOCUMENTS,
        labels,
        EDGE_CASE_BENCHMARK,
        pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
