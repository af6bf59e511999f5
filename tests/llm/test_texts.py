"""Tests for vectorized word splitting and hashing against a per-text regex reference."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.texts import ALPHANUMERIC, NOT_SPACE, WordBatch, chunk_bounds

TEXTS = st.lists(st.text("aAbé \n\t,\x00\x85", max_size=40), max_size=6)
PATTERNS = {
    NOT_SPACE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_words_match_regex_and_only_equal_words_share_a_hash(texts, word_bytes):
    batch = WordBatch(pa.array([b"left out", *map(str.encode, texts)])[1:], word_bytes)
    expected = [
        re.findall(PATTERNS[word_bytes], text.encode().lower()) for text in texts
    ]
    actual = [batch.data[start:end] for start, end in zip(batch.starts, batch.ends)]
    assert actual == [word for words in expected for word in words]
    assert batch.counts.tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(batch.hashes))
        == len(set(zip(actual, batch.hashes)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_chunks_cover_each_text_exactly_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text for bounds in chunk_bounds(array, 16) for text in array[bounds].to_pylist()
    ] == texts
