"""Text statistics used by the quality rules and the quality ranker."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.arrays import (
    hash_combine,
    hash_slices,
    offsets_to_segment_ids,
    make_struct_array,
    segment_sums,
)
from tillhouse.llm.texts import WordBatch, apply_text_udf

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_stops": "full stops, question marks and exclamation marks",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in a run of three that occurs more than once",
}

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".?!",
}
_BYTE_LOOKUP_TABLES = {
    name: bytes(chr(byte) in characters for byte in range(256))
    for name, characters in _COUNTED_CHARACTERS.items()
}
_UTF8_CONTINUATION = bytes(0x80 <= byte < 0xC0 for byte in range(256))


def measurements() -> Column:
    """Return a struct of case-sensitive `MEASUREMENTS` for `text`. All are 0 for a null text."""
    return apply_text_udf(
        _measure_texts, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts, lower=False)
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    return make_struct_array(
        n_words=words.counts,
        word_chars=word_bytes - _count_bytes(words, _UTF8_CONTINUATION),
        **{
            name: _count_bytes(words, table)
            for name, table in _BYTE_LOOKUP_TABLES.items()
        },
        **_line_counts(words),
        **_repetition_counts(words),
    )


def _count_bytes(words: WordBatch, table: bytes) -> np.ndarray:
    match_positions = np.flatnonzero(np.frombuffer(words.data.translate(table), bool))
    return np.diff(np.searchsorted(match_positions, words.text_offsets))


def _line_counts(words: WordBatch) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    line_keys = hash_combine(
        offsets_to_segment_ids(offsets), hash_slices(words.data, starts, ends)
    )
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": segment_sums(
            pd.Series(line_keys).duplicated().to_numpy(), offsets
        ),
    }


def _repetition_counts(words: WordBatch) -> dict[str, np.ndarray]:
    text_ids = words.owners()
    word_keys = hash_combine(text_ids, words.hashes)

    # Codes are assigned in order of appearance, so each text gets its own contiguous range.
    codes, _ = pd.factorize(word_keys)
    frequencies = np.bincount(codes)
    code_to_text_id = np.empty(len(frequencies), np.int64)
    code_to_text_id[codes] = text_ids
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, code_to_text_id, frequencies)

    # A trigram that crosses a text boundary has a unique sequence of text IDs, so it never repeats.
    trigram_keys = hash_combine(
        hash_combine(word_keys[:-2], word_keys[1:-1]), word_keys[2:]
    )
    repeat_starts = np.flatnonzero(pd.Series(trigram_keys).duplicated(keep=False))
    in_repeated_trigram = np.zeros(len(word_keys), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_distinct_words": np.bincount(
            code_to_text_id, minlength=len(top_word_counts)
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": segment_sums(in_repeated_trigram, words.offsets),
    }
