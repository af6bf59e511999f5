"""Test the multi-pattern contamination search against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from tests.comparison import collect_row_counts
from tests.llm.corpora import make_documents_df, ascii_lower, read_stored_rows
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_contamination


def reference_contamination(
    documents: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_ngram[words[start : start + length]])
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_contamination_matches_reference(spark, corpus):
    results = reference_contamination(
        read_stored_rows(corpus),
        read_stored_rows(corpus, "benchmark", "item_id", "text"),
        10,
    )
    assert collect_row_counts(benchmark_contamination(spark, corpus)) == Counter(
        (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, item_ids in results
    )


def test_multi_pass_search_finds_all_matches_with_small_vocabulary(spark, cluster_like):
    rng = random.Random(0)

    def generate_rows(count: int, min_words: int, max_words: int) -> list[tuple]:
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices("abcd", k=length)) for length in lengths)
        )

    documents = [
        *generate_rows(60, 0, 12),
        *generate_rows(20, 200, 400),
        (None, "a b"),
    ] * 2
    items = generate_rows(25, 3, 12)
    docs_df = make_documents_df(spark, documents)
    benchmark_df = spark.createDataFrame(items, "item_id int, text string").coalesce(1)
    expected = reference_contamination(documents, items, 6)

    actual = find_contamination(
        docs_df, benchmark_df, window=6, bytes_per_pass=150
    ).collect()
    assert Counter(repr(tuple(row)) for row in actual) == Counter(map(repr, expected))
    clean_df = drop_contaminated(docs_df, benchmark_df, window=6, bytes_per_pass=150)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df.select("doc_id")) == Counter(
        (row[0],) for row in expected if not row[2]
    )
