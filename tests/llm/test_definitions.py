"""Test queries that can be expressed in SQL against their SQL definitions."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.definitions import load_definition
from tillhouse.llm import queries

QUERIES_BY_DEFINITION = {
    "llm/near_duplicate_groups": queries.near_duplicates,
    "llm/benchmark_hits": queries.benchmark_contamination,
    "llm/url_verdicts": queries.url_verdicts,
    "llm/rule_verdicts": queries.rule_verdicts,
}


@pytest.mark.parametrize("name", QUERIES_BY_DEFINITION)
def test_query_matches_sql_definition(spark, corpus, name):
    assert_matches_sql(
        QUERIES_BY_DEFINITION[name](spark, corpus), load_definition(name), corpus
    )
