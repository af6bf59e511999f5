"""Tests for URL verdicts against a brute-force reference, and for Bloom filter cascade exactness."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.comparison import collect_row_counts
from tests.llm.corpora import ascii_lower, read_stored_rows
from tests.tables import make_df
from tillhouse.llm.bloom import build_cascade
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import BLOCKED_HOST_KEYWORDS, apply_url_rules

RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}


def reference_url_verdict(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    keyword_verdict = (
        "allow"
        if set(re.split("[.-]", host)).isdisjoint(BLOCKED_HOST_KEYWORDS)
        else "block"
    )
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: len(rule[0]),
            default=(None, keyword_verdict),
        ),
    )


def test_verdicts_match_reference_without_join_or_shuffle(spark, corpus, capsys):
    verdicts_df = url_verdicts(spark, corpus)
    pages = read_stored_rows(corpus, "pages", "page_id", "url")
    assert collect_row_counts(verdicts_df) == Counter(
        (page_id, *reference_url_verdict(url)) for page_id, url in pages
    )
    verdicts_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000, numPartitions=2).selectExpr(
        "concat('host-', id % 50000) AS key"
    )
    members_df = spark.range(0, 70_000, 7, numPartitions=2).selectExpr(
        "concat('host-', id) AS key"
    )
    cascade = build_cascade(members_df, universe_df)
    is_member = cascade.contains(pa.array(f"host-{i}" for i in range(50_000)))
    assert is_member.tolist() == [i % 7 == 0 for i in range(50_000)]
    assert len(cascade.levels) >= 3
    with pytest.raises(ValueError, match="in parts"):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_block_wins_ties_and_incomplete_rules_are_ignored(spark):
    pages_df = make_df(
        spark, [("http://a.test/x",), ("http://b.test/x",), (None,)], url="string"
    )
    rules = [("allow", "a.test", "/"), ("block", "A.test", "/")]
    rules += [("block", "", ""), (None, "b.test", "")]
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, rules, **RULE_SCHEMA)
    ).select("rule", "verdict")
    assert collect_row_counts(verdicts_df) == {
        ("a.test/", "block"): 1,
        (None, "allow"): 2,
    }
    default_verdicts_df = apply_url_rules(pages_df, make_df(spark, [], **RULE_SCHEMA))
    assert collect_row_counts(default_verdicts_df.select("verdict")) == {("allow",): 3}
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            pages_df, make_df(spark, [("deny", "a.test", "/")], **RULE_SCHEMA)
        )


def test_lists_too_large_for_one_cascade_are_applied_in_multiple_passes(spark):
    ids_df = spark.range(3_000, numPartitions=2)
    pages_df = ids_df.selectExpr(
        "id", "concat('http://www.h', id, '.test/a/b') AS url", "0 AS `a.b`"
    )
    hosts_df = ids_df.selectExpr("id", "concat('h', id, '.test') AS host")
    allow_rules_df = hosts_df.filter("id % 3 = 0").selectExpr(
        "'allow' AS verdict", "host", "'/a/' AS path"
    )
    block_rules_df = hosts_df.filter("id % 5 = 0").selectExpr(
        "'block' AS verdict", "host", "'/' AS path"
    )

    def make_expected_row(page_id: int) -> tuple:
        if page_id % 3 == 0:
            return page_id, f"h{page_id}.test/a/", "allow"
        if page_id % 5 == 0:
            return page_id, f"h{page_id}.test/", "block"
        return page_id, None, "block" if page_id % 2 else "allow"

    rules_df = allow_rules_df.union(block_rules_df)
    blocked_hosts_df = hosts_df.filter("id % 2 = 1")
    verdicts_df = apply_url_rules(
        pages_df, rules_df, blocked_hosts_df, bytes_per_pass=12_000
    )
    assert collect_row_counts(verdicts_df.select("id", "rule", "verdict")) == Counter(
        map(make_expected_row, range(3_000))
    )
