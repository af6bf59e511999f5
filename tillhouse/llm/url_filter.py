"""Apply URL allowlists and blocklists to pages without a join.

Each URL is expanded into the keys of all list entries that could match it. A Bloom filter cascade,
built over the keys of all pages, then tests those keys for exact membership. This avoids join
skew, even if a single host accounts for a third of the pages.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import MAX_CASCADE_BYTES, build_partitioned_cascades
from tillhouse.runtime.scratch import materialize

# Keywords that flag a host as gambling, pornography or spam when they match a whole hostname token.
BLOCKED_HOST_KEYWORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# No valid hostname is longer, and few servers accept a longer path. These limits bound the number
# of distinct entry shapes (host label count and path length).
_MAX_HOST_LENGTH = 253
_MAX_PATH_LENGTH = 2048

# Each key has a five-letter list prefix: "allow" or "block" for a rule, or this for a blocked host.
_HOST_LIST = "hosts"
_LIST_LENGTH = len(_HOST_LIST)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`; empty for a null URL or one without `://`."""
    return _url_part(url, 2)


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Iterable[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Return each distinct `host` that contains a keyword as a dot- or hyphen-delimited token."""
    hosts = pages.select(url_host(F.col("url")).alias("host"))
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[.-]"), keyword_array)
    ).distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    bytes_per_pass: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule` and a `verdict` to each page.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The
    longest match takes precedence, with ties going to block rules. If no rule matches, `rule` is
    null and the page is allowed unless its host or a parent domain is in `blocked_hosts`.

    A null or malformed URL has an empty host and path, and is allowed. URLs may be of any length.
    All rows are preserved, including duplicates, as are all columns except those replaced by an
    output column of the same name. List entries with a null field or an empty host are ignored,
    and both the pages and the lists may be empty.

    Args:
        pages: Rows with a `url`. Must be deterministic, because they are scanned more than once.
        rules: Rows of `verdict` (`allow` or `block`), `host` and `path` (empty or `/`-prefixed).
        blocked_hosts: Rows with a `host`.
        bytes_per_pass: Maximum cascade size per task; the default fits 26 million entries. Longer
            lists take multiple passes, with the pages materialized between passes.
    """
    parsed_df = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    entries = materialize(_build_rule_entries(rules, blocked_hosts), "url-lists")
    candidate_keys = _candidate_join_keys(entries)
    cascades = build_partitioned_cascades(
        entries.select(F.concat("list", "host", "path").alias("key")),
        parsed_df.select(F.explode(candidate_keys).alias("key")),
        bytes_per_pass,
    )
    matched_df = parsed_df.withColumn(
        "rule", next(cascades).listed_among(candidate_keys)
    )
    for cascade in cascades:
        matched_df = materialize(matched_df, "fitted-pages")
        matched_df = matched_df.withColumn(
            "rule", F.concat("rule", cascade.listed_among(candidate_keys))
        )

    def precedence(key: Column) -> Column:
        return F.struct(~key.startswith(_HOST_LIST), F.length(key), key.alias("key"))

    resolved_df = matched_df.withColumn(
        "rule", F.array_max(F.transform("rule", precedence)).key
    )
    key = F.col("rule")
    return resolved_df.withColumns(
        {
            "rule": F.when(
                ~key.startswith(_HOST_LIST), F.substr(key, F.lit(_LIST_LENGTH + 1))
            ),
            "verdict": F.when(~key.startswith("allow"), "block").otherwise("allow"),
        }
    )


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    entries = rules.selectExpr("verdict AS list", "host", "path").dropna()
    is_valid = F.col("list").isin("allow", "block") & F.col("path").rlike("^(/|$)")
    entries = entries.filter(
        _assert_true(is_valid, "a rule needs allow or block and a path from / on")
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(F.lit(_HOST_LIST), "host", F.lit(""))
        )
    within_limits = (F.length("host") <= _MAX_HOST_LENGTH) & (
        F.length("path") <= _MAX_PATH_LENGTH
    )
    return entries.filter(
        F.when(
            F.col("host") != "", _assert_true(within_limits, "a list entry is too long")
        )
    ).withColumn("host", _lower_ascii(F.col("host")))


def _candidate_join_keys(entries: DataFrame) -> Column:
    """Build lookup keys from a page's `host` suffix and `path` prefix for each entry shape."""
    shape = F.expr(
        "struct(list, size(split(host, '[.]')) AS labels, length(path) AS characters)"
    )
    shapes_json = entries.agg(F.to_json(F.collect_set(shape))).first()[0]
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<list string, labels int, characters int>>"
    )
    candidate_shapes = F.filter(
        shapes, lambda shape: shape.characters <= F.length("path")
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        return F.concat(shape.list, domain, F.left("path", shape.characters))

    return F.transform(candidate_shapes, build_key)


def _assert_true(condition: Column, error_prefix: str) -> Column:
    message = F.concat_ws(" ", F.lit(f"{error_prefix}:"), "list", "host", "path")
    return F.when(condition, True).otherwise(F.raise_error(message))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
