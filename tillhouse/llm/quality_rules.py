"""Heuristic quality rules, evaluated once into a metrics table with a failure bitmask.

The table holds a few metrics per document. Policies are sets of rules, so evaluating another
policy or running a rule ablation reads only the metrics and never rescans the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.measurements import measurements
from tillhouse.operators.frames import create_literal_df
from tillhouse.runtime.scratch import materialize

# Failure predicate for each rule, given a text's metrics. A rule's position determines its bit,
# and persisted metrics tables depend on that order: append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 2 * m.n_repeat_words > m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "mostly_capitals": lambda m: 5 * m.n_capitals > 2 * m.word_chars,
    "mostly_digits": lambda m: 2 * m.n_digits > m.word_chars,
    "mostly_repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "dominant_word": lambda m: 10 * m.n_top_word > 3 * m.n_words,
    "some_repeated_lines": lambda m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "few_sentences": lambda m: 100 * m.n_stops < m.n_words,
    "short_lines": lambda m: m.n_words < 3 * m.n_lines,
    "too_long": lambda m: m.n_words > 100_000,
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept. Bump the version when the rules change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def objections(self, failures: Column) -> Column:
        """Restrict a document's failure bitmask to the rules in this policy."""
        return failures.bitwiseAND(self.mask)


MINIMAL_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "mostly_capitals",
        "mostly_digits",
        "mostly_repeated_lines",
        "dominant_word",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "few_sentences",
        "short_lines",
        "too_long",
    ),
)


def build_quality_metrics(
    documents: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Materialize and return `doc_id`, the text metrics and the `failures` bitmask for every row.

    Writes a new Parquet table at `output_path`, or a scratch table if no path is given. Null or
    empty text has no words and fails only `too_short`; long text is never truncated. Rows with
    null or duplicate ids each produce their own output row, an empty corpus produces an empty
    table, and other columns are ignored.
    """
    measured_df = documents.select("doc_id", measurements().alias("measured"))
    metrics_df = measured_df.select(
        "doc_id", "measured.*", _failure_bitmask(F.col("measured")).alias("failures")
    )
    if output_path is None:
        return materialize(metrics_df, "rule-ledger")
    metrics_df.write.parquet(output_path)
    return documents.sparkSession.read.parquet(output_path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a `kept` flag and the `policy_version` that produced it to a metrics table."""
    passes_policy = policy.objections(F.col("failures")) == 0
    return metrics_df.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns.

    The bitmask is computed inside the filter, so the text is scanned once and never shuffled.
    """
    return documents.filter(policy.objections(_failure_bitmask(measurements())) == 0)


def rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the impact of adding each individual rule to a policy, or removing it.

    Returns:
        `rule`, `in_policy`, the number of documents `failing` the rule, and the
        `decided_documents` and `decided_words` counts for documents that fail it and no other
        rule in the policy.
    """
    counts_by_mask = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures, bit = F.col("failures"), F.col("bit")
    passes_other_rules = policy.objections(failures.bitwiseXOR(bit)) == 0
    counts_by_bit = (
        counts_by_mask.withColumn("bit", F.explode(F.lit(list(RULE_BITS.values()))))
        .filter(failures.bitwiseAND(bit) != 0)
        .groupBy("bit")
        .agg(
            F.sum("documents").alias("failing"),
            F.sum(F.when(passes_other_rules, F.col("documents"))).alias(
                "decided_documents"
            ),
            F.sum(F.when(passes_other_rules, F.col("words"))).alias("decided_words"),
        )
    )
    rule_rows = (
        (value, rule, rule in policy.rules) for rule, value in RULE_BITS.items()
    )
    rules_df = create_literal_df(
        metrics_df.sparkSession,
        rule_rows,
        bit="bigint",
        rule="string",
        in_policy="boolean",
    )
    return rules_df.join(counts_by_bit, "bit", "left").drop("bit").fillna(0)


def _failure_bitmask(metrics: Column) -> Column:
    return sum(
        fails(metrics).cast("bigint") * RULE_BITS[rule] for rule, fails in RULES.items()
    )
