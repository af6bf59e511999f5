"""Learn a document quality score from pairwise preferences (Bradley and Terry, 1952).

A document's strength is linear in its text features, and the probability that one document is
preferred to another is the logistic function of the difference in their strengths. Preferences only
determine differences, so the filtering threshold is a quantile of the whole corpus's strengths.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.measurements import measurements
from tillhouse.operators.frames import top_k
from tillhouse.runtime.scratch import materialize

# Each ratio is a (numerator, denominator) pair of measurement names.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_words", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
)
FEATURE_COUNT = 3 * len(_RATIO_FEATURES) + 1

# Strengths are clipped and rounded to multiples of 1/64, so their histogram is small and exact.
_BINS_PER_UNIT = 64
_MAX_STRENGTH = 256.0

_NUM_CANDIDATE_QUANTILES = 2_000


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Materialize and return each row's `doc_id` and `features`, computed from its text alone.

    A null or empty text has all-zero features, and long texts are never truncated. Null and
    duplicate ids are preserved, and other columns are ignored.
    """
    text_stats = documents.select("doc_id", measurements().alias("m")).select(
        "doc_id", "m.*"
    )
    ratios = [
        F.col(numerator) / F.greatest(denominator, F.lit(1))
        for numerator, denominator in _RATIO_FEATURES
    ]
    ratio_terms = [
        term for ratio in ratios for term in (F.sqrt(ratio), ratio, ratio * ratio)
    ]
    features = F.array(F.log1p("n_words"), *ratio_terms).cast("array<float>")
    return materialize(
        text_stats.select("doc_id", features.alias("features")), "text-features"
    )


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 20_000, pairs_per_document: int = 4
) -> DataFrame:
    """Build preference pairs with a `winner` of `quality` 1 and a `loser` of `quality` 0.

    Up to `max_per_label` documents per label are sampled by id hash, and each appears in at least
    `pairs_per_document` pairs. Rows with nulls are ignored and duplicate rows count once.
    """
    distinct_labels = (
        labels.where("doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    )
    positives, negatives = (
        top_k(
            distinct_labels.where(F.col("quality") == label),
            max_per_label,
            F.xxhash64("doc_id"),
        )
        for label in (1, 0)
    )
    ids_by_label = positives.union(negatives).selectExpr(
        "sort_array(collect_list(doc_id) FILTER (WHERE quality = 1)) AS good",
        "sort_array(collect_list(doc_id) FILTER (WHERE quality = 0)) AS bad",
    )
    max_class_size = F.greatest(F.size("good"), F.size("bad"))
    shifted_index = F.col("seat") + F.pmod(F.xxhash64("turn"), max_class_size)
    return (
        ids_by_label.where("size(good) > 0 AND size(bad) > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(pairs_per_document))))
        .withColumn("seat", F.explode(F.sequence(F.lit(0), max_class_size - 1)))
        .select(
            F.get("good", F.col("seat") % F.size("good")).alias("winner"),
            F.get("bad", (shifted_index % F.size("bad")).cast("int")).alias("loser"),
        )
    )


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 80_000,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Return the feature weights that minimize the logistic loss on `winner` and `loser` pairs.

    Pairs with an unknown document are ignored, and features are averaged over rows that share an
    id. If there are no usable pairs, all weights are 0.

    Args:
        features: The output of `extract_text_features`.
        preferences: Pairs of document ids in `winner` and `loser` columns.
        max_pairs: The maximum number of training pairs, sampled by hash. This bounds the data
            collected to the driver.
        penalty: The L2 regularization weight, relative to the mean loss.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = top_k(pairs, max_pairs, F.xxhash64("winner", "loser"))
    pairs = materialize(pairs, "preferences")
    doc_ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id")
    means = (
        F.avg(F.col("features")[index]).alias(f"f{index}")
        for index in range(FEATURE_COUNT)
    )
    doc_features = (
        features.join(F.broadcast(doc_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*means)
    )

    features_pdf = doc_features.toArrow().to_pandas().set_index("doc_id")
    pairs_pdf = pairs.toArrow().to_pandas()
    differences = (
        features_pdf.reindex(pairs_pdf.winner).to_numpy()
        - features_pdf.reindex(pairs_pdf.loser).to_numpy()
    )
    differences = differences[~np.isnan(differences).any(axis=1)]
    if not len(differences):
        return np.zeros(FEATURE_COUNT)
    # The minimum scale keeps a feature that barely varies across pairs from getting a huge weight.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    return fit_logistic(differences / scale, np.ones(len(differences)), penalty) / scale


def strengths(features: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return `doc_id` and `strength` for each row produced by `extract_text_features`."""
    raw_strength = sum(
        F.col("features")[index] * weight
        for index, weight in enumerate(weights.tolist())
    )
    clipped = F.greatest(
        F.least(raw_strength, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    rounded = F.rint(clipped * _BINS_PER_UNIT) / _BINS_PER_UNIT
    return features.select("doc_id", rounded.alias("strength"))


def strength_quantiles(ranked: DataFrame, fractions: np.ndarray) -> np.ndarray:
    """For each fraction, return the threshold that drops the most rows without exceeding it.

    All rows are counted. Thresholds lie midway between adjacent strengths, so ties are never split.
    """
    values, counts = _collect_histogram(ranked, F.count("*"))
    if not len(values):
        return np.zeros(len(fractions))
    thresholds = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    return thresholds[
        np.searchsorted(np.cumsum(counts), fractions * counts.sum(), side="right")
    ]


def find_best_quantile_threshold(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the corpus strength quantile that minimizes errors against the `quality` labels.

    Among tied thresholds, the one nearest their midpoint is chosen. Without labels, the threshold
    keeps every row.
    """
    thresholds = strength_quantiles(
        ranked, np.linspace(0, 1, _NUM_CANDIDATE_QUANTILES + 1)
    )
    labelled = ranked.distinct().join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    values, positive_counts, negative_counts = _collect_histogram(
        labelled, *(F.count_if(F.col("quality") == q) for q in (1, 0))
    )
    if not negative_counts.any():
        return float(thresholds[0])
    errors = np.concatenate([[0], np.cumsum(positive_counts - negative_counts)])[
        np.searchsorted(values, thresholds)
    ]
    best = thresholds[errors == errors.min()]
    return float(best[np.argmin(np.abs(best - (best[0] + best[-1]) / 2))])


def quality_score(threshold: float, score_at_threshold: float = 0.5) -> Column:
    """Map `strength` to a score between 0 and 1.

    By default, this is the probability of being preferred to a document at `threshold`.
    """
    log_odds = (
        F.col("strength")
        - threshold
        + math.log(score_at_threshold / (1 - score_at_threshold))
    )
    return 1 / (1 + F.exp(-log_odds))


def _collect_histogram(ranked: DataFrame, *count_exprs: Column) -> list[np.ndarray]:
    table = ranked.groupBy("strength").agg(*count_exprs).toArrow().sort_by("strength")
    return [column.to_numpy() for column in table.columns]
