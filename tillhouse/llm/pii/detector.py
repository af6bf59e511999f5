"""Train and apply a PII detector that scores candidate spans with gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.pii.boosting import BoostedTrees, fit_boosted_trees
from tillhouse.llm.pii.candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    CandidateGenerator,
    iter_scoring_spans,
    span_features,
)
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.pii.rules import Span
from tillhouse.operators.frames import top_k

_SCORING_BATCH_SIZE = 4_096
_CALIBRATION_FOLDS = 4
_CANDIDATE_SCHEMA = pa.schema(
    {
        "fold": pa.int64(),
        "kind": pa.string(),
        "personal": pa.bool_(),
        "x": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def select(
        self,
        text: str,
        rule_spans: Sequence[Span],
        generators: Iterable[CandidateGenerator] = CANDIDATE_GENERATORS,
    ) -> dict[Span, float]:
        """Return the spans to redact in addition to `rule_spans`, with their probabilities.

        Overlapping candidates are selected longest first, then by highest probability. A candidate
        that is already fully covered is skipped. A long secret gets the maximum probability over
        its `iter_scoring_spans` and is selected in full.
        """
        candidates = (
            span for generator in generators for span in generator.propose(text)
        )
        span_chunks = (
            (span, chunk) for span in candidates for chunk in iter_scoring_spans(span)
        )
        passing_scores = {}
        while batch := list(islice(span_chunks, _SCORING_BATCH_SIZE)):
            inputs = np.array(
                [span_features(text, *pair) for pair in batch], np.float32
            )
            probabilities = sigmoid(
                self.slope * self.trees.log_odds(inputs) + self.intercept
            ).tolist()
            for (span, _), probability in zip(batch, probabilities):
                if probability >= passing_scores.get(span, self.thresholds[span.kind]):
                    passing_scores[span] = probability

        covered, selected = np.zeros(len(text), bool), {}
        for span in rule_spans:
            covered[span.start : span.end] = True
        for span in sorted(
            passing_scores, key=lambda s: (s.start - s.end, -passing_scores[s], s)
        ):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected[span] = passing_scores[span]
        return selected


def fit_detector(
    examples: DataFrame, max_candidates: int = 100_000, target_precision: float = 0.98
) -> PiiDetector:
    """Train a detector on rows of `text` and `spans`, each with a `kind`, `start` and `end`.

    A candidate is positive if it exactly matches a labelled span. Candidates from a quarter of the
    texts are held out from training to calibrate probabilities and select thresholds. Null texts
    and span lists are treated as empty.

    Args:
        examples: The labelled texts.
        max_candidates: The maximum number of candidates to collect for fitting, sampled by hash.
        target_precision: The precision to aim for on each PII kind. No threshold is set below 0.5.

    Raises:
        ValueError: If there are too few positive or negative candidates.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)).alias("fold")
    candidates = examples.select("text", "spans", fold).mapInArrow(
        _iter_candidate_batches,
        "fold bigint, kind string, personal boolean, x array<float>",
    )
    sample = top_k(
        candidates, max_candidates, F.xxhash64("fold", "personal", "x")
    ).toArrow()
    kinds, labels, holdout = (
        np.asarray(sample[name]) for name in ("kind", "personal", "fold")
    )
    holdout = holdout == 0
    if any(len(set(labels[mask])) < 2 for mask in (holdout, ~holdout)):
        raise ValueError("the examples need more personal and more harmless spans")

    inputs = sample["x"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    trees = fit_boosted_trees(inputs[~holdout], labels[~holdout])
    kinds, labels = kinds[holdout], labels[holdout]
    calibration_inputs = np.column_stack(
        [trees.log_odds(inputs[holdout]), np.ones(len(labels))]
    )
    weights = fit_logistic(calibration_inputs, labels, penalty=1e-4)
    probabilities = sigmoid(calibration_inputs @ weights)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, *weights.tolist(), thresholds)


def fit_default_detector(spark: SparkSession) -> PiiDetector:
    """Train a corpus-independent detector on the built-in synthetic examples."""
    return fit_detector(generate_synthetic_examples(spark))


def _iter_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = (
            row for example in batch.to_pylist() for row in _label_candidates(**example)
        )
        while rows := list(islice(candidates, _SCORING_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _label_candidates(
    text: str | None, spans: list[dict] | None, fold: int
) -> Iterator[dict]:
    labelled_spans = {
        Span(span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    for span in {
        span
        for generator in CANDIDATE_GENERATORS
        for span in generator.propose(text or "")
    }:
        features = list(map(float, span_features(text, span)))
        yield {
            "fold": fold,
            "kind": span.kind,
            "personal": span in labelled_spans,
            "x": features,
        }


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets the target precision or selects nothing."""
    thresholds = np.linspace(0.5, 1, 101)
    selected = probabilities >= thresholds[:, None]
    meets_target = (selected & labels).sum(axis=1) >= target_precision * selected.sum(
        axis=1
    )
    return float(thresholds[meets_target].min(initial=1.0))
