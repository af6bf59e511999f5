"""Detect license notices with MinHash LSH over sliding windows, using only Spark built-ins.

Documents and templates are lowercased, stripped of punctuation and split into three-word shingles,
which are grouped into windows with 50% overlap. A template is a candidate when one of its windows
shares an LSH band with a document window, and a match if it meets the containment threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import ROW_KEY, with_row_key
from tillhouse.llm.license_templates import LICENSES, TERMS, License
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = WINDOW_SHINGLES // 2

# Maximum characters of template text to broadcast in one pass.
CHARACTERS_PER_PASS = 200_000

_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


class _Template(NamedTuple):
    license: str
    strictness: int
    text: str


class LshBands(NamedTuple):
    """LSH parameters: a window's signature has `count` bands of `rows` MinHash values each."""

    count: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.count


def choose_bands(
    similarity: float, miss_probability: float, max_hashes: int = 128
) -> LshBands:
    """Choose bands whose false negative rate at `similarity` is at most `miss_probability`.

    Uses as many rows per band as `max_hashes` allows, with a minimum of one.
    """

    def get_required_bands(rows: int) -> LshBands:
        return LshBands(
            math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows))),
            rows,
        )

    rows = 1
    while math.prod(get_required_bands(rows + 1)) <= max_hashes:
        rows += 1
    return get_required_bands(rows)


def min_window_similarity(num_shingles: int, containment: float) -> float:
    """Return a lower bound on the best window similarity of a template and a matching passage.

    Missing shingles split the shared ones into contiguous runs. The longest run, capped at
    `WINDOW_STEP` + 1, fits entirely within one window of both the passage and the template.
    """
    min_shared = math.ceil(containment * num_shingles)
    run_length = min(
        math.ceil(min_shared / (num_shingles - min_shared + 1)), WINDOW_STEP + 1
    )
    return run_length / (
        WINDOW_SHINGLES + min(num_shingles, WINDOW_SHINGLES) - run_length
    )


def scan_licenses(
    documents: DataFrame,
    licenses: Sequence[License] = LICENSES,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
    characters_per_pass: int = CHARACTERS_PER_PASS,
) -> DataFrame:
    """Detect the licenses in each document by matching its text against their templates.

    Null texts and texts under three words match nothing, and long texts are never truncated.
    Returns one row per input row, even for null or duplicate IDs, so an empty corpus returns no
    rows. Extra columns are ignored.

    Args:
        documents: The corpus to scan.
        licenses: Licenses to detect. Every template must have at least three words.
        containment: Minimum fraction of a template's shingles that the text must contain.
        miss_probability: Maximum probability that LSH fails to retrieve a template matched by a
            single passage.
        characters_per_pass: Maximum characters of template text per pass over the corpus, and
            therefore the maximum template length. Does not affect the match criteria.

    Returns:
        `doc_id`, the sorted names of the matched `licenses`, their highest `containments` in the
        same order, and the most restrictive of their `terms` (null if nothing matches).
    """
    containment_dfs = []
    for batch in _batch_templates(licenses, characters_per_pass):
        templates_df = _build_template_shingles(documents.sparkSession, batch)
        shingle_sets = [
            row.template_set for row in templates_df.select("template_set").collect()
        ]
        if not shingle_sets or not all(shingle_sets):
            raise ValueError(
                f"there must be templates, each of at least {SHINGLE_WORDS} words"
            )
        similarity = min(
            min_window_similarity(len(shingles), containment)
            for shingles in shingle_sets
        )
        bands = choose_bands(similarity, miss_probability)
        windows_df = materialize(
            _candidate_windows(documents, set().union(*shingle_sets)), "notices"
        )
        containment_dfs.append(_verify_candidates(windows_df, templates_df, bands))

    matches_df = (
        union_all(containment_dfs)
        .filter(F.col("held") >= containment)
        .groupBy(*ROW_KEY, "license")
        .agg(F.max("held").alias("held"), F.max("strictness").alias("strictness"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("license", "held"))).alias("matches"),
            F.max("strictness").alias("strictness"),
        )
    )
    row_keys_df = windows_df.select("doc_id", *ROW_KEY)
    return lookup_join(row_keys_df, matches_df, how="left").select(
        "doc_id",
        F.coalesce("matches.license", F.array()).alias("licenses"),
        F.coalesce("matches.held", F.array()).alias("containments"),
        F.get(F.lit(list(TERMS)), "strictness").alias("terms"),
    )


def _batch_templates(
    licenses: Sequence[License], max_chars: int
) -> Iterator[list[_Template]]:
    """Yield one or more batches of templates, each totalling at most `max_chars` characters."""
    batch, remaining_chars = [], max_chars
    for name, terms, texts in licenses:
        for text in texts:
            if len(text) > max_chars:
                raise ValueError(
                    f"a template of {name} has over {max_chars} characters"
                )
            if len(text) > remaining_chars:
                yield batch
                batch, remaining_chars = [], max_chars
            batch.append(_Template(name, TERMS.index(terms), text))
            remaining_chars -= len(text)
    yield batch


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[_Template]
) -> DataFrame:
    rows = ((template_id, *template) for template_id, template in enumerate(templates))
    templates_df = create_literal_df(
        spark, rows, template="int", license="string", strictness="int", text="string"
    )
    return _with_shingles(templates_df).withColumn(
        "template_set", F.array_distinct("shingles")
    )


def _verify_candidates(
    windows_df: DataFrame, templates_df: DataFrame, bands: LshBands
) -> DataFrame:
    """Find candidate document-template pairs with LSH and compute their containment as `held`."""
    candidate_docs_df = windows_df.filter("size(known) > 0")
    index_df = _with_bands(
        templates_df.withColumn("windows", _shingle_windows()), bands
    )
    candidate_pairs_df = (
        _with_bands(candidate_docs_df, bands)
        .join(F.broadcast(index_df.select("band", "template").distinct()), "band")
        .select(*ROW_KEY, "template")
        .distinct()
    )
    containment = F.size(F.array_intersect("template_set", "known")) / F.size(
        "template_set"
    )
    return (
        candidate_pairs_df.join(
            candidate_docs_df.select(*ROW_KEY, "known").distinct(), ROW_KEY
        )
        .join(F.broadcast(templates_df), "template")
        .select(*ROW_KEY, "license", "strictness", containment.alias("held"))
    )


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, an array of shingle hashes in text order."""
    words = F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), _WORD_SEPARATOR), ""
    )
    starts = F.array_repeat(F.lit(0), F.size("words") - (SHINGLE_WORDS - 1))

    def hash_shingle(_: Column, start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(SHINGLE_WORDS))
        )

    shingled_df = texts.withColumn("words", words).withColumn(
        "shingles", F.transform(starts, hash_shingle)
    )
    return shingled_df.drop("text", "words")


def _shingle_windows(starts: Column | None = None) -> Column:
    """Slice a non-empty `shingles` array into windows at `starts`, or at every step by default."""
    if starts is None:
        starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(WINDOW_STEP))
    return F.transform(
        starts, lambda start: F.slice("shingles", start + 1, WINDOW_SHINGLES)
    )


def _candidate_windows(documents: DataFrame, template_shingles: set[int]) -> DataFrame:
    """Return each row's key, its template shingles as `known`, and the `windows` containing them.

    Windows with no template shingles are skipped: they share no MinHash value with any template,
    so their signatures could never produce a candidate.
    """
    in_list = ", ".join(f"{shingle}L" for shingle in sorted(template_shingles))
    positions = F.expr(
        f"array_compact(transform(shingles, (s, at) -> if(s IN ({in_list}), at, NULL)))"
    )

    def get_window_starts(position: Column) -> Column:
        last_start = position - position % WINDOW_STEP
        return F.array(last_start, F.greatest(last_start - WINDOW_STEP, F.lit(0)))

    starts = F.array_distinct(F.flatten(F.transform("places", get_window_starts)))
    matched_shingles = F.transform(
        "places", lambda position: F.get("shingles", position)
    )
    return (
        _with_shingles(with_row_key(documents))
        .withColumn("places", positions)
        .select(
            "doc_id",
            *ROW_KEY,
            F.array_distinct(matched_shingles).alias("known"),
            _shingle_windows(starts).alias("windows"),
        )
    )


def _with_bands(df: DataFrame, bands: LshBands) -> DataFrame:
    """Explode `windows` into one row per window and LSH band, with the band hash in `band`."""

    def compute_minhash(band_row: int) -> Column:
        seed = F.col("band_number") * bands.rows + band_row
        return F.array_min(
            F.transform("window", lambda shingle: F.xxhash64(seed, shingle))
        )

    return (
        df.withColumn("window", F.explode("windows"))
        .withColumn("band_number", F.explode(F.sequence(F.lit(1), F.lit(bands.count))))
        .withColumn("band", F.xxhash64(*map(compute_minhash, range(bands.rows))))
    )
