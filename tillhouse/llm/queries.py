"""Queries that run each operator on a corpus with production settings and summarize each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality_ranker, quality_rules
from tillhouse.llm.corpus import is_held_out, read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.dedup.groups import near_duplicate_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lm.scoring import score_documents
from tillhouse.llm.lm.suffix_tree import fit_suffix_tree
from tillhouse.llm.packing import pack_documents, explode_segments
from tillhouse.llm.pii.detector import fit_default_detector
from tillhouse.llm.pii.redaction import find_personal_data
from tillhouse.llm.pii.rules import RULE_KINDS
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizer import ID_TYPE, Encoder, get_tokenizer_path
from tillhouse.llm.url_filter import find_hosts_with_keywords, apply_url_rules
from tillhouse.operators.frames import create_literal_df
from tillhouse.runtime.scratch import create_scratch_folder

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

MIN_QUALITY_SCORE = 0.3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    encoder = Encoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), encoder, folder)
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    pii_df = find_personal_data(
        read_table(spark, data_dir, "documents"), fit_default_detector(spark)
    )
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a ranker trained on the labels of an 80% training split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    features = quality_ranker.extract_text_features(
        read_table(spark, data_dir, "documents")
    )
    weights = quality_ranker.fit_ranker(
        features, quality_ranker.preferences_from_labels(train_labels)
    )
    ranked_df = quality_ranker.strengths(features, weights)
    threshold = quality_ranker.find_best_quantile_threshold(ranked_df, train_labels)
    score = quality_ranker.quality_score(threshold, MIN_QUALITY_SCORE)
    return ranked_df.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree language model fitted on a 90% training split."""
    documents = read_table(spark, data_dir, "documents")
    tree = fit_suffix_tree(documents.filter(~is_held_out(10)))
    return score_documents(documents, tree).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences; return each segment's position and checksum."""
    return build_training_segments(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_segments(documents: DataFrame) -> DataFrame:
    """Pack the given documents as `packed_sequences` does, retaining each segment's `ids`."""
    encoder = Encoder(
        documents.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_segments(pack_documents(documents, encoder, length=1024)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report their most restrictive terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matching items for each document."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host keywords if none match."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    verdicts_df = apply_url_rules(pages, rules, find_hosts_with_keywords(pages))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its minimal and standard policy results."""
    metrics_df = quality_rules.build_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    return quality_rules.apply_policy(metrics_df, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.MINIMAL_POLICY.objections(F.col("failures")) != 0).alias(
            "base_failed"
        ),
        "kept",
        "failures",
        "policy_version",
    )
