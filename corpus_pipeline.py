"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.dedup.groups import drop_near_duplicates
from tillhouse.llm.pii.detector import fit_default_detector
from tillhouse.llm.pii.redaction import redact_personal_data
from tillhouse.llm.quality_rules import filter_by_policy
from tillhouse.llm.queries import build_training_segments
from tillhouse.llm.stages import run_stages
from tillhouse.runtime.scratch import materialize_and_clean_up
from tillhouse.runtime.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with type placeholders, keeping all rows and updating `n_chars`."""
    redacted_df = redact_personal_data(docs, fit_default_detector(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every row's token IDs as segments, each positioned in a 1,024-token sequence."""
    return build_training_segments(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, saving each stage's output and showing its row count."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--corpus", required=True, help="the folder of tables to read")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus pipeline")
    run_stages(spark, STAGES, args.corpus, args.output, ["benchmark"]).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
