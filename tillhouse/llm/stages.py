"""Run checkpointed corpus stages so an interrupted job resumes after the last completed stage.

Each stage attempt writes to its own directory. Nothing is overwritten or deleted, and incomplete
output is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, table_path
from tillhouse.operators.frames import create_literal_df
from tillhouse.runtime import filesystem
from tillhouse.runtime.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run each named stage and write its result under `output_dir`, skipping completed stages.

    Args:
        spark: The Spark session.
        stages: (name, stage) pairs. Each stage takes the session, the previous stage's output
            and `data_dir`.
        data_dir: The corpus directory, whose documents are the input to the first stage.
        output_dir: A new directory, or one from a previous run with the same stages and inputs.
        side_tables: The tables that the stages read in addition to the documents.

    Returns:
        The `step`, `stage`, `row_count` and `location` of the input and of each stage's output.

    Raises:
        ValueError: If `output_dir` was initialized with different stages or input files.
    """
    stage_names = [name for name, _ in stages]
    input_fingerprint = _fingerprint_input_files(
        spark, data_dir, ["documents", *side_tables]
    )
    _register_or_validate_run(
        spark, output_dir, " ".join([input_fingerprint, *stage_names])
    )

    docs = read_table(spark, data_dir, "documents")
    report_rows = [(0, "documents", docs.count(), table_path(data_dir, "documents"))]
    for step, (name, stage) in enumerate(stages, 1):
        attempt_path = _resolve_attempt_path(spark, f"{output_dir}/{step}-{name}")
        if not filesystem.is_complete(spark, attempt_path):
            with scratch_scope():
                result = stage(spark, docs, data_dir)
                result.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                    attempt_path
                )
        docs = spark.read.parquet(attempt_path)
        report_rows.append((step, name, docs.count(), attempt_path))
    return create_literal_df(
        spark,
        report_rows,
        step="int",
        stage="string",
        row_count="bigint",
        location="string",
    )


def _fingerprint_input_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    paths = [table_path(data_dir, table) for table in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}-{}".format(*files.agg(F.count("*"), digest).first())


def _register_or_validate_run(
    spark: SparkSession, output_dir: str, run_signature: str
) -> None:
    marker_path = f"{output_dir}/_ORIGIN"
    stored_signature = filesystem.read_marker(spark, marker_path)
    if not stored_signature:
        filesystem.write_marker(spark, marker_path, run_signature)
    elif stored_signature != run_signature:
        raise ValueError(
            f"{output_dir} was begun with other stages or input files; use a new folder"
        )


def _resolve_attempt_path(spark: SparkSession, stage_dir: str) -> str:
    attempt_paths = (f"{stage_dir}/attempt-{attempt}" for attempt in count(1))
    return next(
        path
        for path in attempt_paths
        if filesystem.is_complete(spark, path) or not filesystem.exists(spark, path)
    )
