"""Tests for resuming an interrupted pipeline run, which requires the same stages and input files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_row_counts
from tests.llm.corpora import make_documents_table, write_corpus
from tillhouse.llm.stages import run_stages


@pytest.fixture
def numbered(tmp_path) -> str:
    return write_corpus(tmp_path, [(doc_id, "text") for doc_id in range(12)])


def test_resume_skips_completed_stages_and_reruns_failed_stage(
    spark, numbered, tmp_path
):
    output_dir, calls = str(tmp_path / "output"), []

    def filter_even_ids(spark, docs_df, data_dir):
        calls.append("halve")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once_then_filter(spark, docs_df, data_dir):
        calls.append("third")
        if calls.count("third") == 1:
            return docs_df.withColumn(
                "text", F.raise_error("stopped midway").cast("string")
            )
        return docs_df.filter("doc_id % 3 = 0")

    stages = [("halve", filter_even_ids), ("third", fail_once_then_filter)]
    with pytest.raises(Exception, match="stopped midway"):
        run_stages(spark, stages, numbered, output_dir)
    orphan_file = tmp_path / "output" / "2-third" / "attempt-1" / "part.parquet"
    pq.write_table(make_documents_table([(99, "text")]), orphan_file)

    report_rows = (
        run_stages(spark, stages, numbered, output_dir).orderBy("step").collect()
    )

    assert calls == ["halve", "third", "third"]
    assert [row.row_count for row in report_rows] == [12, 6, 2]
    assert collect_row_counts(
        spark.read.parquet(report_rows[-1].location).select("doc_id")
    ) == {(0,): 1, (6,): 1}
    assert orphan_file.exists()


def test_resume_rejects_changed_stages_or_input_files(spark, numbered, tmp_path):
    output_dir = str(tmp_path / "output")
    stages = [("none", lambda spark, docs_df, _: docs_df.limit(0))]
    report_df = run_stages(spark, stages, numbered, output_dir)
    assert collect_row_counts(report_df.select("row_count")) == {(12,): 1, (0,): 1}
    with pytest.raises(ValueError, match="other stages or input files"):
        run_stages(spark, [], numbered, output_dir)

    pq.write_table(
        make_documents_table([(99, "text")]),
        tmp_path / "documents.parquet" / "2.parquet",
    )
    with pytest.raises(ValueError, match="other stages or input files"):
        run_stages(spark, stages, numbered, output_dir)


def test_cli_output_matches_pipeline_result(spark, odd_corpus, tmp_path):
    corpus_pipeline.main(["--corpus", odd_corpus, "--output", str(tmp_path)])
    stored_df = spark.read.parquet(str(tmp_path / "5-packing" / "attempt-1"))
    result_df = corpus_pipeline.run(spark, odd_corpus)
    columns = ["doc_id", "start", "length", "ids_crc32"]
    assert (
        collect_row_counts(stored_df.select(columns))
        == collect_row_counts(result_df.select(columns))
        != {}
    )
