"""Tests for running the corpus jobs through the CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tillhouse.llm.cli import main
from tillhouse.llm.token_files import TokenSequences, read_token_files
from tillhouse.llm.tokenizer import get_tokenizer_path


@pytest.mark.parametrize(
    "job", ["benchmark_contamination", "rule_ledger", "packed_pieces"]
)
def test_job_writes_all_documents_and_rejects_existing_output(
    spark, odd_corpus, tmp_path, job
):
    output = str(tmp_path / "result")
    main([job, "--corpus", odd_corpus, "--output", output])
    with pytest.raises(AnalysisException, match="already exists"):
        main([job, "--corpus", odd_corpus, "--output", output])
    assert {row.doc_id for row in spark.read.parquet(output).collect()} == set(
        dict(EDGE_CASE_DOCUMENTS)
    )


def test_token_files_use_configured_sequence_length(spark, odd_corpus, tmp_path):
    output = str(tmp_path / "tokens")
    options = [
        "--tokenizer",
        get_tokenizer_path("byte_bpe_50k.json"),
        "--end-id=7",
        "--length=32",
    ]
    main(["token_files", "--corpus", odd_corpus, "--output", output, *options])
    assert len(TokenSequences(output)[0][0]) == 32
    assert read_token_files(spark, output).count() == len(EDGE_CASE_DOCUMENTS)
