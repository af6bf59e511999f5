"""End-to-end tests for the five-stage pipeline. The documents and email address are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SAMPLE_TEXT,
    make_documents_df,
    random_words,
    write_corpus,
)
from tillhouse.llm.tokenizer import get_tokenizer_path


def make_text(seed: int, suffix: str = "") -> str:
    return " ".join(random_words(seed, 100)) + suffix


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    documents = [
        (100, make_text(11, " " + "#" * 30)),
        (101, make_text(11)),
        (102, make_text(11, " and more")),
        (103, make_text(12)),
        (104, make_text(13, " ann@mail.example.com")),
        *(row for row in EDGE_CASE_DOCUMENTS if row[0] != 9),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents, benchmark=[(1, " ".join(random_words(12, 15)))]
    )
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == {4: SAMPLE_TEXT, 101: make_text(11), 104: make_text(13, " [EMAIL]")}


def test_empty_corpus_produces_no_segments(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


@pytest.mark.parametrize("name", ["decontamination", "personal_data"])
def test_later_stages_preserve_schema_and_null_or_blank_documents(
    spark, odd_corpus, name
):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:4])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert (
        result_df.dtypes == docs_df.dtypes and result_df.collect() == docs_df.collect()
    )
