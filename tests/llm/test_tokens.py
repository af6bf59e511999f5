"""Tests that token files and packed sequences exactly match the tokenizer's output on full texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import make_documents_df, random_words, read_stored_rows
from tillhouse.llm import packing, token_files
from tillhouse.llm import tokenizer as encoding
from tillhouse.llm.queries import packed_sequences, stored_token_ids
from tillhouse.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tillhouse.llm.tokenizer import Encoder, get_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def tokenizer(file: str) -> Tokenizer:
    loaded = Tokenizer.from_file(get_tokenizer_path(file))
    loaded.encode_special_tokens = True
    return loaded


def reference_token_ids(text: str | None, file: str, end_id: int) -> list[int]:
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def make_segment(doc_id: int, length: int) -> packing.Segment:
    return packing.Segment(doc_id, 0, length, bytes(4 * length))


@pytest.fixture
def prefixing_tokenizer(tmp_path) -> str:
    """Return the path of a tokenizer that adds a prefix space, so it cannot encode words separately."""
    modified_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    modified_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    modified_tokenizer.save(str(tmp_path / "prefixing.json"))
    return str(tmp_path / "prefixing.json")


def test_hash_collisions_and_full_cache_preserve_token_ids(spark, monkeypatch):
    original_hash_fn = encoding._hashes_of
    monkeypatch.setattr(
        encoding, "_hashes_of", lambda words: original_hash_fn(words) % 64
    )
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_WORDS", 150)
    encoder = Encoder(spark, get_tokenizer_path(BYTES), end_id=7)
    for seed in (1, 2, 3, 1, 2, 3):
        text = " ".join(random_words(seed, 100))
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            text, BYTES, 7
        )


def test_word_cache_preserves_token_ids(spark, prefixing_tokenizer):
    fragments = [*"  \n\n\t\r\x1c\x85  　́éΣ漢1.", "the", "'s", "'", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4_000)]
    for file in (WORDS, BYTES, prefixing_tokenizer):
        encoder = Encoder(spark, get_tokenizer_path(file), end_id=7)
        for batch in (texts[:2_000], texts[2_000:], [""]):
            ids, offsets = encoder.encode(pa.array(batch))
            actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            assert actual == [reference_token_ids(text, file, 7) for text in batch]


def test_token_files_contain_every_document_in_order(spark, corpus):
    rows = sorted(stored_token_ids(spark, corpus).collect(), key=lambda row: row.start)
    encoded = [
        (doc_id, reference_token_ids(text, WORDS, 1))
        for doc_id, text in read_stored_rows(corpus)
    ]
    expected = Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def test_multi_shard_sequence_reads_are_zero_copy(spark, cluster_like, tmp_path):
    documents = [
        (doc_id, " ".join(random_words(doc_id, doc_id % 30)))
        for doc_id in range(90, 0, -1)
    ]
    encoder = Encoder(spark, get_tokenizer_path(BYTES), end_id=70_000)
    output_dir = str(tmp_path / "a b")
    manifest_df = write_token_files(
        make_documents_df(spark, documents), encoder, output_dir, 16, 300
    )
    (tmp_path / "a b" / "shard-of-a-lost-task.arrows").write_bytes(b"cut sh")
    expected = [
        token
        for _, text in sorted(documents)
        for token in reference_token_ids(text, BYTES, 70_000)
    ]
    assert manifest_df.count() > 6

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    views = [sequences[index] for index in range(len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.flags.owndata) for ids, mask in views} == {
        (16, 16, False)
    }
    assert [token for ids, mask in views for token in ids[mask.to_pylist()]] == expected

    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == expected
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, documents), encoder, output_dir)


def test_truncated_shard_is_rejected(spark, tmp_path):
    encoder = Encoder(spark, get_tokenizer_path(BYTES), end_id=0)
    output_dir = str(tmp_path)
    write_token_files(
        make_documents_df(spark, [(1, " ".join(random_words(1, 50)))]),
        encoder,
        output_dir,
        16,
    )
    (shard,) = tmp_path.glob("*.arrows")
    # Simulate corruption by truncating the shard.
    full_table = pa.ipc.open_stream(shard.read_bytes()).read_all()
    with pa.ipc.new_stream(str(shard), full_table.schema) as writer:
        writer.write_table(full_table[:2])

    with pytest.raises(OSError, match="holds 2 of its"):
        TokenSequences(output_dir)[0]
    with pytest.raises(Exception, match="holds 2 of its"):
        read_token_files(spark, output_dir).collect()


def test_remote_uri_is_never_resolved_as_local_path(monkeypatch):
    with pytest.raises(ValueError, match="Unrecognized filesystem"):
        TokenSequences("unknown:/tokens")
    monkeypatch.setattr(token_files, "FileSystem", SimpleNamespace(from_uri=str))
    assert token_files._resolve_filesystem("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert (
        token_files._resolve_filesystem("hdfs://host:8020/tokens")
        == "hdfs://host:8020/tokens"
    )
    assert token_files._resolve_filesystem("viewfs:/tokens") == "viewfs:/tokens"


def test_packed_segments_cover_each_document_and_fill_each_sequence(spark, corpus):
    rows = packed_sequences(spark, corpus).collect()
    encoded = [
        (doc_id, reference_token_ids(text, BYTES, 0))
        for doc_id, text in read_stored_rows(corpus)
    ]
    ids_by_document = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    coverage = {key: np.zeros(key[1], int) for key in ids_by_document}
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        key, span = (row.doc_id, row.doc_tokens), slice(
            row.start, row.start + row.length
        )
        assert row.ids_crc32 == checksum(ids_by_document[key][span])
        assert row.offset == sequence_lengths[row.sequence_id]
        coverage[key][span] += 1
        sequence_lengths[row.sequence_id] += row.length

    doc_counts = Counter((doc_id, len(ids)) for doc_id, ids in encoded)
    assert {key: set(counts) for key, counts in coverage.items()} == {
        k: {n} for k, n in doc_counts.items()
    }
    assert all(0 < length <= 1024 for length in sequence_lengths.values())
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 1024 + 1


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    encoder = Encoder(spark, get_tokenizer_path(BYTES), end_id=0)
    for n_words, expected_length in ((3, 4), (4, 16)):
        text = " ".join(["the"] * n_words)
        packed_df = packing.pack_documents(
            make_documents_df(spark, [(1, text)]), encoder, 16
        )
        row = packing.pad_sequences(packed_df, 16, pad_id=9).first()
        padded_ids = [*reference_token_ids(text, BYTES, 0), *[9] * 16]
        assert (
            np.frombuffer(row.input_ids, "<u4").tolist() == padded_ids[:expected_length]
        )
        assert row.segment_lengths == [n_words + 1]


def test_best_fit_fills_tightest_window_and_emits_fullest():
    segments = [
        make_segment(doc_id, length) for doc_id, length in enumerate([6, 7, 2, 8, 4])
    ]
    windows = packing.pack_best_fit(segments, length=10, open_windows=2)
    actual = [
        ([segment.doc_id for segment in window.pieces], window.left_over)
        for window in windows
    ]
    assert actual == [([1, 2], False), ([0, 4], False), ([3], True)]


def test_merge_leftovers_leaves_one_partial_window():
    leftovers = [
        packing.PackingWindow(10 - length, [make_segment(length, length)])
        for length in (6, 7, 8, 9, 3)
    ]
    assert [window.room for window in packing.merge_leftovers(leftovers)] == [
        0,
        0,
        0,
        7,
    ]
