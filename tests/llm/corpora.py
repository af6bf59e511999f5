"""Small test corpora. All texts, addresses and secrets are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "spans",
    "kept",
    "score",
    "row",
    "node",
    "key_id",
    "words",
    "ids",
    "found",
    "a.b",
)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words deterministically from `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    """Return whether `doc_id` hashes to the first (holdout) fold."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 0


SAMPLE_TEXT = " ".join(random_words(1, 80)) + "."

EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, "A text without an id, but with words in it."),
    (4, SAMPLE_TEXT),
    (4, SAMPLE_TEXT),
    (4, "The same id with another text"),
    (None, SAMPLE_TEXT),
    (-5, "one"),
    (2**62, "ONE"),
    (6, "É é İ ΟΔΟΣ ß no break   é ́ 😀 \x00 \x1f \x85 漢字"),
    (7, "line\nline\n\n \nline \nline\r\nline\n#*$%&|<> a b c a b c a b"),
    (8, "a" * 120_000),
    (9, " ".join(random_words(2, 40_000))),
    (10, "It's  two\n\nNew lines.\nAnd   spaces \n x\n 1 234 <|endoftext|> end "),
]


def make_documents_table(documents: Iterable[Document]) -> pa.Table:
    """Build an Arrow table of documents with the standard columns plus `CONFLICTING_COLUMNS`."""
    documents = list(documents)
    texts = pa.array([text for _, text in documents], pa.string())
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": texts,
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for _, t in documents], pa.int64()
            ),
            **{
                name: pa.array([name] * len(texts), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Return the output of `make_documents_table` as a DataFrame with at most three partitions."""
    return spark.createDataFrame(make_documents_table(documents)).coalesce(3)


def write_corpus(
    output_dir: Path,
    documents: Iterable[Document] = (),
    labels: Iterable[tuple] = (),
    benchmark: Iterable[tuple] = (),
    pages: Iterable[tuple] = (),
) -> str:
    """Write a corpus directory with two Parquet files per table and return its path."""

    def make_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )

    tables = {
        "documents": make_documents_table(documents),
        "labels": make_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": make_table(benchmark, item_id=pa.int64(), text=pa.string()),
        "pages": make_table(
            pages, page_id=pa.int64(), url=pa.string(), rule=pa.int32(), key=pa.int32()
        ),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part_index, part in enumerate(
            (table[: len(table) // 2], table[len(table) // 2 :])
        ):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"{part_index}.parquet"
            )
    return str(output_dir)


def read_stored_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, defaulting to `doc_id` and `text`."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in rows.to_pylist()]
