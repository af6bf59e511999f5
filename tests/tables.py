"""Builders for small test input tables. All names, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema.members import ALL_DIMENSIONS
from tillhouse.schema.staging import EXTRACT_LINES, PARSED_COLUMNS, STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT, SNOWFLAKE

Rows = list[dict]

ALL_INPUTS = (EXTRACT_LINES, STAGING, *SNOWFLAKE, FACT_FEED)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default cell values unless a test overrides them: raw staging strings and their typed equivalents.
_STAGING_DEFAULTS = {"string": "a", "int": "1", "decimal": "1", "date": "1/15/2023"}
_TYPED_DEFAULTS = {
    "string": "a",
    "int": 1,
    "bigint": 1,
    "decimal": Decimal(1),
    "date": date(2023, 1, 15),
    "timestamp_ntz": datetime(2023, 10, 1),
}

_EDGE_CASE_TEXTS = [
    "a",
    "A",
    "b",
    "",
    "a\t",
    "\xa0a",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{DOG}",
]
_EDGE_CASE_TEXTS += ["\N{FULLWIDTH TILDE}"]
_EDGE_CASE_DATES = ["2/29/2023", "12/31/2022", "1/2/23", "2023-01-02"]
_EDGE_CASE_CELLS = {
    "string": [
        *_EDGE_CASE_TEXTS,
        None,
        "  a ",
        "   ",
        "NULL",
        "N/A",
        'say "a",\nthen b',
        "back\\slash",
    ],
    "int": [
        None,
        "",
        "01",
        "+1",
        "1.9",
        "-3.7",
        ".5",
        "\t2",
        "1e3",
        "1,200",
        "-",
        "99999999999",
    ],
    "decimal": [
        None,
        " ",
        "1.00",
        "2.345",
        "-2.345",
        "4.95",
        "9.95",
        "0.1E+01",
        "1e20",
        "NaN",
    ],
    "date": [None, "", "01/15/2023", " 2/29/2024", *_EDGE_CASE_DATES],
}
_EDGE_CASE_EMAILS = [
    "a@shop.example",
    "A@shop.example",
    "b@shop.example",
    "none@unknown.example",
    "a",
]
_EDGE_CASE_COMPANIES = [
    "Paws Ltd",
    "paws ltd",
    "Paws Ltd.",
    "Pawz Ltd.,",
    "Claws Inc",
    "ab",
    "a",
]
_EDGE_CASE_IDS = [1, 2, 3, 5, 10, 15, 77, -4, 2**31, 2**40 + 5, 2**62, 20, 21, 22]


def make_staging_row(**overrides: str | None) -> dict:
    """Return a complete staging row whose defaults match the default dimension rows."""
    defaults = {
        column: _STAGING_DEFAULTS[_column_base_type(column)]
        for column in STAGING.columns
    }
    return defaults | {"id": "1"} | overrides


def make_typed_row(table: Table, **overrides) -> dict:
    """Return a row for a typed table, with every ID and foreign key defaulting to 1."""
    return {
        column: _TYPED_DEFAULTS[_base_type(sql_type)]
        for column, sql_type in table.columns.items()
    } | overrides


def make_default_dimensions() -> dict[Table, Rows]:
    """Return the six dimensions with a single default row each."""
    return {dim.table: [make_typed_row(dim.table)] for dim in ALL_DIMENSIONS}


def to_csv_text(rows: Iterable[dict]) -> str:
    """Serialize staging rows to CSV text with a header."""
    records = [STAGING.columns, *(row.values() for row in rows)]
    return "".join(
        ",".join(map(_format_csv_field, record)) + "\n" for record in records
    )


def to_extract_lines(files: Mapping[str, str]) -> Rows:
    """Split file contents into `EXTRACT_LINES` rows, one per line."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]


def write_tables(
    lake_dir: Path | str, rows_by_table: Mapping[Table, Rows], files: int = 1
) -> str:
    """Append rows to the Parquet tables in `lake_dir` and return its path."""
    for table, rows in rows_by_table.items():
        schema = pa.schema(
            {name: _to_arrow_type(sql_type) for name, sql_type in table.columns.items()}
        )
        path = Path(lake_dir, f"{table.lake_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            chunk = pa.Table.from_pylist(rows[file_index::files], schema)
            pq.write_table(chunk, path / f"{uuid4().hex}.parquet")
    return str(lake_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files verbatim to `output_dir` and return its path."""
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples, with the given SQL type for each column."""
    schema = pa.schema(
        {name: _to_arrow_type(sql_type) for name, sql_type in columns.items()}
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_tables() -> dict[Table, Rows]:
    """Return all input tables with nulls, duplicates, ties and skewed keys holding a third of the rows."""
    rng = random.Random(1)
    staging = _make_edge_case_staging(rng)
    dimensions = {
        dim.table: _make_edge_case_dimension(rng, dim.table) for dim in ALL_DIMENSIONS
    }
    sales = [
        _make_edge_case_sale(rng, sale_id) for sale_id in (*range(-3, 400, 2), 2**50)
    ]
    files = {
        "a.csv": to_csv_text(staging[:40]),
        "b.csv": to_csv_text(staging[40:50])
        + '\n1,2\na"b"\n'
        + to_csv_text(staging[50:55])
        + '"open\n',
        "c.csv": to_csv_text(staging[55:70]),
    }
    return {
        EXTRACT_LINES: to_extract_lines(files),
        STAGING: staging,
        **dimensions,
        SALES_FACT: sales,
        FACT_FEED: _make_edge_case_feed(rng),
    }


def _make_edge_case_staging(rng: random.Random) -> Rows:
    rows = [dict.fromkeys(STAGING.columns), dict.fromkeys(STAGING.columns, "")]
    for _ in range(110):
        edge_cases = {
            c: rng.choice(_EDGE_CASE_CELLS[_column_base_type(c)])
            for c in rng.sample([*STAGING.columns], 5)
        }
        identifiers = {
            "customer_email": rng.choice(_EDGE_CASE_EMAILS),
            "supplier_name": rng.choice(_EDGE_CASE_COMPANIES),
        }
        rows.append(make_staging_row(**identifiers | edge_cases))
    rows += rows[:8] + [make_staging_row()] * 60
    return rng.sample(rows, len(rows))


def _make_edge_case_dimension(rng: random.Random, table: Table) -> Rows:
    choices = {
        "string": [*_EDGE_CASE_TEXTS, " "],
        "int": [0, 1, 7, 500],
        "bigint": _EDGE_CASE_IDS,
        "decimal": [Decimal(0), Decimal("1.5"), Decimal(5)],
        "date": [date(2020, 2, 29), date(2023, 10, 1), date(2031, 1, 1)],
    }
    rows = [make_typed_row(table, id=row_id) for row_id in _EDGE_CASE_IDS]
    for row in rows[2:]:
        for column in list(table.columns)[1:]:
            nulls = [None] * 5 if column in table.optional else []
            row[column] = rng.choice(choices[_base_type(table.columns[column])] + nulls)
    return rows


def _make_edge_case_sale(rng: random.Random, sale_id: int) -> dict:
    sale_dates = [
        date(2023, 9, 30) - timedelta(days_ago)
        for days_ago in (91, 0, 1, 27, 28, 92, 200, 273, 640)
    ]
    return {
        "id": sale_id,
        **{
            column: _skewed_choice(rng, _EDGE_CASE_IDS[:-2])
            for column in SALES_FACT.foreign_keys
        },
        "store_id": _skewed_choice(rng, [1, 1, 3, 2**31]),
        "sale_date": _skewed_choice(rng, sale_dates),
        "sale_quantity": rng.choice([1, 1, 2, 3, 0, -1, 900]),
        "total_price": Decimal(
            rng.choice(["1.00", "1.01", "0.00", "-1.01", "9999999999.99"])
        ),
    }


def _make_edge_case_feed(rng: random.Random) -> Rows:
    messages = []
    for message_id in rng.sample(range(1000), 90):
        version = {
            "message_id": message_id,
            "sent_at": datetime(2023, 10, rng.randint(1, 3)),
        }
        message = version | _make_edge_case_sale(rng, _skewed_choice(rng, range(1, 60)))
        if rng.random() < 0.3:
            message[rng.choice(["id", *SALES_FACT.foreign_keys])] = rng.choice(
                [None, 0]
            )
        elif rng.random() < 0.1:
            message[rng.choice(["sale_date", "sale_quantity", "total_price"])] = None
        messages.append(message)
    return messages + messages[:10] + messages[:1] * 40


def _skewed_choice(rng: random.Random, values: Sequence):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _format_csv_field(cell: str | None) -> str:
    if cell is None or re.fullmatch(r'[^",\n]+', cell):
        return cell or ""
    return '"' + cell.replace('"', '""') + '"'


def _base_type(sql_type: str) -> str:
    return sql_type.partition("(")[0]


def _column_base_type(column: str) -> str:
    return _base_type(PARSED_COLUMNS.get(column, "string"))


def _to_arrow_type(sql_type: str) -> pa.DataType:
    if _base_type(sql_type) == "decimal":
        return pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
    return _ARROW_TYPES[sql_type]
