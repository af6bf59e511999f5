"""Tests for parsing and loading CSV extracts. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from collections import Counter

import pytest

from tests.comparison import collect_row_counts
from tests.sessions import with_settings
from tests.tables import (
    to_csv_text,
    make_df,
    to_extract_lines,
    make_edge_case_tables,
    make_staging_row,
    write_files,
    write_tables,
)
from tillhouse.plans.ingest import CORRUPT_FILES, OnDamage, load_staging
from tillhouse.schema.staging import EXTRACT_LINES, STAGING
from tillhouse.sources.csv_extracts import ExtractFolder, ValidatedExtracts


def to_row_counts(rows: list[dict]) -> Counter:
    return Counter(tuple(row.values()) for row in rows)


def parse_sequentially(file_name: str, text: str) -> tuple[Counter, Counter]:
    """Parse a file sequentially and return its well-formed and malformed records."""
    records = []
    for line_number, line in enumerate(text.split("\n")[:-1], start=1):
        if records and records[-1][1].count('"') % 2:
            records[-1][1] += "\n" + line
        else:
            records.append([line_number, line])

    well_formed, malformed = Counter(), Counter()
    for line_number, record in records[1:]:
        fields = [""]
        for character in record:
            if character == "," and fields[-1].count('"') % 2 == 0:
                fields.append("")
            else:
                fields[-1] += character
        if not all(re.fullmatch(r'[^"]*|("[^"]*")+', field) for field in fields):
            malformed[file_name, line_number, "quoting", None, record] += 1
        elif len(fields) != len(STAGING.columns):
            malformed[file_name, line_number, "field_count", len(fields), record] += 1
        else:
            well_formed[file_name, record] += 1
    return well_formed, malformed


def make_corrupted_files() -> dict[str, str]:
    rng = random.Random(0)
    fake_record = ",".join("1" * len(STAGING.columns))
    store_names = [
        "plain",
        'a "b"',
        "two\nlines",
        "\n\n",
        f"in\n{fake_record}\nquotes",
        '"\n"',
    ]
    files = {}
    for file_index in range(12):
        row_overrides = (
            {"id": rng.choice("12a"), "store_name": rng.choice(store_names)}
            for _ in range(25)
        )
        chars = list(
            to_csv_text(make_staging_row(**overrides) for overrides in row_overrides)
        )
        for _ in range(file_index // 2):
            chars.insert(rng.randrange(len(chars)), rng.choice(['"', '""', ",", "\n"]))
        files[f"{file_index}.csv"] = "".join(chars)
    files["header.csv"] = f'"two\nline",header\n{fake_record}\n'
    files["numbers.csv"] = f"{fake_record}\n" * 2
    files["open.csv"] = '"\n'
    return files


@pytest.mark.parametrize("source", ["files", "numbered lines"])
def test_record_validation_matches_sequential_parser(spark, tmp_path, source):
    files = make_corrupted_files()
    if source == "files":
        folder = ExtractFolder(write_files(tmp_path, files))
        with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            extracts = ValidatedExtracts.from_splits(folder.splits(spark.read))
    else:
        lines_df = make_df(
            spark, map(dict.values, to_extract_lines(files)), **EXTRACT_LINES.columns
        )
        extracts = ValidatedExtracts.from_numbered_lines(lines_df, lines_per_block=7)

    well_formed, malformed = zip(*(parse_sequentially(*file) for file in files.items()))
    assert collect_row_counts(extracts.well_formed_records()) == sum(
        well_formed, Counter()
    )
    assert collect_row_counts(extracts.malformed_records()) == sum(malformed, Counter())


def test_csv_round_trip_preserves_all_values(tmp_path, target, cluster_like):
    rng = random.Random(0)
    special_tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        " ",
        "\t",
        "\x01",
        "\x85",
        "NULL",
        "\N{DOG}",
    ]
    sentinels = [[], [], [], ["\0"], ["\ufeff"], ["\uffff"]]

    def make_value(tokens: list[str]) -> str | None:
        return (
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    rows = [
        {name: make_value(special_tokens + extra) for name in STAGING.columns}
        for extra in sentinels * 300
    ]
    rows += [
        *make_edge_case_tables()[STAGING],
        make_staging_row(product_description='long "text", ' * 20_000),
    ]
    folder = ExtractFolder(
        write_files(tmp_path / "in", {"sales.csv": to_csv_text(rows)}), crlf=False
    )

    report = load_staging(folder, target)

    assert (report.row_counts[STAGING], report.first_damage) == (len(rows), None)
    assert collect_row_counts(target.read(STAGING)) == to_row_counts(rows)


def test_corrupt_file_policy_skips_file_or_stops_load(tmp_path, target):
    rows_a, rows_b, rows_c = ([make_staging_row(id=row_id)] * 2 for row_id in "abc")
    corrupt_file = "b 50%+.csv"
    files = {
        "a.csv": to_csv_text(rows_a),
        corrupt_file: to_csv_text(rows_b) + "\n",
        "c.csv": to_csv_text(rows_c),
    }
    folder = ExtractFolder(write_files(tmp_path / "in", files))

    load_staging(folder, target, OnDamage.SET_ASIDE)
    assert collect_row_counts(target.read(STAGING)) == to_row_counts(rows_a + rows_c)

    report = load_staging(folder, target, OnDamage.STOP)
    assert collect_row_counts(target.read(STAGING)) == to_row_counts(rows_a)
    assert report.first_damage == (corrupt_file, 4, "field_count", 1)
    assert target.read(CORRUPT_FILES).collect() == [report.first_damage]


def test_loads_gzip_multipart_and_crlf_files(tmp_path, target):
    last_field_values = ["France", 'a "b"', "two\r\nlines", "a\rb,\r", "", None]
    rows = [
        make_staging_row(store_name="two\r\nlines", supplier_country=value)
        for value in last_field_values
    ]
    text = re.sub("(?<!\r)\n", "\r\n", to_csv_text(rows))
    lines = re.findall("[^\n]*\n", text)
    part_files = {
        f"file_name=big.csv/{index}.txt": line for index, line in enumerate(lines)
    }
    path = write_files(
        tmp_path / "in", part_files | {"empty.csv": "", "unix.csv": to_csv_text(rows)}
    )
    (tmp_path / "in" / "small.csv.gz").write_bytes(
        gzip.compress(text.encode("utf-8-sig"))
    )

    load_staging(ExtractFolder(path), target)

    assert collect_row_counts(target.read(STAGING)) == to_row_counts(rows * 3)


def test_distinguishes_same_named_files_and_flags_invalid_encoding(tmp_path, target):
    rows = [make_staging_row(id="1", store_city="Z\xfcrich")]
    files = {
        f"{month}/sales.csv": to_csv_text(rows) for month in ("april", "may", "june")
    }
    folder = ExtractFolder(write_files(tmp_path / "sent in", files) + "/")
    (tmp_path / "sent in" / "june" / "sales.csv").write_bytes(
        to_csv_text(rows).encode("latin-1")
    )

    report = load_staging(folder, target, OnDamage.SET_ASIDE)

    assert report.first_damage == ("june/sales.csv", 2, "encoding", 1)
    assert collect_row_counts(target.read(STAGING)) == to_row_counts(rows * 2)


def test_empty_input_folder_truncates_staging(tmp_path, target):
    write_tables(target.root, {STAGING: [make_staging_row()]})
    (tmp_path / "in").mkdir()
    load_staging(ExtractFolder(str(tmp_path / "in")), target)
    assert target.read(STAGING).isEmpty()


def test_reports_hidden_files_but_ignores_marker_files(tmp_path, target):
    names = ["a.csv", "_c.csv", "may/.d.csv", "_old/e.csv"]
    files = dict.fromkeys(names, to_csv_text([make_staging_row()])) | {
        "may/_SUCCESS": "",
        ".f.crc": "",
    }
    load_staging(
        ExtractFolder(write_files(tmp_path / "in", files)), target, OnDamage.SET_ASIDE
    )

    problems = dict(target.read(CORRUPT_FILES).select("file_name", "problem").collect())
    assert problems == dict.fromkeys(["_c.csv", "may/.d.csv", "_old"], "hidden_name")
    assert target.read(STAGING).count() == 1


def test_alphanumeric_ids_are_parsed_without_shuffle(spark, tmp_path):
    text = to_csv_text(make_staging_row(id=f"S{number}") for number in range(100))
    folder = ExtractFolder(write_files(tmp_path, {"a.csv": text}))
    extracts = ValidatedExtracts.from_splits(folder.splits(spark.read))
    assert (extracts.whole_lines.count(), extracts.fragments.count()) == (100, 0)
