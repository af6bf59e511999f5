"""Full refresh of the staging table from a folder of CSV extracts.

Each file is loaded in full or not at all. All files are validated before the table is written, and
corrupt ones are recorded in a separate table with their first malformed line. A file that Spark
would skip because of its name is treated as corrupt, with the problem `hidden_name`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.schema.staging import STAGING
from tillhouse.schema.table import Table
from tillhouse.sources.csv_extracts import (
    ExtractFolder,
    ValidatedExtracts,
    parse_staging_rows,
)
from tillhouse.sources.storage import Storage

log = logging.getLogger(__name__)

CORRUPT_FILES = Table(
    "damaged_files",
    {
        "file_name": "string",
        "line_no": "bigint",
        "problem": "string",
        "records": "bigint",
    },
)


class OnDamage(Enum):
    """How the load handles a file that contains a malformed record."""

    STOP = "stop"
    SET_ASIDE = "set-aside"


@dataclass(frozen=True)
class IngestReport:
    """The result of a load. `first_damage` is the first row of `CORRUPT_FILES`, if any."""

    row_counts: dict[Table, int]
    first_damage: Row | None


@scratch_scope()
def load_staging(
    folder: ExtractFolder, target: Storage, on_damage: OnDamage = OnDamage.STOP
) -> IngestReport:
    """Overwrite the staging table with the records of the CSV files in `folder`.

    With `STOP`, only files whose names sort before the first corrupt file are loaded. With
    `SET_ASIDE`, all valid files are loaded.
    """
    extracts = ValidatedExtracts.from_splits(folder.splits(target.spark.read))
    hidden_file_rows = (
        (name, 1, "hidden_name", 0) for name in folder.hidden_files(target.spark)
    )
    hidden_df = create_literal_df(
        target.spark, hidden_file_rows, **CORRUPT_FILES.columns
    )
    corrupt_df = materialize(
        _summarize_corrupt_files(extracts.verdicts).union(hidden_df), "damaged-files"
    )
    first_corrupt = corrupt_df.orderBy("file_name").first()

    records = extracts.well_formed_records()
    if first_corrupt:
        location = f"{first_corrupt.file_name}, line {first_corrupt.line_no} ({first_corrupt.problem})"
        if on_damage is OnDamage.STOP:
            log.warning("the load stops at %s", location)
            records = records.filter(F.col("file_name") < first_corrupt.file_name)
        else:
            log.warning("damaged files are set aside, beginning with %s", location)
            records = lookup_join(
                records, corrupt_df.select("file_name"), how="left_anti"
            )

    row_counts = target.replace_all(
        {STAGING: parse_staging_rows(records), CORRUPT_FILES: corrupt_df}
    )
    return IngestReport(row_counts, first_corrupt)


def _summarize_corrupt_files(validation_results: DataFrame) -> DataFrame:
    malformed = validation_results.filter("problem IS NOT NULL")
    return malformed.groupBy("file_name").agg(
        F.min("first_line").alias("line_no"),
        F.min_by("problem", "first_line").alias("problem"),
        F.count("*").alias("records"),
    )
