"""Streaming ingestion of CSV extracts into staging, loading each file exactly once."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema.staging import MALFORMED_LINES, STAGING
from tillhouse.schema.table import Table
from tillhouse.sources.csv_extracts import (
    ExtractFolder,
    ValidatedExtracts,
    parse_staging_rows,
)
from tillhouse.sources.lake import Lake, create_file_stream_reader
from tillhouse.streaming import runner

log = logging.getLogger(__name__)

# The staging table plus each row's source file name. Jobs that read `STAGING` ignore that column.
LANDED_STAGING = Table(
    STAGING.name, {"file_name": "string", **STAGING.columns}, optional=STAGING.optional
)


def start_extract_load(
    folder: ExtractFolder, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Append the records of each new file in `folder` to staging, quarantining malformed ones.

    Files must land atomically, for example by being moved into the folder. Files whose names start
    with an underscore or a dot are skipped as in-progress uploads and logged on every startup.
    """
    for file_name in folder.hidden_files(target.spark):
        log.warning(
            "%s is not loaded until its name loses its first character", file_name
        )
    splits = folder.splits(create_file_stream_reader(target.spark))
    return runner.start(splits, partial(_load_files, target), target, "extracts", every)


def _load_files(target: Lake, splits: DataFrame, batch_id: int) -> None:
    extracts = ValidatedExtracts.from_splits(splits)
    table_dfs = {
        LANDED_STAGING: parse_staging_rows(extracts.well_formed_records()),
        MALFORMED_LINES: extracts.malformed_lines(),
    }
    target.complete_batches(table_dfs, batch_id)
