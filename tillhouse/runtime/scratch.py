"""Intermediate tables stored in the shared directory configured by `spark.checkpoint.dir`.

Unlike cached blocks, these survive executor loss. Unlike `DataFrame.checkpoint`, they are columnar
and have a known size, which enables column pruning and size-based join selection downstream.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory, deleted on `scratch_scope` or application exit."""
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a `with` block or decorated job when it exits."""
    folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def drop_older_scratch_tables() -> None:
    """Delete all but the most recent scratch table in the innermost `scratch_scope`."""
    folders = _folders_in_scope.get() or []
    while len(folders) > 1:
        folders.pop(0).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    return _stored_in(create_scratch_folder(rows.sparkSession, label), rows)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `job`, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _stored_in(folder, job())


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return named aggregate metrics observed in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *aggregates), label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(
        rows, label, F.expr("count(*) AS rows")
    )
    return materialized, metrics["rows"]


def _stored_in(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
