"""SparkSession setup, configuration helpers and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Each job runs in its own application, so it needs no isolated class loader, which slows every
# codegen compilation. DataFrame debugging slows planning by recording each column's call site.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(job_name: str) -> SparkSession:
    """Return a session for a job. Master, resources and directories are left to `spark-submit`."""
    builder = SparkSession.builder.appName(f"tillhouse {job_name}")
    return builder.config(map=JOB_SETTINGS).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, it is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions in a thread pool so their Spark jobs overlap, and return their results.

    The threads inherit the caller's job group, tags and scratch scope. All actions finish before
    the first failure is raised, so nothing is still writing when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each action separately, or the threads would share one set of job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
