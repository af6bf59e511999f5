"""SparkSession setup and configuration helpers for tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.operators.lookup import ROWS_PER_SALT_SETTING
from tillhouse.runtime.session import JOB_SETTINGS

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

# Disable automatic broadcast joins and partition coalescing, and salt keys with only a few rows.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    COALESCE_PARTITIONS_SETTING: "false",
    ROWS_PER_SALT_SETTING: "4",
}


def start_test_session() -> SparkSession:
    """Return a local SparkSession tuned for many short jobs."""
    settings = {
        **JOB_SETTINGS,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    checks: Mapping[object, Callable[[], None]],
) -> dict[object, Future]:
    """Run checks in a thread pool and return their futures. Serial small jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(check) for key, check in checks.items()}
