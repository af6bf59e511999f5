"""Tables in a relational database, read and written by the executors over JDBC."""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
    is_local_mode,
    scratch_scope,
)
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table, group_by_load_order
from tillhouse.sources.dialects import dialect_for
from tillhouse.sources.storage import load_in_dependency_order

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.jdbc.url"
BATCH_SIZE_SETTING = "spark.tillhouse.jdbc.batchSize"
CONNECTIONS_SETTING = "spark.tillhouse.jdbc.connections"
CASCADE_SETTING = "spark.tillhouse.jdbc.cascade"

DEFAULT_BATCH_SIZE = 5000
DEFAULT_CONNECTIONS = 8
MAX_LOAD_ATTEMPTS = 3

# SQLSTATE codes. Data errors, constraint violations and invalid statements would recur on retry.
# Duplicate keys are the exception, since a retried task can cause them. The last set of codes
# indicates a missing table or schema.
_NON_RETRYABLE_SQLSTATE_CLASSES = ("22", "23", "42")
_DUPLICATE_KEY_SQLSTATE = "23505"
_MISSING_TABLE_SQLSTATES = {"42P01", "42S02", "42X05", "42Y07"}

# An embedded database is discarded when the application exits, so it can skip disk syncs.
_EMBEDDED_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "8000",
}


class LoadError(RuntimeError):
    """A target table is missing columns or has the wrong row count after a load."""


@dataclass(frozen=True)
class Database:
    """A JDBC database.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties, such as `user` and `password`.
        batch_size: Rows per insert batch.
        fetch_size: Rows per fetch.
        connections: The maximum number of concurrent tasks reading or writing one table.
        rows_per_scan: The row count threshold for each additional read connection.
        cascade: Whether a reload also truncates other tables that reference the reloaded ones.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = DEFAULT_BATCH_SIZE
    fetch_size: int = 1000
    connections: int = DEFAULT_CONNECTIONS
    rows_per_scan: int = 25_000
    cascade: bool = False

    @classmethod
    def at(cls, spark: SparkSession, url: str, role: str = "jdbc") -> Database:
        """Return the database at `url`, using session settings and environment credentials.

        Variables `TILLHOUSE_<ROLE>_*` take precedence over the common `TILLHOUSE_JDBC_*`.
        """
        return cls(
            spark,
            url,
            _properties_from_environment("jdbc") | _properties_from_environment(role),
            batch_size=int(spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))),
            connections=int(
                spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
            ),
            cascade=spark.conf.get(CASCADE_SETTING, "false").lower() == "true",
        )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database at `spark.tillhouse.jdbc.url`, or an embedded one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls.at(spark, url)
        log.warning(
            "%s is not set; using a database that ends with the application",
            URL_SETTING,
        )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new in-process Derby database for local testing. It opens no port."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        folder = urlparse(create_scratch_folder(spark, "database")).path
        settings = {**_EMBEDDED_SETTINGS, "derby.stream.error.file": f"{folder}/log"}
        for name, value in settings.items():
            spark._jvm.System.getProperties().putIfAbsent(name, value)
        return cls(spark, f"jdbc:derby:{folder}/tables;create=true")

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections. Only the columns a job uses are fetched."""
        rows = self._scan(table.name, self._slices(table) or None)
        return table.conform(rows.withColumnsRenamed(dict(table.synonyms)))

    def extract(self, table: Table, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Materialize select expressions over the table to avoid repeated database scans."""
        return materialize(self.read(table).selectExpr(*columns), table.name)

    @scratch_scope()
    def replace_all(self, rows_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Create missing tables with their constraints, truncate all, and load parents first.

        All rows are staged once using the whole cluster, since writing directly would cap upstream
        parallelism at the connection limit. Nothing is truncated until staging succeeds and every
        table is known to have the expected columns. Returns row counts queried from the database.
        """
        tables = [
            table for group in group_by_load_order(rows_by_table) for table in group
        ]
        staging_actions = [
            partial(_stage_sorted_rows, table, rows_by_table[table]) for table in tables
        ]
        staged = dict(zip(tables, run_concurrently(self.spark, staging_actions)))
        dialect = dialect_for(self.url)
        with self._statement() as statement:
            for table in tables:
                if not _table_exists(statement, table):
                    statement.execute(dialect.create_table(table))
            column_mappings = {table: self._stored_names(table) for table in tables}
            for sql in dialect.empty_tables(tables[::-1], self.cascade):
                statement.execute(sql)

        def load(table: Table) -> int:
            rows, count = staged[table]
            return self._fill(
                table,
                rows.withColumnsRenamed(column_mappings[table]),
                count,
                MAX_LOAD_ATTEMPTS,
            )

        return load_in_dependency_order(self.spark, tables, load)

    def _fill(
        self, table: Table, rows: DataFrame, expected_count: int, attempts_left: int
    ) -> int:
        """Insert `rows` into an empty table exactly once and return the table's row count.

        Spark retries a task if its executor is lost just after it commits. The retry violates the
        primary key or, without one, inserts duplicates; the table is then cleared and reloaded.
        """
        try:
            self._insert(table, rows)
            actual_count = self._count(table)
            if actual_count != expected_count:
                raise LoadError(
                    f"{table.name} holds {actual_count} rows instead of {expected_count}"
                )
            return actual_count
        except (LoadError, Py4JJavaError, PySparkException) as error:
            states = _extract_sql_states(error) - {_DUPLICATE_KEY_SQLSTATE}
            if attempts_left == 1 or any(
                state.startswith(_NON_RETRYABLE_SQLSTATE_CLASSES) for state in states
            ):
                raise
        log.warning("loading %s failed; trying again", table.name)
        with self._statement() as statement:
            statement.execute(f"DELETE FROM {table.name} WHERE 1 = 1")
        return self._fill(table, rows, expected_count, attempts_left - 1)

    def _insert(self, table: Table, rows: DataFrame) -> None:
        write_options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
        }
        rows.write.jdbc(
            self.url, table.name, "append", {**self.properties, **write_options}
        )

    def _slices(self, table: Table) -> list[str]:
        """Return JDBC partition predicates, or an empty list for a single-partition read."""
        row_count = self._count(table)
        num_partitions = min(
            self.connections, math.ceil(row_count / self.rows_per_scan)
        )
        if num_partitions <= 1:
            return []
        if table.primary_key:
            return self._key_ranges(
                table, math.ceil(row_count / num_partitions), row_count
            )
        row_address, boundaries = dialect_for(self.url).address_cuts(
            table, num_partitions, self._number
        )
        return _build_range_predicates(
            row_address, boundaries
        ) or _build_length_bucket_predicates(table, num_partitions)

    def _key_ranges(self, table: Table, step: int, row_count: int) -> list[str]:
        """Return range predicates split at every `step`-th key, balanced even for skewed keys."""
        key = f'"{table.primary_key}"'
        boundary_keys = self._scan(f"""(SELECT {key} FROM (
                SELECT {key}, row_number() OVER () AS place
                FROM (SELECT {key} FROM {table.name} ORDER BY {key}) sorted
            ) numbered WHERE mod(place, {step}) = 0 AND place < {row_count}) cuts""")
        return _build_range_predicates(
            key, sorted(boundary for (boundary,) in boundary_keys.collect())
        )

    def _count(self, table: Table) -> int:
        return self._number(f"SELECT count(*) FROM {table.name}")

    def _number(self, query: str) -> int:
        with self._statement() as statement:
            result = statement.executeQuery(query)
            result.next()
            return result.getLong(1)

    def _stored_names(self, table: Table) -> dict[str, str]:
        """Map declared column names to database names. Raises `LoadError` if any is missing."""
        column_mapping = {
            table.synonyms.get(name, name): name
            for name in self._scan(table.name).columns
        }
        if missing := [
            column for column in table.columns if column not in column_mapping
        ]:
            raise LoadError(
                f"the existing table {table.name} lacks {', '.join(missing)}"
            )
        return column_mapping

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {**self.properties, "fetchsize": str(self.fetch_size)}
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a statement via Spark's connection factory, which sees `spark-submit` JDBC jars."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _properties_from_environment(role: str) -> dict[str, str]:
    """Read connection properties from environment variables such as `TILLHOUSE_JDBC_PASSWORD`."""
    prefix = f"TILLHOUSE_{role.upper()}_"
    return {
        name.removeprefix(prefix).lower(): value
        for name, value in os.environ.items()
        if name.startswith(prefix)
    }


def _build_range_predicates(column: str, boundaries: Sequence[int | str]) -> list[str]:
    """Return range predicates. The first and last are unbounded so that every row is covered."""
    inner_ranges = [
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(boundaries)
    ]
    return (
        [f"{column} <= {boundaries[0]}", *inner_ranges, f"{column} > {boundaries[-1]}"]
        if boundaries
        else []
    )


def _build_length_bucket_predicates(table: Table, num_buckets: int) -> list[str]:
    """Return portable SQL predicates that bucket a keyless table's rows by total string length."""
    string_columns = (
        column for column, sql_type in table.columns.items() if sql_type == "string"
    )
    length = " + ".join(f'coalesce(length("{column}"), 0)' for column in string_columns)
    return (
        [f"mod({length}, {num_buckets}) = {bucket}" for bucket in range(num_buckets)]
        if length
        else []
    )


def _stage_sorted_rows(table: Table, rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count rows in key order, so that each task writes its own index range."""
    rows = table.conform(rows)
    if table.primary_key:
        rows = rows.orderBy(table.primary_key)
    elif table.order_key:
        rows = rows.sortWithinPartitions(*table.order_key)
    return materialize_with_count(rows, table.name)


def _extract_sql_states(error: Exception) -> set[str]:
    """Return the SQLSTATE codes found in an exception's cause chain."""
    cause = getattr(error, "java_exception", getattr(error, "_origin", None))
    states = set()
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState() or "")
        cause = cause.getCause()
    return states


def _table_exists(statement, table: Table) -> bool:
    try:
        statement.execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
    except Py4JJavaError as error:
        # ClickHouse reports a missing table only in the error message.
        if _extract_sql_states(
            error
        ) & _MISSING_TABLE_SQLSTATES or "UNKNOWN_TABLE" in str(error):
            return False
        raise
    return True
