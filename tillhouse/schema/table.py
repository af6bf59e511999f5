"""Table definitions and their load order."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, constraints and layout, independent of the storage backend.

    Attributes:
        name: The table's name in reports and in a database.
        columns: A mapping from column name to Spark SQL type, in table order.
        optional: The nullable columns.
        primary_key: The column that identifies a row, if there is one.
        foreign_keys: A mapping from foreign key column to referenced table.
        order_key: The columns by which rows are sorted in storage.
        partition_column: The column that partitions the table in a data lake.
        folder_prefix: The prefix added to `name` in a data lake.
        synonyms: A mapping from alternative column names in an existing database to declared names.
    """

    name: str
    columns: Mapping[str, str] = field(repr=False)
    optional: Collection[str] = field(default=(), repr=False)
    primary_key: str | None = field(default=None, repr=False)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict, repr=False)
    order_key: tuple[str, ...] = field(default=(), repr=False)
    partition_column: str | None = field(default=None, repr=False)
    folder_prefix: str = field(default="", repr=False)
    synonyms: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def lake_name(self) -> str:
        """The table's name in a data lake."""
        return self.folder_prefix + self.name

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [column for column in self.columns if column not in self.optional]

    @property
    def depth(self) -> int:
        """The length of the longest chain of foreign keys that starts at this table."""
        return max(
            (parent.depth + 1 for parent in self.foreign_keys.values()), default=0
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in order, cast to their declared types.

        Columns that need no cast are not aliased: over a filter on many columns, each alias of a
        filtered column doubles the cost of Spark's constraint inference.
        """
        actual_types = dict(df.dtypes)
        return df.selectExpr(
            *(
                (
                    name
                    if actual_types.get(name) == sql_type
                    else f"CAST({name} AS {sql_type}) AS {name}"
                )
                for name, sql_type in self.columns.items()
            )
        )


def group_by_load_order(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables in dependency order. Tables within a group can be loaded concurrently."""
    depth = attrgetter("depth")
    return [list(group) for _, group in groupby(sorted(tables, key=depth), key=depth)]
