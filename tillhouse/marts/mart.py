"""Mart definition: an output table and the query that populates it for a snapshot date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.inputs import Grain, MartInputs
from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake

# The default snapshot date is fixed to keep results reproducible.
DEFAULT_AS_OF = date(2024, 1, 1)


@dataclass(frozen=True, eq=False)
class Mart:
    """A reporting table.

    Attributes:
        name: The output table name.
        columns: Column names mapped to SQL types, excluding the leading `as_of_date`.
        order_key: The storage sort key, excluding the leading `as_of_date`.
        build: Returns a DataFrame with at least the declared columns.
        grain: The grain of the fact aggregates that `build` uses, if any.
        optional: The nullable columns.
    """

    name: str
    columns: Mapping[str, str]
    order_key: tuple[str, ...]
    build: Callable[[MartInputs], DataFrame]
    grain: Grain | None = None
    optional: Collection[str] = ()

    @cached_property
    def table(self) -> Table:
        """The output table definition."""
        return Table(
            self.name,
            {"as_of_date": "date", **self.columns},
            optional=self.optional,
            order_key=("as_of_date", *self.order_key),
        )

    def snapshot(self, inputs: MartInputs, as_of: date) -> DataFrame:
        """Build the mart with `as_of_date` set to `as_of`. The date does not filter the inputs."""
        return self.table.conform(
            self.build(inputs).withColumn("as_of_date", F.lit(as_of))
        )

    def report(self, spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
        """Build a snapshot from the warehouse in `data_dir` without writing it."""
        return self.snapshot(MartInputs(Lake(spark, data_dir)), as_of)
