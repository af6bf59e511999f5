"""Hash fingerprints of natural keys, used as compact join keys.

A product's natural key has 21 columns and can be kilobytes long. Joining sales to members on a
128-bit fingerprint instead avoids shuffling that text. The join is still exact: every sale's
member is among the staged members, and those are checked for hash collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize
from tillhouse.schema.members import DimensionSpec


def fingerprint_columns(kind: DimensionSpec) -> list[str]:
    """Return the names of the two 64-bit hash columns that form a dimension's fingerprint."""
    return [f"{kind.name}_hash_high", f"{kind.name}_hash_low"]


def fingerprint(kind: DimensionSpec) -> list[str]:
    """Return SQL expressions that compute a dimension's fingerprint from typed staging columns."""
    return [
        f"xxhash64({seed}, {', '.join(kind.natural_key)}) AS {hash_col}"
        for seed, hash_col in enumerate(fingerprint_columns(kind))
    ]


def key_map(members: DataFrame, kind: DimensionSpec, *carried: str) -> DataFrame:
    """Map the fingerprint of each of the distinct `members` to its `id` and `carried` columns.

    Fails on a fingerprint collision. The map is materialized so that its actual size determines
    whether it is broadcast.
    """
    collision_error = F.raise_error(f"two {kind.name} members share a fingerprint")
    unique_id = F.when(F.count("*") == 1, F.min("id")).otherwise(collision_error)
    key_map_df = members.groupBy(*map(F.expr, fingerprint(kind))).agg(
        unique_id.alias(kind.id_column),
        *(F.min(column).alias(column) for column in carried),
    )
    return materialize(key_map_df, f"{kind.name}-keys")
