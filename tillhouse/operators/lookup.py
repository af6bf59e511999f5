"""Skew-resistant many-to-one joins.

Spark skips its skew join optimization when a downstream operator reuses the join's partitioning,
and applies it only to partitions of hundreds of megabytes. This module detects and salts hot keys
before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.runtime.session import fits_broadcast, shuffle_partitions

ROWS_PER_SALT_SETTING = "spark.tillhouse.lookup.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 5_000

# Expected number of sampled rows for a key that fills one salt bucket. Sets the sampling fraction.
SAMPLED_ROWS_PER_SALT = 10

# A salt bucket holds at least 1/SALTS_PER_PARTITION of an average partition, as smaller buckets
# would not reduce skew further. This bounds the total salt count, and therefore the size of the
# broadcast hot key table.
SALTS_PER_PARTITION = 16


def lookup_join(
    rows: DataFrame,
    *dimensions: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each dimension to `rows` on their common columns.

    Dimensions within the session's broadcast threshold are left for Spark to broadcast. Larger
    ones use a shuffle join, with hot keys salted across tasks and their dimension rows replicated
    for each salt. Hot keys are detected eagerly by a sampling job; the sample affects only
    partitioning, never the join result. Shuffle joins run first, while the rows are still narrow.

    Args:
        rows: The many side of the join.
        dimensions: DataFrames with at most a few rows per key, each sharing only its join key
            columns with `rows`.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        like: A DataFrame to sample instead of `rows`, if it is cheaper and has the same hot keys.
    """
    joined, broadcast_joins = rows, []
    for dimension in dimensions:
        keys = _shared_columns(rows, dimension)
        if fits_broadcast(dimension):
            broadcast_joins.append((dimension, keys))
        else:
            hot_keys = find_hot_keys(rows if like is None else like, keys)
            joined = salted_join(joined, dimension, keys, hot_keys, how)
    for dimension, keys in broadcast_joins:
        joined = joined.join(dimension, keys, how)
    return joined


def prune_dimension(dimension: DataFrame, rows: DataFrame) -> DataFrame:
    """Prune `dimension` where possible without changing the result of a `lookup_join` to `rows`.

    Spark cannot broadcast the preserved side of an outer join, so even a few rows would force a
    full shuffle of a large dimension. If the distinct keys of `rows` can be broadcast, a semi join
    filters the dimension during the scan.
    """
    if fits_broadcast(dimension):
        return dimension
    keys = _shared_columns(rows, dimension)
    distinct_keys = materialize(rows.select(*keys).dropna().distinct(), "wanted-keys")
    if not fits_broadcast(distinct_keys):
        return dimension
    return materialize(dimension.join(distinct_keys, keys, "left_semi"), "thinned")


def find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return each hot key's `_key_hash` and salt count (`_salts`), or None if no key is hot.

    A key is hot if its rows fill at least two salt buckets and an eighth of an average partition.
    """
    if fits_broadcast(rows):
        return None
    spark = rows.sparkSession
    rows_per_salt = int(
        spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    samples_per_salt = min(rows_per_salt, SAMPLED_ROWS_PER_SALT)
    sample = rows.select(*keys).sample(samples_per_salt / rows_per_salt, seed=0)
    frequent_keys, metrics = materialize_with_metrics(
        sample.groupBy(_key_hash(keys))
        .count()
        .filter(F.col("count") >= 2 * samples_per_salt),
        "hot-keys",
        F.expr("nvl(sum(count), 0) AS total"),
        F.expr("nvl(max(count), 0) AS most"),
    )
    max_total_salts = SALTS_PER_PARTITION * shuffle_partitions(spark)
    samples_per_salt = max(samples_per_salt, metrics["total"] / max_total_salts)
    if metrics["most"] < 2 * samples_per_salt:
        return None
    num_salts = F.floor(F.col("count") / samples_per_salt).alias("_salts")
    return frequent_keys.select("_key_hash", num_salts).filter("_salts > 1")


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join on `keys`, salting the `hot_keys` returned by `find_hot_keys`."""
    if hot_keys is None or fits_broadcast(dimension):
        return rows.join(dimension, keys, how)
    salted_rows = _salt_rows(rows, keys, hot_keys)
    replicated_dimension = _replicate_dimension(dimension, keys, hot_keys)
    return salted_rows.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: list[str], like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining `rows` to dimensions of the same size as `like`.

    Unless the dimensions can be broadcast, `rows` is salted, repartitioned and cached once, so each
    join shuffles only its dimension. Lost cache blocks are recomputed from `rows`.
    """
    if fits_broadcast(like):
        yield lambda dimension: rows.join(F.broadcast(dimension), keys)
        return
    hot_keys = find_hot_keys(rows, keys)
    join_keys = keys if hot_keys is None else [*keys, "_salt"]
    salted_rows = rows if hot_keys is None else _salt_rows(rows, keys, hot_keys)
    partitioned_rows = salted_rows.repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    partitioned_rows = partitioned_rows.sortWithinPartitions(*join_keys).persist()

    def join_dimension(dimension: DataFrame) -> DataFrame:
        replicated_dimension = (
            dimension
            if hot_keys is None
            else _replicate_dimension(dimension, keys, hot_keys)
        )
        return partitioned_rows.join(replicated_dimension, join_keys).drop("_salt")

    try:
        # Spark reuses a cached DataFrame's partitioning only after the cache is materialized.
        partitioned_rows.count()
        yield join_dimension
    finally:
        partitioned_rows.unpersist()


def _salt_rows(rows: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    The salt is a hash of the row and its partition ID. Unlike a random salt, it is deterministic
    across task retries, while still spreading duplicate rows from different partitions.
    Floating-point columns are excluded because their last digits can differ between attempts.
    """
    hash_columns = (
        column
        for column, sql_type in rows.dtypes
        if sql_type not in ("float", "double")
    )
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), "_salts")
    return _with_salt(
        rows, keys, hot_keys, F.when(F.col("_salts") > 1, salt).otherwise(0)
    )


def _replicate_dimension(
    dimension: DataFrame, keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    return _with_salt(
        dimension, keys, hot_keys, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )


def _with_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    hashed = df.select("*", _key_hash(keys))
    with_salt_counts = hashed.join(F.broadcast(hot_keys), "_key_hash", "left").fillna(
        {"_salts": 1}
    )
    return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")


def _key_hash(keys: list[str]) -> Column:
    """Return a fixed-width, null-safe key hash. Collisions only cause unnecessary salting."""
    return F.xxhash64(*keys).alias("_key_hash")


def _shared_columns(rows: DataFrame, dimension: DataFrame) -> list[str]:
    join_keys = [column for column in dimension.columns if column in rows.columns]
    if not join_keys:
        raise ValueError(
            f"no column of {dimension.columns} to look up by in {rows.columns}"
        )
    return join_keys
