"""Joins and unions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.sizing import is_within_size_limit
from claimloom.session import get_shuffle_partitions

# A lookup is broadcast only if its Parquet input files total no more than this.
MAX_BROADCAST_BYTES = 16 * 2**20
# Arrays of repetitive strings are about twenty times larger in memory than in Parquet.
MAX_BROADCAST_ARRAY_BYTES = 4 * 2**20

# Salting gives a key one salt bucket (shard) per this many rows, up to MAX_SALT_BUCKETS.
ROWS_PER_SHARD = 10_000
MAX_SALT_BUCKETS = 2**16
STREAM_SALT_BUCKETS = 16

# Only the hottest keys are salted. Any other key holds under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame], *, fill: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. With ``fill``, missing columns are set to null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill), dfs
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys of two aliased DataFrames."""
    conditions = (
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in keys
    )
    return reduce(operator.and_, conditions)


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``other_df``, using null-safe equality."""
    return _filter_by_keys(rows, other_df, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys don't occur in ``other_df``, using null-safe equality."""
    return _filter_by_keys(rows, other_df, keys, "left_anti")


def skew_safe_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the rows to a materialized table of distinct keys, using null-safe equality.

    Unlike :func:`null_safe_semi_join`, this handles heavily skewed keys.
    """
    join_key = F.struct(*keys_df.columns).alias("_wanted")
    matched = lookup_join(
        rows.select("*", join_key),
        keys_df.select(join_key),
        ["_wanted"],
        spread_by=keyless_salt_columns(rows),
        how="left_semi",
    )
    return matched.drop("_wanted")


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether :func:`lookup_join` would broadcast this lookup and so avoid a shuffle."""
    return is_within_size_limit(lookup, MAX_BROADCAST_BYTES)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "left",
    max_bytes: int | None = None,
    counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join a fact table to a lookup, broadcasting it if known to be small and salting otherwise.

    The lookup must hold no more data than its input files. If it is an aggregate of a large table,
    materialize it first so that its true size is known. ``max_bytes`` lowers the broadcast
    threshold for those files. See :func:`salted_join` for the other arguments.
    """
    if is_within_size_limit(
        lookup, min(max_bytes or MAX_BROADCAST_BYTES, MAX_BROADCAST_BYTES)
    ):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        # A stream's keys can't be counted up front, so each gets the same number of salt buckets.
        salted = facts.withColumn(
            "_shard", F.pmod(F.xxhash64(*spread_by), F.lit(STREAM_SALT_BUCKETS))
        )
        replicated = lookup.withColumn(
            "_shard", F.expr(f"explode(sequence(0L, {STREAM_SALT_BUCKETS - 1}))")
        )
        return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")
    return salted_join(
        facts,
        lookup,
        keys,
        spread_by=spread_by,
        how=how,
        counts=counts,
        partitions=partitions,
    )


def lookup_array_elements(
    rows: DataFrame,
    array_col: str,
    lookup: DataFrame,
    *,
    max_length: int,
    row_key: Sequence[str],
) -> DataFrame:
    """Replace an array of keys with their matching lookup values, in no particular order.

    A small lookup is broadcast once and probed for each array index, avoiding an explode and a
    shuffle. A large one is joined to the exploded arrays, which are then re-aggregated.

    Args:
        rows: input rows, unique on ``row_key``.
        array_col: the array column, with at most ``max_length`` elements.
        lookup: a materialized table of two columns: a unique key and its non-null value.
    """
    other_columns = [name for name in rows.columns if name != array_col]
    if not is_within_size_limit(lookup, MAX_BROADCAST_BYTES):
        exploded = rows.withColumn("_key", F.explode_outer(array_col))
        joined = salted_join(
            exploded,
            lookup.toDF("_key", "_value"),
            ["_key"],
            spread_by=row_key,
            how="left",
        )
        return joined.groupBy(*other_columns).agg(
            F.collect_list("_value").alias(array_col)
        )

    lookup = F.broadcast(lookup)
    for index in range(max_length):
        condition = F.expr(f"_key_{index} = get({array_col}, {index})")
        rows = rows.join(
            lookup.toDF(f"_key_{index}", f"_value_{index}"), condition, "left"
        )
    values_sql = ", ".join(f"_value_{index}" for index in range(max_length))
    return rows.selectExpr(
        *other_columns, f"array_compact(array({values_sql})) AS {array_col}"
    )


def salted_join(
    facts: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "inner",
    rows_per_shard: int | None = None,
    counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across tasks.

    A hot key's fact rows are split into salt buckets, and its rows in ``other_df`` are replicated
    to each bucket. All other keys join as usual.

    Args:
        facts: the potentially skewed side.
        other_df: the side to replicate.
        keys: the join keys; nulls never match.
        spread_by: columns that distinguish fact rows with the same key. The salt is derived from
            their hash, so it is deterministic across task retries.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        rows_per_shard: target fact rows per salt bucket. Defaults to ``ROWS_PER_SHARD``.
        counts: one row per key, with the approximate ``count`` of its fact rows. If omitted, it is
            computed with an extra scan of the key columns.
        partitions: number of join partitions, raised to the session's shuffle partitions if lower.
    """
    keys = list(keys)
    key_hash = F.xxhash64(*keys)
    if counts is None:
        counts = facts.groupBy(key_hash.alias("_key_hash")).count()
    else:
        counts = counts.select(key_hash.alias("_key_hash"), "count")
    rows_per_shard = rows_per_shard or ROWS_PER_SHARD
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > rows_per_shard)
        .groupBy("_key_hash")
        .agg(
            F.least(
                F.ceil(F.sum("count") / rows_per_shard), F.lit(MAX_SALT_BUCKETS)
            ).alias("_shards")
        )
        .orderBy(F.desc("_shards"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_shard"))

    num_buckets = F.coalesce("_shards", F.lit(1))
    salted = with_salt(facts, F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated = with_salt(other_df, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    if partitions:
        num_partitions = max(partitions, get_shuffle_partitions(facts.sparkSession))
        salted, replicated = (
            df.repartition(num_partitions, *keys, "_shard")
            for df in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def keyless_salt_columns(rows: DataFrame) -> list[Column | str]:
    """Return salt columns for rows with no unique key; the partition id spreads duplicates."""
    return [*rows.columns, F.spark_partition_id()]


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*keys).distinct().alias("wanted")
    return rows.alias("row").join(
        keys_df, null_safe_join_condition("row", "wanted", keys), how
    )
