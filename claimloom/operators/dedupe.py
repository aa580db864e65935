"""Deterministic deduplication to one row per key, independent of input order.

Both the min and max variants are aggregations. Each task therefore shuffles only one row per key,
and the optimizer eliminates a left join to the result when none of its columns is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import quoted

# A key is hot at roughly this many rows or more, as estimated from SAMPLE_FRACTION of the input.
HOT_KEY_THRESHOLD = 10_000
SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 10_000


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest. Grouping sorts by the keys, which is fastest with the highest-cardinality
    key first.
    """
    sort_columns = dict.fromkeys(
        (*order, *(name for name in df.columns if name not in keys))
    )
    return _select_row_per_key(df, keys, "max", map(quoted, sort_columns))


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply :func:`get_max_row_per_key` to hot keys only, passing all other rows through.

    The result can then be partitioned by key without overloading a task. Which keys are detected
    as hot does not affect the row ultimately selected for each key.
    """
    key_hash = F.xxhash64(*keys)
    counts = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_THRESHOLD * SAMPLE_FRACTION)
    hot_hashes = [
        row.key
        for row in hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]
    if not hot_hashes:
        return df
    is_hot = key_hash.isin(hot_hashes)
    return df.filter(~is_hot).union(get_max_row_per_key(df.filter(is_hot), keys, order))


def get_min_row_per_key(
    df: DataFrame, key: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key by ``order``, then the other columns. Nulls sort highest."""
    sort_columns = dict.fromkeys(
        (*order, *(name for name in df.columns if name != key))
    )
    return _select_row_per_key(
        df, [key], "min", (f"{name} IS NULL, {name}" for name in sort_columns)
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, fields: Iterable[str]
) -> DataFrame:
    # Pack each row into a struct before the sort, so it is copied as one block, not field by field.
    packed = df.selectExpr(*keys, f"struct({', '.join(fields)}) AS _row")
    deduplicated = packed.groupBy(*keys).agg(F.expr(f"{agg_func}(_row) AS _row"))
    output_exprs = (
        name if name in keys else f"_row.{quoted(name)}" for name in df.columns
    )
    return deduplicated.selectExpr(*output_exprs)
