"""Running totals, ranks and exact percentiles, without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import decimal_literal
from claimloom.operators.joins import lookup_join
from claimloom.session import get_shuffle_partitions
from claimloom.sources.scratch import materialize


def top_n(
    df: DataFrame, order: Sequence[Column | str], limit: int, columns: Sequence[str]
) -> DataFrame:
    """Return the top rows, ranked from 1 in ``list_position``. ``order`` must have no ties."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(row_number.alias("list_position"), *columns)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top rows of each group, ranked in ``rank_col``. ``order`` must have no ties.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle. Above it, the
    limit is first applied to salted subgroups, so no task sorts a whole group either way.
    """

    def rank_and_limit(input_df: DataFrame, *salt_columns: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*by, *salt_columns).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_buckets = get_shuffle_partitions(df.sparkSession)
        df = rank_and_limit(df, F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets)))
    return rank_and_limit(df)


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a global zero-based row index as ``index_col``. ``order`` must have no ties.

    Range partitions are numbered in parallel; only their row counts go through a single task.
    """
    partitioned = _range_partition(df, order)
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first AS _shift"
        )
    )
    joined = partitioned.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, F.expr("_serial + _shift").alias(index_col))


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    *,
    order: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>``, which includes the current row, and ``overall_<name>`` per measure.

    Blocks of consecutive rows are summed in parallel; only their subtotals go through a single task.

    Args:
        df: input rows, unique on ``by`` and ``order``.
        measures: the non-null columns to sum.
        order: the column to sort by, ascending.
        block: a numeric block id that is non-decreasing in ``order``.
        by: non-null grouping columns; the totals restart for each group.
    """
    keys = [*by, "_block"]
    blocked = df.withColumn("_block", block)
    group_window = f"PARTITION BY {', '.join(by) or 'true'}"
    running_window = f"{group_window} ORDER BY _block"
    block_totals = (
        blocked.groupBy(*keys)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .selectExpr(
            *keys,
            *(
                f"sum({name}) OVER ({group_window}) AS overall_{name}"
                for name in measures
            ),
            *(
                f"sum({name}) OVER ({running_window}) - {name} AS _{name}"
                for name in measures
            ),
        )
    )
    block_window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    return blocked.join(block_totals, keys).selectExpr(
        *df.columns,
        *(f"overall_{name}" for name in measures),
        *(
            f"_{name} + sum({name}) OVER ({block_window}) AS running_{name}"
            for name in measures
        ),
    )


def build_cumulative_distribution(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative distribution of a numeric, non-null column within each group.

    Equal values are aggregated first, so a frequent value causes no skew. The distinct values are
    then split into range partitions of similar size, however tightly they cluster.

    Returns:
        One row per group and value, with ``dense_rank`` (1 for the largest value),
        ``first_position`` and ``last_position`` (zero-based row positions in ascending order),
        ``group_rows``, ``sum_at_or_above`` and ``group_sum``.
    """
    value_counts = _range_partition(
        df.groupBy(*by, value_col).count(), [*by, value_col]
    )
    running_totals = with_running_totals(
        value_counts.selectExpr("*", "1 AS steps", f"{value_col} * count AS amount"),
        ["steps", "count", "amount"],
        order=value_col,
        block=F.col("_range"),
        by=by,
    )
    return running_totals.selectExpr(
        *by,
        value_col,
        "overall_steps - running_steps + 1 AS dense_rank",
        "running_count - count AS first_position",
        "running_count - 1 AS last_position",
        "overall_count AS group_rows",
        "overall_amount - running_amount + amount AS sum_at_or_above",
        "overall_amount AS group_sum",
    )


def with_distribution_stats(
    df: DataFrame, distribution: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Join each row, identified by ``keys``, to an ungrouped cumulative distribution by value."""
    return lookup_join(df, distribution, [value_col], spread_by=keys)


def exact_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a cumulative distribution to an exact, linearly interpolated percentile (double)."""
    position = _percentile_position(fraction)

    def value_at(index: Column) -> Column:
        contains_index = index.between(F.col("first_position"), F.col("last_position"))
        return F.max(F.when(contains_index, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position)).cast("double")
    return lower.cast("double") + (upper - lower).cast("double") * weight


def reaches_percentile(fraction: float) -> Column:
    """Return whether a row of a cumulative distribution is at or above the percentile.

    Positions are compared instead of values, so rounding can't move a value across the threshold.
    """
    return F.col("last_position") >= _percentile_position(fraction)


def get_percentile_threshold(df: DataFrame, value_col: str, fraction: float) -> Any:
    """Return a materialized table's minimum value at or above the percentile, or None if empty."""
    at_or_above = build_cumulative_distribution(df, value_col).filter(
        reaches_percentile(fraction)
    )
    return at_or_above.agg(F.min(value_col)).first()[0]


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding a partition id ``_range`` and row sequence ``_serial``.

    Spark samples the range boundaries, so the result is materialized to keep all reads consistent.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _percentile_position(fraction: float) -> Column:
    return decimal_literal(fraction) * F.expr("group_rows - 1")
