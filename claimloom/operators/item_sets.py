"""Operators on itemsets from the code tables, stored as array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_item_support(item_sets: DataFrame, column: str) -> DataFrame:
    """Count the sets that contain each ``item``, returning this support count as ``holders``."""
    items = item_sets.select(F.explode(column).alias("item"))
    return items.groupBy("item").agg(F.count("*").alias("holders"))


def count_sets_per_item(item_sets: DataFrame, column: str) -> dict[str, int]:
    """Collect :func:`count_item_support` in code-point order, for per-item model parameters."""
    return dict(sorted(count_item_support(item_sets, column).collect()))


def with_item_indices(
    item_sets: DataFrame, column: str, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add the sorted vocabulary indices of each set's items, ignoring out-of-vocabulary items."""
    encoder = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], column, output_col, binary=True
    )
    return encoder.transform(item_sets).withColumn(
        output_col, F.unwrap_udt(output_col)["indices"]
    )


def count_co_occurrences(item_sets: DataFrame, column: str) -> DataFrame:
    """Count the ``sets`` containing each co-occurring pair, where ``item`` < ``other``.

    The arrays must be sorted. Identical sets are grouped before they are exploded into pairs, and
    pair counts are partially aggregated map-side.
    """
    set_counts = item_sets.groupBy(F.col(column).alias("items")).count()
    exploded = set_counts.select("*", F.posexplode("items").alias("place", "item"))
    other_item = F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
    pairs = exploded.select("item", other_item.alias("other"), "count")
    return pairs.groupBy("item", "other").agg(F.sum("count").alias("sets"))
