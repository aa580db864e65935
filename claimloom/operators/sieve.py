"""Bloom filter pre-filtering of a large table by key, without shuffling that table.

The filter has a bounded size, so it can always be broadcast. It has no false negatives, but its
false positive rate grows with the number of keys, so rows that pass still need an exact check.
Rows with equal keys always get the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has at most 2**WORD_BITS 64-bit words, and each key sets a few bits in one word.
WORD_BITS = 21
_BITS_PER_KEY = 4


def with_possible_match(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that is false only if a row's keys have no null-safe match in ``other_df``."""
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_columns = {
        "_word": F.shiftrightunsigned("_hash", 64 - WORD_BITS),
        "_mask": F.expr(" | ".join(bit_exprs)),
    }
    key_masks = other_df.select(key_hash.alias("_hash")).withColumns(bloom_columns)
    bloom_filter = key_masks.groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    return (
        rows.withColumn("_hash", key_hash)
        .withColumns(bloom_columns)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn(flag_col, F.expr("(coalesce(_bits, 0L) & _mask) = _mask"))
        .drop("_hash", "_bits", *bloom_columns)
    )


def with_possible_duplicate(rows: DataFrame, column: str, flag_col: str) -> DataFrame:
    """Add a flag that is false only if the value is unique. Only truncated hashes are shuffled."""
    hashed = rows.withColumn("_short", F.shiftrightunsigned(F.xxhash64(column), 24))
    duplicate_hashes = hashed.groupBy("_short").count().filter("count > 1")
    return with_possible_match(hashed, duplicate_hashes, ["_short"], flag_col).drop(
        "_short"
    )


def split_by_possible_match(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches and definite non-matches against ``other_df``."""
    flagged = with_possible_match(rows, other_df, keys, "_passes")
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")
