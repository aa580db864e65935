"""Jaccard similarity self-join: MinHash LSH generates candidates, which are then verified exactly.

Sets are always stored as one row per item, so they can be of any size.

Random band collisions grow quadratically with the input, so each set also carries a parity sketch
in which every item flips one bit. The Hamming distance between two sketches is a lower bound on the
size of the sets' symmetric difference. This prunes false positives in the bucket join without ever
dropping a similar pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import decimal_literal, safe_divide
from claimloom.operators.joins import lookup_join, salted_join
from claimloom.operators.sieve import split_by_possible_match
from claimloom.sources.scratch import materialize

# False negative rate for a pair exactly at the threshold. It falls quickly as similarity rises.
MISS_PROBABILITY = 0.002

BAND_WIDTH = 6

# The number of pairs is quadratic in bucket size, so even fairly small buckets are salted.
_SETS_PER_SHARD = 200

# Each sketch is XOR-folded to two words. Large sets saturate those, so they keep the full one too.
_SKETCH_WORDS = 32
_LARGE_SET_THRESHOLD = 100


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least the threshold.

    Identical sets are deduplicated before the search, and are always paired with each other.

    Args:
        members: two non-null columns, a set's id and one of its items; duplicates are ignored.
        threshold: the minimum similarity, in (0, 1].
        min_size: the minimum set size; smaller sets are excluded.
        band_width: hashes per band. Wider bands give fewer false positives on very large inputs,
            but more bands are needed, especially at a low threshold.

    Returns:
        Pairs with ``id_a`` < ``id_b``, and their exact ``shared`` item count and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    # Co-locate each set's rows so that nearly all the aggregation below happens map-side.
    members = materialize(members.toDF("id", "item").distinct().hint("rebalance", "id"))
    fingerprints = materialize(
        _fingerprint_sets(members).filter(F.col("size") >= min_size)
    )
    distinct_sets = fingerprints.groupBy("content", "size").agg(F.min("id").alias("id"))

    num_bands = compute_num_bands(threshold, band_width)
    buckets = materialize(
        _compute_lsh_buckets(members, distinct_sets, band_width, num_bands), dense=True
    )
    confirmed = _confirm(
        materialize(_find_candidate_pairs(buckets, threshold)), members, threshold
    )
    return _expand_pairs_to_duplicates(fingerprints, confirmed)


def compute_num_bands(threshold: float, band_width: int) -> int:
    """Return the number of bands that keeps the false negative rate within ``MISS_PROBABILITY``."""
    collision_prob = threshold**band_width
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-collision_prob))
    )


def _fingerprint_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size`` and a 128-bit hash of its items as ``content``."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in ("upper", "lower"))
    return members.groupBy("id").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("content")
    )


def _compute_lsh_buckets(
    members: DataFrame, distinct_sets: DataFrame, band_width: int, num_bands: int
) -> DataFrame:
    """Return one row per distinct set and band, with its sketches and band hash (``bucket``)."""
    minhashes = [
        f"min(xxhash64(item_hash + {seed}))" for seed in range(band_width * num_bands)
    ]
    band_hashes = (
        f"xxhash64({band}, {', '.join(minhashes[band::num_bands])})"
        for band in range(num_bands)
    )
    word_index = f"pmod(shiftright(item_hash, 6), {_SKETCH_WORDS})"
    sketch_words = (
        f"bit_xor(if({word_index} = {word}, shiftleft(1L, int(item_hash & 63)), 0L))"
        for word in range(_SKETCH_WORDS)
    )
    folded_sketch = (
        f"{' ^ '.join(f'sketch[{word}]' for word in range(fold, _SKETCH_WORDS, 2))} AS fold{fold}"
        for fold in range(2)
    )
    signatures = (
        members.select("id", F.shiftright(F.xxhash64("item"), 1).alias("item_hash"))
        .groupBy("id")
        .agg(
            F.expr(f"array({', '.join(band_hashes)}) AS buckets"),
            F.expr(f"array({', '.join(sketch_words)}) AS sketch"),
        )
    )
    full_sketch = f"if(size >= {_LARGE_SET_THRESHOLD}, sketch, NULL) AS sketch"
    return distinct_sets.join(signatures, "id").selectExpr(
        "id", "size", *folded_sketch, full_sketch, "explode(buckets) AS bucket"
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct sets that share an LSH bucket and pass the size and sketch filters."""
    set_columns = buckets.drop("bucket").columns
    sides = (
        buckets.withColumnsRenamed({name: f"{name}_{side}" for name in set_columns})
        for side in "ab"
    )
    pairs = salted_join(
        *sides, ["bucket"], spread_by=["id_a"], rows_per_shard=_SETS_PER_SHARD
    )
    # Maximum size of the symmetric difference of two similar sets, with a margin for rounding.
    max_distance = (F.col("size_a") + F.col("size_b")) * float(
        (1 - threshold) / (1 + threshold)
    ) + 0.001
    folded_distance = F.expr(
        "bit_count(fold0_a ^ fold0_b) + bit_count(fold1_a ^ fold1_b)"
    )
    word_distances = (
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    full_distance = F.expr(
        f"if(sketch_a IS NULL OR sketch_b IS NULL, 0, {' + '.join(word_distances)})"
    )
    size_filter = F.least("size_a", "size_b") >= F.greatest(
        "size_a", "size_b"
    ) * decimal_literal(threshold)
    is_close = (
        (folded_distance <= max_distance)
        & (F.col("id_a") < F.col("id_b"))
        & (full_distance <= max_distance)
    )
    return (
        pairs.filter(is_close & size_filter)
        .select("id_a", "size_a", "id_b", "size_b")
        .distinct()
    )


def _confirm(candidates: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity is at least the threshold."""
    members_a, _ = split_by_possible_match(
        members.toDF("id_a", "item"), candidates, ["id_a"]
    )
    members_b, _ = split_by_possible_match(
        members.toDF("id_b", "item"), candidates, ["id_b"]
    )
    items_a = lookup_join(
        members_a, candidates, ["id_a"], spread_by=["item"], how="inner"
    )
    intersection = items_a.join(members_b, ["id_b", "item"])
    overlap_counts = intersection.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlap_counts.filter(
        F.col("shared") >= union_size * decimal_literal(threshold)
    ).select(
        "id_a", "id_b", "shared", safe_divide("shared", union_size).alias("similarity")
    )


def _expand_pairs_to_duplicates(
    fingerprints: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Expand pairs of distinct sets to all their duplicates, and pair duplicates with each other."""
    duplicate_groups = fingerprints.groupBy("content", "size").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(duplicate_groups.filter("copies > 1"))
    duplicates = lookup_join(
        fingerprints,
        duplicate_groups,
        ["content", "size"],
        spread_by=["id"],
        how="inner",
    )
    self_pairs = duplicate_groups.select("first", "first", "size", F.lit(1.0)).toDF(
        *confirmed.columns
    )
    pairs = confirmed.unionByName(self_pairs).withColumn(
        "is_copy", F.expr("id_a = id_b")
    )
    if not duplicate_groups.isEmpty():
        for id_col in ("id_a", "id_b"):
            materialized = materialize(pairs)
            expanded = salted_join(
                materialized,
                duplicates.select(F.col("first").alias(id_col), "id"),
                [id_col],
                spread_by=["id_a", "id_b"],
                how="left",
                rows_per_shard=_SETS_PER_SHARD,
            )
            pairs = expanded.withColumn(id_col, F.coalesce("id", id_col)).drop("id")
    return pairs.filter("NOT is_copy OR id_a < id_b").select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "shared",
        "similarity",
    )
