"""Exact Hamming radius search over 64-bit fingerprints, using tiled pairwise comparison.

Fingerprints whose population counts (popcounts) differ by more than the radius can't be within it.
Each tile therefore holds fingerprints with one popcount and is compared only with tiles whose
popcount is close enough. The same bound applies to each of a fingerprint's eight bytes, so
fingerprints are sorted by per-byte popcount before tiling. The ranges of those popcounts prune more
candidates: tile pairs in Spark, and block pairs within a task.

This pruning still leaves a constant fraction of all pairs, too many for millions of fingerprints.
Large inputs are first grouped by a blocking key, ``section``, and tiles are compared only within a
section. Pruning never discards a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import salted_join
from claimloom.operators.ordering import with_row_index
from claimloom.session import get_shuffle_partitions
from claimloom.sources.scratch import materialize

TILE_SIZE = 2**16
# The approximate minimum section size, and the reduction in comparisons needed to enable blocking.
SECTION_SIZE = 2**14
_MIN_BLOCKING_GAIN = 4

# A task compares a block with this many candidates at a time, so its arrays fit in the CPU cache.
_BLOCK = 64
_PARTNERS = 2048
_TILES_PER_TASK = 1000
_BYTES = range(8)

_ColumnOrArray = Column | np.ndarray


def find_hamming_edges(
    points: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(id, other_id)`` edges that span the connected components of the radius graph.

    Each task returns a spanning forest of the edges it finds, so a dense cluster of fingerprints
    yields a roughly linear, rather than quadratic, number of edges.

    Args:
        points: a materialized DataFrame of ``id`` and ``fingerprint``, both unique, non-null longs.
        radius: the maximum Hamming distance between two matching fingerprints.
        tile_size: the maximum number of fingerprints per tile.
    """
    tiles = materialize(_build_tiles(_assign_blocking_keys(points, radius), tile_size))
    left_tiles = tiles.select("tile", "points")
    right_tiles = left_tiles.toDF("other_tile", "other_points")
    # Tile pairs are CPU-heavy for their size, so Spark must not coalesce these partitions.
    num_partitions = get_shuffle_partitions(points.sparkSession)
    pairs = (
        _find_candidate_tile_pairs(tiles, radius)
        .join(left_tiles, "tile")
        .repartition(num_partitions, "other_tile")
    )
    paired_points = pairs.join(right_tiles, "other_tile").select(
        "points", "other_points"
    )
    return paired_points.mapInArrow(
        partial(_find_tile_edges, radius), "id long, other_id long"
    )


def _assign_blocking_keys(points: DataFrame, radius: int) -> DataFrame:
    """Add ``section`` blocking keys so that any two points within the radius share at least one.

    Two such points must match on at least one of ``radius + 1`` disjoint bit bands, so each point
    gets one key per band, derived from its bits there. Larger inputs use wider bands if they fit.
    """
    num_bands = radius + 1
    band_width = min((points.count() // SECTION_SIZE).bit_length() - 1, 64 // num_bands)
    if 2**band_width < _MIN_BLOCKING_GAIN * num_bands:
        num_bands, band_width = 1, 0
    blocking_keys = (
        F.shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**band_width - 1
        )
        * num_bands
        + band
        for band in range(num_bands)
    )
    return points.withColumn("section", F.explode(F.array(*blocking_keys)))


def _build_tiles(points: DataFrame, tile_size: int) -> DataFrame:
    """Group ``points`` by ``tile``, with ``low`` and ``high`` bounds on each byte's popcount."""
    byte_popcounts = [
        F.expr(f"bit_count((fingerprint >>> {8 * i}) & 255)") for i in _BYTES
    ]
    popcount = F.bit_count("fingerprint")
    indexed = with_row_index(
        points, ["section", popcount, *byte_popcounts, "fingerprint"], "place"
    )
    tile = F.struct(
        "section", popcount.alias("ones"), F.expr(f"place div {tile_size} AS number")
    )
    return indexed.groupBy(tile.alias("tile")).agg(
        F.array(*map(F.min, byte_popcounts)).alias("low"),
        F.array(*map(F.max, byte_popcounts)).alias("high"),
        F.collect_list(F.struct("id", "fingerprint")).alias("points"),
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each ``tile`` with itself and every later ``other_tile`` that may contain a match."""
    bounds = tiles.select("tile.section", "tile", "low", "high")
    candidate_popcount = F.explode(F.sequence("tile.ones", F.col("tile.ones") + radius))
    other_bounds = bounds.toDF("section", "other_tile", "other_low", "other_high")
    pairs = salted_join(
        bounds.withColumn("ones", candidate_popcount),
        other_bounds.withColumn("ones", F.col("other_tile.ones")),
        ["section", "ones"],
        spread_by=["tile"],
        rows_per_shard=_TILES_PER_TASK,
    )

    def sum_gaps(low_col: str, high_col: str) -> Column:
        return sum(
            F.greatest(F.col(low_col)[i] - F.col(high_col)[i], F.lit(0)) for i in _BYTES
        )

    popcount_delta = F.col("ones") - F.col("tile.ones")
    is_candidate = _may_be_within_radius(
        sum_gaps("other_low", "high"),
        sum_gaps("low", "other_high"),
        popcount_delta,
        radius,
    )
    return pairs.filter(F.expr("tile <= other_tile") & is_candidate).select(
        "tile", "other_tile"
    )


def _may_be_within_radius(
    gained: _ColumnOrArray,
    lost: _ColumnOrArray,
    popcount_delta: Column | int,
    radius: int,
) -> _ColumnOrArray:
    """Check whether the radius allows setting at least ``gained`` and clearing ``lost`` bits.

    The number of bits set must exceed the number cleared by exactly ``popcount_delta``.
    """
    return (2 * gained - popcount_delta <= radius) & (
        2 * lost + popcount_delta <= radius
    )


def _find_tile_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["points"], batch["other_points"]):
            (left_ids, left), (right_ids, right) = (
                _sort_tile_points(tile.values) for tile in pair
            )
            ids = np.concatenate([left_ids, right_ids])
            roots = np.arange(len(ids))
            for left_indices, right_indices in _find_pairs_within_radius(
                left, right, radius
            ):
                _union_trees(roots, left_indices, right_indices + len(left))
            is_edge = ids != ids[roots]
            yield pa.record_batch({"id": ids[is_edge], "other_id": ids[roots][is_edge]})


def _popcount_per_byte(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints.view(np.uint8)).view(np.int8).reshape(-1, 8)


def _sort_tile_points(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's ids and fingerprints, sorted so similar per-byte popcounts are adjacent."""
    ids, fingerprints = (field.to_numpy() for field in points.flatten())
    order = np.lexsort(_popcount_per_byte(fingerprints).T[::-1])
    return ids[order], fingerprints[order].view(np.uint64)


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within the radius, in batches of bounded size."""

    def get_block_bounds(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        popcounts = _popcount_per_byte(tile)
        starts = np.arange(0, len(tile), _BLOCK)
        return np.minimum.reduceat(popcounts, starts), np.maximum.reduceat(
            popcounts, starts
        )

    popcount_delta = int(right[0]).bit_count() - int(left[0]).bit_count()
    other_low, other_high = get_block_bounds(right)
    for start, low, high in zip(range(0, len(left), _BLOCK), *get_block_bounds(left)):
        gained, lost = (
            np.maximum(gap, 0).sum(1) for gap in (other_low - high, low - other_high)
        )
        is_candidate = np.repeat(
            _may_be_within_radius(gained, lost, popcount_delta, radius), _BLOCK
        )
        candidates = np.flatnonzero(is_candidate[: len(right)])
        for offset in range(0, len(candidates), _PARTNERS):
            candidate_batch = candidates[offset : offset + _PARTNERS]
            distances = np.bitwise_count(
                left[start : start + _BLOCK, None] ^ right[candidate_batch]
            )
            if distances.min() <= radius:
                row_indices, col_indices = np.divmod(
                    np.flatnonzero(distances <= radius), len(candidate_batch)
                )
                yield start + row_indices, candidate_batch[col_indices]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
