"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into tiles and candidates into shards. Each task multiplies one tile
by one shard and keeps the top k hits per query. These partial results are merged by tree reduction.
Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.words import lengths_to_offsets
from claimloom.session import get_shuffle_partitions
from claimloom.sources.scratch import materialize

# Approximate number of vector components per tile or shard, and of scores computed per batch.
TILE_COMPONENTS = 2**20
_SCORE_BATCH_SIZE = 2**20
# Number of a query's partial hit lists merged together in each reduction step.
FAN_IN = 64

_LONG_MAX = 2**63 - 1
# ``cost`` is the negated score, so an ascending sort puts the best hits first.
_HITS_SCHEMA = "query_id long, shard long, hits array<struct<cost: long, vec_id: long>>"


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return a materialized table of ``vec_id`` and ``vector``, i.e. ``floor(embedding * scale)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components
    are clamped to the range of a long. Rows with the same id are deduplicated by taking the
    minimum vector.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    by_id = valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min(vector).alias("vector")))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    tile_components: int = TILE_COMPONENTS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all of them if there are fewer.

    Ties are broken by ascending id, and shorter vectors are zero-padded. Scores are exact, except
    that they are clamped to plus or minus the maximum long. Other columns are ignored, and the
    result is empty if either input is empty.

    Args:
        queries: rows of a unique ``vec_id`` and a ``vector`` of longs; see :func:`quantise`.
        candidates: the vectors to search, in the same format as ``queries``.
        k: the maximum number of hits per query.
        skip_own: whether to exclude self-matches (the candidate with the query's id).
        tile_components: the target number of vector components per query tile or candidate shard.
        fan_in: the number of hit lists merged together per reduction step; at least 2.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    n_tiles, n_shards = (
        _num_tiles(df, tile_components) for df in (queries, candidates)
    )
    # Tile-shard pairs are compute-heavy for their size, so Spark must not coalesce the partitions.
    n_partitions = get_shuffle_partitions(queries.sparkSession)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
                replica_col
            ),
        ).repartition(n_partitions, "tile", "shard")

    def search(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(tile, shard, k, skip_own)

    left = partition_and_replicate(queries, "tile", n_tiles, "shard", n_shards).toDF(
        "query_id", "query", "tile", "shard"
    )
    right = partition_and_replicate(candidates, "shard", n_shards, "tile", n_tiles)
    cogrouped = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard"))
    hit_lists = cogrouped.applyInArrow(search, _HITS_SCHEMA)
    while n_shards > 1:
        parent_shard = F.expr(f"shard div {fan_in} AS shard")
        hit_lists = hit_lists.groupBy("query_id", parent_shard).agg(
            _merge_top_k(k).alias("hits")
        )
        n_shards = -(-n_shards // fan_in)
    hits = hit_lists.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )


def _num_tiles(vectors: DataFrame, tile_components: int) -> int:
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, min(n_rows, -(-n_rows * (max_dim or 1) // tile_components)))


def _merge_top_k(k: int) -> Column:
    return F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)


def _search_shard(tile: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the sorted top ``k`` hits within a shard for each query in a tile."""
    tile = tile[: len(tile) if len(shard) else 0]
    shard = shard.sort_by("vec_id")
    query_ids = tile["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(
        _to_padded_matrix(tile["query"]), _to_padded_matrix(shard["vector"])
    )

    hit_batches = [np.zeros((3, 0), np.int64)]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(vec_ids)))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        rows, columns = _top_k_indices(scores, min(k + skip_own, len(vec_ids)))
        hit_batches.append(
            [start + rows, -scores[rows, columns].astype(np.int64), vec_ids[columns]]
        )

    hits = np.concatenate(hit_batches, axis=1)
    if skip_own:
        hits = hits[:, query_ids[hits[0]] != hits[2]]
    rows, costs, hit_ids = hits[:, np.lexsort(hits[::-1])]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    entries = pa.StructArray.from_arrays(
        [costs[in_top_k], hit_ids[in_top_k]], ["cost", "vec_id"]
    )
    offsets = lengths_to_offsets(np.bincount(rows[in_top_k], minlength=len(tile)))
    hit_lists = pa.ListArray.from_arrays(offsets, entries)
    return tile.select(["query_id", "shard"]).append_column("hits", hit_lists)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as the rows of a zero-padded matrix."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate to a common width and cast to doubles if all sums stay exact, else Python ints."""
    bound = width = min(matrix.shape[1] for matrix in matrices)
    for matrix in matrices:
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return [
        matrix[:, :width].astype(float if bound < 2**53 else object)
        for matrix in matrices
    ]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's top ``k`` indices by partial selection, breaking ties by lowest column."""
    kth_scores = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= kth_scores[:, None]), scores.shape[1]
    )
    is_tie = scores[rows, columns] == kth_scores[rows]
    remaining_slots = k - np.bincount(rows[~is_tie], minlength=len(scores))
    tie_offsets = lengths_to_offsets(np.bincount(rows[is_tie], minlength=len(scores)))
    in_top_k = ~is_tie | (
        np.cumsum(is_tie) - tie_offsets[rows] <= remaining_slots[rows]
    )
    return rows[in_top_k], columns[in_top_k]
