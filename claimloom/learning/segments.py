"""Segment beneficiaries by their risk categories using k-means.

MLlib's k-means initialization depends on partitioning, and it may leave a cluster empty. Segments
must be deterministic and non-empty, so Lloyd's algorithm is implemented here. Each iteration is a
single integer aggregation over the distinct category sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.constants import double_array_literal
from claimloom.functions.numbers import total
from claimloom.learning.linear import sum_matrix_rows
from claimloom.operators.item_sets import count_sets_per_item, with_item_indices
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import collect_category_sets
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe

SEGMENTS = "models/segments"

# Stop iterating when at most this fraction of beneficiaries would move to a closer centroid.
_CONVERGENCE_TOLERANCE = 0.005

# Number of candidates sampled from all points when choosing each initial centroid.
_CANDIDATES_PER_CENTROID = 8


class _Clustering(NamedTuple):
    """An assignment step's input centroids, cluster sizes and means, and reassigned member count."""

    drawn_by: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved: int


def segment_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 8,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster the beneficiaries who have risk categories into segments with similar categories.

    Each beneficiary is a binary vector over the categories, and ``squared_distance`` is measured to
    their segment's mean. Each segment's size and mean are written to ``models/segments``.

    Raises:
        RuntimeError: if k-means hasn't converged after ``max_iterations``.
    """
    category_sets = materialize(
        collect_category_sets(ClaimsModel.open(spark, data_dir).risk_diagnoses)
    )
    categories = list(count_sets_per_item(category_sets, "categories"))
    category_sets = with_item_indices(
        category_sets, "categories", categories, "indices"
    )
    points = materialize(category_sets.groupBy("indices").count())
    clustering = _run_kmeans(
        points, _init_centroids(points, segments, len(categories)), max_iterations
    )

    store = TableStore(spark, output_dir)
    centroid_rows = [
        (segment, size, dict(zip(categories, mean)))
        for segment, (size, mean) in enumerate(zip(clustering.sizes, clustering.means))
    ]
    schema = "segment int, beneficiaries bigint, centre map<string,double>"
    store.replace(SEGMENTS, create_local_dataframe(spark, centroid_rows, schema))
    store.commit()
    return (
        category_sets.withColumn("distances", _squared_distances(clustering.drawn_by))
        .withColumn("segment", _nearest_centroid_index("distances"))
        .select(
            "beneficiary_id",
            F.size("indices").cast("long").alias("unique_hcc_count"),
            "segment",
            F.abs(_squared_distances(clustering.means)[F.col("segment")]).alias(
                "squared_distance"
            ),
        )
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, dimensions: int
) -> np.ndarray:
    """Choose distinct initial centroids by greedy k-means++, using hashes instead of random numbers.

    Candidates are sampled from all points, weighted by member count times squared distance to the
    nearest chosen centroid. The candidate that minimizes the sum of those weights is selected.
    """
    centroids = np.zeros((0, dimensions))
    for cluster_index in range(num_clusters):
        min_distance = (
            F.array_min(_squared_distances(centroids))
            if cluster_index
            else F.lit(float(dimensions))
        )
        remaining_points = points.withColumn("gap", min_distance).filter("gap > 0")
        uniform = (
            F.shiftrightunsigned(F.xxhash64("indices", F.lit(cluster_index)), 11) + 1
        ) / 2**53
        sampling_key = -F.log(uniform) / (F.col("count") * F.col("gap"))
        candidates = (
            remaining_points.orderBy(sampling_key, "indices")
            .limit(_CANDIDATES_PER_CENTROID)
            .collect()
        )
        if not candidates:
            break
        vectors = _to_dense_vectors([row["indices"] for row in candidates], dimensions)
        inertia_exprs = (
            F.expr(f"sum(count * least(gap, tried[{i}]))")
            for i in range(len(candidates))
        )
        inertias = (
            remaining_points.withColumn("tried", _squared_distances(vectors))
            .agg(*inertia_exprs)
            .first()
        )
        centroids = np.vstack([centroids, vectors[np.argmin(inertias)]])
    return centroids


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, max_iterations: int
) -> _Clustering:
    """Run Lloyd's algorithm until no cluster is empty and reassignments are within tolerance."""
    clustering = _assign_clusters(points, centroids, centroids)
    for _ in range(max_iterations):
        next_clustering = _assign_clusters(
            points, _relocate_empty_clusters(points, clustering), clustering.drawn_by
        )
        if (
            clustering.sizes.all()
            and next_clustering.moved <= _CONVERGENCE_TOLERANCE * clustering.sizes.sum()
        ):
            return clustering
        clustering = next_clustering
    raise RuntimeError(
        f"the segments haven't settled after {max_iterations} iterations"
    )


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> _Clustering:
    """Assign every point to its nearest centroid in a single pass."""
    previous_cluster_distance = F.col("now")[_nearest_centroid_index("before")]
    cluster_sums = (
        points.withColumns(
            {
                "now": _squared_distances(centroids),
                "before": _squared_distances(previous_centroids),
            }
        )
        .withColumns(
            {
                "segment": _nearest_centroid_index("now"),
                "moves": previous_cluster_distance > F.array_min("now") + 1e-9,
            }
        )
        .withColumn("index", F.explode(F.array_append("indices", centroids.shape[1])))
        .groupBy("segment", "index")
        .agg(F.sum("count"), total(F.when(F.col("moves"), F.col("count"))))
    )
    # Every point has an extra coordinate set to 1, so summing it gives the cluster sizes.
    member_counts, moved_counts = np.zeros(
        (2, len(centroids), centroids.shape[1] + 1), dtype=np.int64
    )
    for segment, index, count, moved in cluster_sums.collect():
        member_counts[segment, index], moved_counts[segment, index] = count, moved
    sizes = member_counts[:, -1]
    means = member_counts[:, :-1] / np.maximum(sizes, 1)[:, None]
    return _Clustering(centroids, sizes, means, moved_counts[:, -1].sum())


def _relocate_empty_clusters(points: DataFrame, clustering: _Clustering) -> np.ndarray:
    """Return the means, moving empty clusters to the points farthest from any non-empty cluster."""
    is_empty = clustering.sizes == 0
    centroids = clustering.means.copy()
    if is_empty.any():
        min_distance = F.array_min(_squared_distances(centroids[~is_empty]))
        farthest_points = (
            points.orderBy(min_distance.desc(), "indices")
            .limit(int(is_empty.sum()))
            .collect()
        )
        centroids[is_empty] = _to_dense_vectors(
            [row["indices"] for row in farthest_points], centroids.shape[1]
        )
    return centroids


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared distance to each centroid from the binary vector encoded by ``indices``."""
    return sum_matrix_rows(
        double_array_literal(1 - 2 * centroids.T),
        "indices",
        double_array_literal((centroids**2).sum(axis=1)),
    )


def _nearest_centroid_index(distances_column: str) -> Column:
    return (
        F.array_position(distances_column, F.array_min(distances_column)).cast("int")
        - 1
    )


def _to_dense_vectors(points: list[list[int]], dimensions: int) -> np.ndarray:
    vectors = np.zeros((len(points), dimensions))
    for vector, indices in zip(vectors, points):
        vector[indices] = 1
    return vectors
