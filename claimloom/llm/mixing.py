"""Mixing sources to target weights by capped water-filling.

:func:`plan_mix` computes how much to sample from each source and :func:`mix_documents` applies the
plan. The plan has one row per source, and a document's copy count depends only on that row and a
hash of its id. As a result, no text is sorted and a dominant source does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.corpus import text_or_empty, word_count
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import with_row_index
from claimloom.sources.scratch import materialize

# Each source's documents are hashed into this many buckets, and its final partial epoch samples
# whole buckets. Buckets are sampled in groups; only the group that crosses the quota is split.
NUM_HASH_BUCKETS = 2**16
_BUCKETS_PER_GROUP = 2**8


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``source`` and ``size`` in words.

    Rows with a null id are dropped, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return materialize(
        valid_docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    total_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute each source's target size and sample the documents for its partial epoch.

    Null is treated as a regular source. Sources with size 0 or without a positive, finite weight
    get a target of 0. If the caps sum to less than the requested size, all remaining sources get
    their cap. Documents are never split, so a source with very few documents may miss its target by
    a fraction of a document.

    Args:
        sizes: rows of ``doc_id``, ``source`` and ``size``, e.g. from :func:`count_document_words`.
        weights: rows of ``source`` and ``weight``. Weights for the same source are summed.
        total_share: size of the mix, as a multiple of the total input size.
        max_epochs: cap on a source's target, as a multiple of its size.
        seed: hash seed for sampling the partial epochs.

    Returns:
        A materialized plan for :func:`count_copies`, with ``source_size`` and ``target`` by source.
    """
    buckets = materialize(
        sizes.filter(F.col("doc_id").isNotNull())
        .groupBy(_source_key(), _hash_bucket(F.col("doc_id"), F.lit(seed)).alias("lot"))
        .agg(F.sum(F.coalesce("size", F.lit(0))).alias("size"))
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_target_per_weight(sources, cap, total_share)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    targets = sources.select(
        "key", "source_size", target.alias("target"), epochs.alias("epochs")
    )

    quotas = targets.selectExpr("key", "target - epochs * source_size AS quota")
    candidates_by_source = _build_candidate_ranges(buckets, quotas).groupBy("key")
    sampled_ranges = candidates_by_source.applyInArrow(
        _sample_bucket_ranges, "key struct<source string>, borders array<int>"
    )
    return materialize(
        targets.join(sampled_ranges, "key").withColumn("seed", F.lit(seed))
    )


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct with ``source_size``, ``target`` and ``copies`` in the mix.

    Rows with the same id and source all count towards the source size and get the same copy count.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        _source_key(), F.struct("*").alias("row")
    )
    rows_with_plan = lookup_join(
        rows, plan, ["key"], spread_by=["row.doc_id"], how="inner"
    )
    bucket = _hash_bucket(F.col("row.doc_id"), F.col("seed"))
    boundaries_crossed = F.size(
        F.filter("borders", lambda boundary: boundary <= bucket)
    )
    copies = F.col("epochs") + boundaries_crossed % 2
    return rows_with_plan.select("row", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as many times as the plan specifies, preserving all columns."""
    copy = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return count_copies(docs, plan).select("row", copy).select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _hash_bucket(doc_id: Column, seed: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id.cast("long"), seed), F.lit(NUM_HASH_BUCKETS)).cast(
        "int"
    )


def _solve_target_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Solve for the target size per unit of weight for sources that stay below their caps.

    Each iteration clamps the sources that have reached their caps and redistributes the remainder.
    The water level never decreases, so the loop converges once no additional source is capped.
    """
    water_level, n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * water_level >= cap
        totals = sources.agg(
            F.count_if(is_capped).alias("clamped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("granted"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.clamped == n_capped or not totals.open_weight:
            return water_level
        n_capped = totals.clamped
        water_level = max(
            water_level,
            (total_share * totals.size - totals.granted) / totals.open_weight,
        )


def _build_candidate_ranges(buckets: DataFrame, quotas: DataFrame) -> DataFrame:
    """Build the candidate bucket ranges for filling each source's quota.

    Each range spans ``width`` buckets starting at ``lot``. A source has fewer than 512 ranges.
    """
    buckets_with_group = buckets.withColumn(
        "bundle", F.col("lot") - F.col("lot") % _BUCKETS_PER_GROUP
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("key").orderBy("bundle"))
    groups = materialize(
        buckets_with_group.groupBy("key", "bundle")
        .agg(F.sum("size").alias("size"))
        .join(quotas, "key")
        .withColumn("so_far", cumulative_size)
        .withColumn("is_opened", F.expr("so_far - size <= quota AND quota < so_far"))
    )
    cutoff_buckets = buckets_with_group.join(
        groups.filter("is_opened").drop("size"), ["key", "bundle"]
    )
    return cutoff_buckets.selectExpr("key", "quota", "size", "lot", "1 AS width").union(
        groups.filter("NOT is_opened").selectExpr(
            "key", "quota", "size", "bundle", str(_BUCKETS_PER_GROUP)
        )
    )


def _sample_bucket_ranges(offers: pa.Table) -> pa.Table:
    """Sample one source's bucket ranges and return their start and end boundaries as ``borders``.

    Candidates that fit the remaining quota are selected greedily in hash order. The smallest
    unselected candidate is then appended, or selected first, if that gets closer to the quota.
    """
    quota = offers["quota"][0].as_py()
    sorted_candidates = offers.sort_by("lot").to_pylist() if quota > 0 else []

    def select_greedily(
        candidates: list[dict], remaining_quota: float
    ) -> Iterator[dict]:
        for row in candidates:
            if row["size"] <= remaining_quota:
                remaining_quota -= row["size"]
                yield row

    selected = list(select_greedily(sorted_candidates, quota))
    if unselected_starts := {row["lot"] for row in sorted_candidates} - {
        row["lot"] for row in selected
    }:
        smallest = min(
            (row for row in sorted_candidates if row["lot"] in unselected_starts),
            key=itemgetter("size"),
        )
        options = (
            selected,
            [*selected, smallest],
            [smallest, *select_greedily(selected, quota - smallest["size"])],
        )
        selected = min(
            options, key=lambda option: abs(quota - sum(row["size"] for row in option))
        )
    boundaries = {row["lot"] for row in selected} ^ {
        row["lot"] + row["width"] for row in selected
    }
    boundary_array = pa.array([sorted(boundaries)], pa.list_(pa.int32()))
    return pa.table({"key": offers["key"][:1], "borders": boundary_array})
