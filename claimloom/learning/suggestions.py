"""Suggest risk categories that a beneficiary likely has but that are not yet coded on a claim."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import service_year
from claimloom.functions.numbers import total
from claimloom.operators.item_sets import count_co_occurrences, count_item_support
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import top_n_per_group
from claimloom.plans.model import ClaimsModel
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

logger = logging.getLogger(__name__)

SUGGESTION_QUALITY = "models/suggestion_quality"

# Pseudocount that shrinks a rare category's co-occurrence rates toward the population prevalence.
_SMOOTHING = 10
_HIGH_PRECISION_DECIMAL = "decimal(28,24)"


def suggest_uncoded_hccs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    known_until: int = 2009,
    per_beneficiary: int = 3,
) -> DataFrame:
    """Suggest uncoded HCC categories for each beneficiary based on category co-occurrence.

    A category's ``score`` is its mean co-occurrence rate with the beneficiary's known categories.
    Only diagnoses up to the year ``known_until`` are used. The number of suggestions coded in the
    following year is written to ``models/suggestion_quality``, along with the hit count of a
    baseline that suggests the most common categories.
    """
    diagnoses = ClaimsModel.open(spark, data_dir).risk_diagnoses
    year = F.col("year")

    def collect_categories(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("hcc_category"))))

    category_sets = materialize(
        diagnoses.select("beneficiary_id", "hcc_category", service_year().alias("year"))
        .distinct()
        .groupBy("beneficiary_id")
        .agg(
            collect_categories(year <= known_until).alias("known"),
            collect_categories(year == known_until + 1).alias("later"),
        )
        .filter(F.size("known") > 0)
    )
    recommendations = _recommend_categories(category_sets, per_beneficiary)
    suggestions = lookup_join(
        category_sets, recommendations, ["known"], spread_by=["beneficiary_id"]
    )

    store = TableStore(spark, output_dir)
    quality = store.replace(
        SUGGESTION_QUALITY,
        suggestions.agg(
            F.count("*").alias("beneficiaries"),
            _count_hits(F.col("best.name")).alias("model_hits"),
            _count_hits(F.col("most_common")).alias("most_common_hits"),
        ),
    )
    store.commit()
    logger.info(
        "suggestions coded in %d: %s", known_until + 1, quality.first().asDict()
    )
    return suggestions.select(
        "beneficiary_id", F.posexplode("best").alias("index", "pick")
    ).select(
        "beneficiary_id",
        (F.col("index") + 1).alias("suggestion_rank"),
        F.col("pick.name").alias("hcc_category"),
        "pick.score",
    )


def _recommend_categories(category_sets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``best`` and ``most_common`` categories missing from each distinct ``known`` set.

    A category that never co-occurs with any member of a set is scored on prevalence alone, so the
    only candidates are the co-occurring categories and the most common missing ones.
    """
    population, max_set_size = category_sets.agg(
        F.count("*"), F.max(F.size("known"))
    ).first()
    support = materialize(count_item_support(category_sets, "known"))
    pair_counts = materialize(count_co_occurrences(category_sets, "known"))
    co_occurrences = pair_counts.unionByName(pair_counts.toDF("other", "item", "sets"))
    top_items = support.orderBy(F.desc("holders"), "item").limit(
        (max_set_size or 0) + top_n
    )
    items_by_support = top_items.selectExpr(
        "sort_array(collect_list(struct(-holders, item))).item"
    ).scalar()
    most_common_missing = F.slice(
        F.array_except(items_by_support, "known"), 1, top_n
    ).alias("most_common")
    set_id = F.monotonically_increasing_id().alias("set_id")
    distinct_sets = materialize(
        category_sets.select("known")
        .distinct()
        .select("known", most_common_missing, set_id)
    )

    known_items = distinct_sets.selectExpr(
        "set_id", "size(known) AS size", "explode(known) AS item"
    )
    known_items = lookup_join(known_items, support, ["item"], spread_by=["set_id"])
    known_items = known_items.withColumn(
        "trust", 1 / ((F.col("holders") + _SMOOTHING) * F.col("size"))
    )
    # Decimal sums are independent of row order, so tied scores stay exactly equal.
    set_weights = known_items.groupBy("set_id").agg(
        F.sum(F.col("trust").cast(_HIGH_PRECISION_DECIMAL)).alias("trust")
    )
    item_pairs = lookup_join(
        known_items, co_occurrences, ["item"], spread_by=["set_id"], how="inner"
    )
    candidates = (
        item_pairs.select(
            "set_id",
            "other",
            (F.col("sets") * F.col("trust"))
            .cast(_HIGH_PRECISION_DECIMAL)
            .alias("share"),
        )
        .union(distinct_sets.selectExpr("set_id", "explode(most_common)", "0"))
        .groupBy("set_id", "other")
        .agg(total("share").alias("share"))
        .join(
            known_items.selectExpr("set_id", "item AS other"),
            ["set_id", "other"],
            "left_anti",
        )
    )
    other_support = support.toDF("other", "holders")
    candidates_with_support = lookup_join(
        candidates, other_support, ["other"], spread_by=["set_id"]
    )
    prior = F.col("holders") * _SMOOTHING / max(population, 1)
    score = F.col("share") + F.col("trust") * prior
    scored = candidates_with_support.join(set_weights, "set_id").withColumn(
        "score", score
    )
    ranked = top_n_per_group(
        scored, ["set_id"], [F.desc("score"), "other"], top_n, "place"
    )
    best = F.expr(
        "sort_array(collect_list(struct(place, other AS name, score))) AS best"
    )
    recommendations = distinct_sets.join(ranked.groupBy("set_id").agg(best), "set_id")
    return materialize(recommendations.drop("set_id"))


def _count_hits(suggestions: Column) -> Column:
    return total(F.array_size(F.array_intersect(suggestions, "later")))
