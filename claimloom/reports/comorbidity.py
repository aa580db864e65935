"""Comorbidity reports: co-occurring risk categories and beneficiaries with similar diagnoses."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.numbers import safe_divide
from claimloom.functions.text import sorted_array_join
from claimloom.operators.item_sets import count_co_occurrences, count_item_support
from claimloom.operators.joins import lookup_join
from claimloom.operators.similarity import BAND_WIDTH, find_similar_sets
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import collect_category_sets
from claimloom.session import get_shuffle_partitions
from claimloom.sources.scratch import materialize


def hcc_comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of risk categories that co-occur in beneficiaries, with their lift.

    A lift of 2 means the pair occurs twice as often as expected if the two were independent.
    """
    sets = _load_category_sets(spark, data_dir)
    counts = materialize(count_item_support(sets, "categories"))
    pairs = count_co_occurrences(sets, "categories").toDF("hcc_a", "hcc_b", "both")
    for side, other_side in ("ab", "ba"):
        side_counts = counts.toDF(f"hcc_{side}", f"beneficiaries_{side}")
        pairs = lookup_join(
            pairs, side_counts, [f"hcc_{side}"], spread_by=[f"hcc_{other_side}"]
        )
    return pairs.selectExpr(
        "hcc_a",
        "hcc_b",
        "both AS beneficiaries_both",
        "beneficiaries_a",
        "beneficiaries_b",
        f"double(both) * {sets.count()} / (double(beneficiaries_a) * beneficiaries_b) AS lift",
    )


def frequent_hcc_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_beneficiaries: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of risk categories with FP-growth.

    Support is relative to the number of beneficiaries with at least one category.
    """
    sets = _load_category_sets(spark, data_dir)
    population = sets.count()
    min_count = max(
        math.ceil(Fraction(str(min_support)) * population), min_beneficiaries, 1
    )
    # Subtract 0.5 from the count so floating-point error can't shift the threshold.
    support = min((min_count - 0.5) / max(population, 1), 1.0)
    partitions = get_shuffle_partitions(spark)
    model = FPGrowth(
        itemsCol="categories", minSupport=support, numPartitions=partitions
    ).fit(sets)
    return model.freqItemsets.filter(F.col("freq") >= min_count).select(
        sorted_array_join("items").alias("hcc_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("beneficiaries"),
        safe_divide("freq", F.lit(population)).alias("support"),
    )


def similar_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.8,
    min_codes: int = 10,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return beneficiary pairs with near-identical diagnosis codes, such as duplicate enrolments.

    Similarity is the exact Jaccard index of the two code sets. Beneficiaries with fewer than
    ``min_codes`` codes are excluded because they match by chance. Identical sets are always found;
    see :func:`~claimloom.operators.similarity.find_similar_sets` for the small false negative rate
    on other pairs, and for ``band_width``.
    """
    diagnoses = ClaimsModel.open(spark, data_dir).claim_diagnoses
    codes = diagnoses.select("beneficiary_id", "icd9_code").filter(
        "beneficiary_id IS NOT NULL AND icd9_code != ''"
    )
    pairs = find_similar_sets(codes, min_similarity, min_codes, band_width)
    return pairs.toDF("beneficiary_a", "beneficiary_b", "shared_codes", "similarity")


def _load_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = collect_category_sets(ClaimsModel.open(spark, data_dir).risk_diagnoses)
    return materialize(sets.select("categories"))
