"""Risk scores, tiers and cohorts.

A score is the sum of the coefficients of a beneficiary's distinct risk categories, plus an
adjustment for age and sex. It uses decimal arithmetic, so a score on a threshold is never rounded
into the wrong tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import MONEY, decimal_literal, parse_decimal
from claimloom.functions.text import LIST_SEPARATOR, surrogate_key
from claimloom.operators.joins import lookup_join
from claimloom.parameters import Parameters, TierThresholds
from claimloom.plans.diagnoses import classify_diagnoses
from claimloom.plans.staging import CURRENT_MODEL

RISK_TIERS = ("low", "medium", "high", "very_high")

# Fallback weight for categories without a coefficient.
DEFAULT_COEFFICIENT = 1

# Score adjustments for age (keyed by minimum age) and for sex code '2'.
AGE_ADJUSTMENTS = {85: 0.20, 75: 0.10}
FEMALE_CODE = "2"
FEMALE_ADJUSTMENT = 0.05

# Cohort age bands, keyed by exclusive upper bound. Older and unknown ages fall in the last band.
AGE_BANDS = {
    18: "00-17",
    35: "18-34",
    50: "35-49",
    65: "50-64",
    75: "65-74",
    85: "75-84",
}
LAST_AGE_BAND = "85+"
COHORT_COLUMNS = ("risk_tier", "sex_code", "race_code", "age_band")

TOP_CATEGORIES = 3

SCORE = "decimal(24,12)"


def age_in(year: Column | int) -> Column:
    """Return the age that a staged beneficiary reaches during the given year."""
    return year - F.year("birth_date")


def demographic_adjustment(year: Column | int) -> Column:
    """Return the score adjustment for a staged beneficiary's sex and age in the given year."""
    by_age = (
        F.when(age_in(year) >= age, decimal_literal(value))
        for age, value in AGE_ADJUSTMENTS.items()
    )
    by_sex = F.when(
        F.col("sex_code") == FEMALE_CODE, decimal_literal(FEMALE_ADJUSTMENT)
    )
    return F.coalesce(*by_age, decimal_literal(0)) + F.coalesce(
        by_sex, decimal_literal(0)
    )


def risk_tier(score: Column, thresholds: TierThresholds) -> Column:
    """Map a decimal score to its risk tier. A score on a threshold belongs to the higher tier."""
    low, medium, high, very_high = RISK_TIERS
    return (
        F.when(score < decimal_literal(thresholds.low), low)
        .when(score < decimal_literal(thresholds.medium), medium)
        .when(score < decimal_literal(thresholds.high), high)
        .otherwise(very_high)
    )


def age_band() -> Column:
    """Return the cohort age band of a scored beneficiary."""
    bands = (
        F.when(F.col("age_years") < upper_bound, band)
        for upper_bound, band in AGE_BANDS.items()
    )
    return F.coalesce(*bands, F.lit(LAST_AGE_BAND))


def get_published_coefficients(df: DataFrame) -> DataFrame:
    """Return the max parseable ``hcc_coefficient`` per ``payment_year`` and ``hcc_category``."""
    coefficient = F.max(parse_decimal("hcc_coefficient", MONEY)).alias(
        "hcc_coefficient"
    )
    return df.groupBy("payment_year", "hcc_category").agg(coefficient)


def risk_diagnoses(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return diagnoses with a beneficiary id and an ``hcc_category`` in the current risk model."""
    classified = classify_diagnoses(
        diagnoses, lookup.select("icd9_code", CURRENT_MODEL)
    )
    eligible = classified.filter(
        f"beneficiary_id IS NOT NULL AND {CURRENT_MODEL} != ''"
    )
    return eligible.withColumnRenamed(CURRENT_MODEL, "hcc_category")


def collect_category_sets(diagnoses: DataFrame) -> DataFrame:
    """Collect each beneficiary's distinct, sorted ``categories`` from :func:`risk_diagnoses`.

    The array size is bounded by the crosswalk, regardless of the beneficiary's claim count.
    """
    pairs = diagnoses.select("beneficiary_id", "hcc_category").distinct()
    categories = F.expr("sort_array(collect_list(hcc_category)) AS categories")
    return pairs.groupBy("beneficiary_id").agg(categories)


def count_diagnoses_by_category(diagnoses: DataFrame) -> DataFrame:
    """Count risk diagnoses per ``beneficiary_id`` and ``hcc_category`` as ``diagnosis_rows``."""
    grouped = diagnoses.groupBy("beneficiary_id", "hcc_category")
    return grouped.agg(F.expr("count(*) AS diagnosis_rows"))


def score_beneficiaries(
    beneficiaries: DataFrame,
    counts: DataFrame,
    parameters: Parameters,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Compute the risk score and tier of every staged beneficiary, with or without claims.

    Args:
        beneficiaries: staged beneficiaries.
        counts: the output of :func:`count_diagnoses_by_category`.
        parameters: the as-of date and the tier thresholds.
        coefficients: one ``hcc_coefficient`` per ``hcc_category``. ``DEFAULT_COEFFICIENT`` is
            used for categories without one, or for all categories if this is omitted.
    """
    weight = str(DEFAULT_COEFFICIENT)
    if coefficients is not None:
        weights = coefficients.select(
            "hcc_category", F.col("hcc_coefficient").cast(SCORE)
        )
        counts = lookup_join(
            counts, weights, ["hcc_category"], spread_by=["beneficiary_id"]
        )
        weight = f"coalesce(hcc_coefficient, {weight})"
    ranked_categories = (
        "sort_array(collect_list(struct(-diagnosis_rows, hcc_category))).hcc_category"
    )
    hcc_summary = counts.groupBy("beneficiary_id").agg(
        F.expr("count(*) AS categories"),
        F.expr(f"sum({weight}) AS component"),
        F.expr(f"slice({ranked_categories}, 1, {TOP_CATEGORIES}) AS most_coded"),
    )

    year = parameters.as_of_date.year
    score = "coalesce(component, 0) + adjustment"
    return (
        beneficiaries.withColumns(
            {"age": age_in(year), "adjustment": demographic_adjustment(year)}
        )
        .join(hcc_summary, "beneficiary_id", "left")
        .withColumn("risk_tier", risk_tier(F.expr(score), parameters.tier_thresholds))
        .selectExpr(
            "beneficiary_id",
            "sex_code",
            "race_code",
            "birth_date",
            "age AS age_years",
            "coalesce(categories, 0) AS unique_hcc_count",
            "double(coalesce(component, 0)) AS hcc_component_score",
            "double(adjustment) AS demographic_adjustment",
            f"double({score}) AS total_hcc_score",
            "risk_tier",
            f"concat_ws('{LIST_SEPARATOR}', most_coded) AS top_hccs",
        )
    )


def summarise_cohorts(scores: DataFrame) -> DataFrame:
    """Aggregate beneficiary counts and score statistics by tier, sex, race and age band."""
    score_sum = F.sum(F.col("total_hcc_score").cast(SCORE))
    return (
        scores.withColumn("age_band", age_band())
        .groupBy(*COHORT_COLUMNS)
        .agg(
            F.count("*").alias("beneficiary_count"),
            (score_sum.cast("double") / F.count("*")).alias("avg_total_hcc_score"),
            F.min("total_hcc_score").alias("min_total_hcc_score"),
            F.max("total_hcc_score").alias("max_total_hcc_score"),
        )
        .select(surrogate_key(*COHORT_COLUMNS).alias("cohort_id"), "*")
    )
