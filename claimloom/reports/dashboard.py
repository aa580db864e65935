"""Top-N lists and breakdowns for analysts, queried from the marts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.model import ClaimsModel
from claimloom.reports import examples
from claimloom.reports.examples import LONG_LIST, SHORT_LIST


def top_risk_beneficiaries(
    spark: SparkSession, data_dir: str, *, limit: int = SHORT_LIST
) -> DataFrame:
    """Return the beneficiaries with the highest risk scores, breaking ties by id."""
    return examples.highest_scores(
        ClaimsModel.open(spark, data_dir).patient_risk_scores, limit
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the beneficiaries in each non-empty risk tier, largest first."""
    return examples.tier_sizes(ClaimsModel.open(spark, data_dir).patient_risk_scores)


def top_high_cost_diagnoses(
    spark: SparkSession, data_dir: str, *, limit: int = LONG_LIST
) -> DataFrame:
    """Return the most expensive diagnoses flagged as high-cost, breaking ties by code."""
    return examples.dearest_diagnoses(
        ClaimsModel.open(spark, data_dir).high_cost_conditions, limit
    )


def top_spend_categories(
    spark: SparkSession, data_dir: str, *, limit: int = SHORT_LIST
) -> DataFrame:
    """Return the clinical categories with the highest allocated cost, including 'UNMAPPED'."""
    categories = ClaimsModel.open(spark, data_dir).diagnosis_category_summary
    return examples.dearest_categories(categories, limit)


def leakage_candidates(
    spark: SparkSession, data_dir: str, *, limit: int = LONG_LIST
) -> DataFrame:
    """Return flagged claims for coder review, ordered by claim key for deterministic results."""
    flags = ClaimsModel.open(spark, data_dir).revenue_leakage_flags
    return examples.first_flagged_claims(flags, limit)


def top_risk_cohorts(
    spark: SparkSession, data_dir: str, *, limit: int = LONG_LIST
) -> DataFrame:
    """Return the demographic cohorts with the highest average risk score, regardless of size."""
    return examples.riskiest_cohorts(
        ClaimsModel.open(spark, data_dir).risk_tier_cohorts, limit
    )


def leakage_rate_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim type's leakage rate among claims with diagnoses, highest first."""
    return examples.leakage_rates(
        ClaimsModel.open(spark, data_dir).revenue_leakage_flags
    )
