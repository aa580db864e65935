"""Staging and intermediate datasets, read from a data directory or computed from its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.model import ClaimsModel


def staged_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one enrolment record per beneficiary id, with typed columns followed by raw ones.

    Ids are compared exactly; null and empty are distinct ids. Deduplication keeps the greatest raw
    death date string, so a reported death is never lost. Unparseable dates become null.
    """
    return ClaimsModel.open(spark, data_dir).staged_beneficiaries


def staged_inpatient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each inpatient claim, with typed columns followed by raw ones.

    Rows are deduplicated by beneficiary and claim id, keeping the latest end date; other segments
    are dropped. The payment is rounded to whole units, or null if it cannot be parsed.
    """
    return ClaimsModel.open(
        spark, data_dir, claim_types=["inpatient"]
    ).staged_inpatient_claims


def staged_outpatient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outpatient claims, deduplicated and typed in the same way as inpatient claims."""
    return ClaimsModel.open(
        spark, data_dir, claim_types=["outpatient"]
    ).staged_outpatient_claims


def staged_carrier_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each physician claim. These have no segments or payments."""
    return ClaimsModel.open(
        spark, data_dir, claim_types=["carrier"]
    ).staged_carrier_claims


def staged_icd10_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description per ICD-10 code, keeping malformed codes for data tests to count."""
    return ClaimsModel.open(spark, data_dir).staged_icd10_codes


def staged_ccsr_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of clinical categories per ICD-10 code, so lookup joins never fan out."""
    return ClaimsModel.open(spark, data_dir).staged_ccsr_mappings


def staged_hcc_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well-formed ICD-10 code, with risk categories for seven payment models."""
    return ClaimsModel.open(spark, data_dir).staged_hcc_mappings


def staged_hcc_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's risk categories with unset coefficients (scored as 1.0)."""
    return ClaimsModel.open(spark, data_dir).staged_hcc_coefficients


def claim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged claim and non-blank diagnosis column, across all claim types.

    ``diagnosis_code`` is the trimmed, upper-cased value; ``icd9_code`` keeps only its letters and
    digits. A code billed twice produces two rows, and a claim without codes produces none.
    """
    return ClaimsModel.open(spark, data_dir).claim_diagnoses


def icd9_to_icd10_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best ICD-10 code for each ICD-9 code, preferring exact and simple mappings."""
    return ClaimsModel.open(spark, data_dir).icd9_to_icd10_map


def diagnoses_with_ccsr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim diagnosis with its ICD-10 code and clinical categories, where mapped."""
    return ClaimsModel.open(spark, data_dir).diagnoses_with_ccsr


def diagnoses_with_hcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim diagnosis with its ICD-10 code, clinical categories and risk categories.

    ``has_hcc_match`` is true if the code is in the crosswalk, even if a model doesn't score it.
    """
    return ClaimsModel.open(spark, data_dir).diagnoses_with_hcc


def beneficiary_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, match rates and sorted category lists for each beneficiary id on claims."""
    return ClaimsModel.open(spark, data_dir).beneficiary_conditions


def claim_cost_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim diagnosis with an equal share of the claim's payment, to six decimals.

    The allocated cost is null when the payment is null, as on all physician claims.
    """
    return ClaimsModel.open(spark, data_dir).claim_cost_by_diagnosis


def mapping_coverage_by_claim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICD-10, CCSR and HCC mapping coverage of diagnoses by claim type."""
    return ClaimsModel.open(spark, data_dir).mapping_coverage_by_claim_type.orderBy(
        "claim_type"
    )
