"""Jobs that build a single mart from stored upstream layers if current, or else from raw tables.

Each job overwrites ``marts/<name>``, writes the mart's test report to ``tests/<name>``, commits
both atomically, and returns the stored mart. Parameters and coefficients default to those saved in
the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.warehouse import Warehouse
from claimloom.parameters import Parameters
from claimloom.quality.suite import run_and_record_tests
from claimloom.sources.store import TableStore


def patient_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Compute each enrolled beneficiary's risk score and tier from their HCCs, age and sex.

    Each HCC counts once, regardless of how often it was coded. Its weight is 1.0 unless overridden
    by ``coefficients`` (``hcc_category``, ``hcc_coefficient``) or the payment year parameter.
    ``top_hccs`` lists the three most frequently coded HCCs.
    """
    return _publish_marts(
        spark, data_dir, output_dir, ["patient_risk_scores"], parameters, coefficients
    )


def high_cost_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Rank diagnoses by allocated cost and flag those at or above the high-cost percentile.

    Diagnoses are grouped by ICD-10 code, falling back to the billed code if unmapped.
    """
    return _publish_marts(
        spark, data_dir, output_dir, ["high_cost_conditions"], parameters
    )


def diagnosis_category_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate diagnoses, patients, claims and cost by clinical category.

    Diagnoses without a category are reported as 'UNMAPPED', so the mart accounts for all cost.
    """
    return _publish_marts(spark, data_dir, output_dir, ["diagnosis_category_summary"])


def risk_tier_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Summarise risk scores by cohort: tier, sex, race and age band.

    Cohorts are derived from the stored risk score mart, which is rebuilt first for consistency.
    """
    marts = ["patient_risk_scores", "risk_tier_cohorts"]
    return _publish_marts(spark, data_dir, output_dir, marts, parameters, coefficients)


def revenue_leakage_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag claims with no HCC whose beneficiary has HCCs on other claims.

    These claims may be under-coded, which lowers risk-adjusted payment. The result has one row per
    claim with a diagnosis, listing its missing HCCs and the reason it was or wasn't flagged.
    """
    return _publish_marts(spark, data_dir, output_dir, ["revenue_leakage_flags"])


def _publish_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    marts: list[str],
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    store = TableStore(spark, output_dir)
    warehouse = Warehouse(store, TableStore(spark, data_dir), parameters, coefficients)
    warehouse.reuse_layer("staging")
    warehouse.reuse_layer("intermediate")
    mart_dfs = [warehouse.build(mart) for mart in marts]
    run_and_record_tests(store, marts[-1], warehouse.model, marts)
    store.commit()
    return mart_dfs[-1]
