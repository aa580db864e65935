"""Data quality tests on a directory's published datasets or on those built from its raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.parameters import Parameters
from claimloom.plans.model import ClaimsModel
from claimloom.quality import reconciliation
from claimloom.quality.expectations import (
    EXPECTATIONS,
    Expectation,
    evaluate_expectations,
)
from claimloom.quality.suite import (
    TESTED_LAYERS,
    all_passed,
    get_tested_datasets,
    run_tests,
)
from claimloom.session import run_concurrently
from claimloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    layers: Sequence[str] = tuple(TESTED_LAYERS),
    parameters: Parameters | None = None,
) -> DataFrame:
    """Run all data tests for the selected layers and report both passes and failures.

    The layers are 'raw', 'staging', 'intermediate' and 'marts'. The overall result is logged, and
    can be derived from the report with :func:`~claimloom.quality.suite.all_passed`.
    """
    datasets = get_tested_datasets(layers)
    model = ClaimsModel.open(spark, data_dir, parameters)
    if {"intermediate", "marts"} & set(layers):
        model = _materialize_staged_claims(model)
    report = materialize(run_tests(model, datasets).drop("rows_checked"))
    logger.info("data tests %s", "passed" if all_passed(report) else "failed")
    return report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column. Empty strings don't count as null."""
    return _run_check(
        _materialize_staged_claims(ClaimsModel.open(spark, data_dir)), "not_null"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated values in each key column.

    Surrogate keys can fail on dirty input, because null and empty ids produce the same hash.
    """
    return _run_check(
        _materialize_staged_claims(ClaimsModel.open(spark, data_dir)), "unique"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown risk tiers and leakage reasons in the marts, and list the values found."""
    model = ClaimsModel.open(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: model.keep("patient_risk_scores"),
            lambda: model.revenue_leakage_flags,
        ],
    )
    return _run_check(model, "accepted_values", "values_found")


def check_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed ICD-9 and ICD-10 codes remaining after staging and translation."""
    return _run_check(ClaimsModel.open(spark, data_dir), "pattern")


def check_lower_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count costs and risk scores below their lower bounds, and report the minimum of each."""
    return _run_check(ClaimsModel.open(spark, data_dir), "lower_bound", "lowest_value")


def check_cost_reconciliation(
    spark: SparkSession, data_dir: str, *, parameters: Parameters | None = None
) -> DataFrame:
    """Check that the share of staged payments left unallocated is within tolerance.

    Paid claims without a diagnosis go unallocated; ``payment_bridge`` breaks down the difference.
    """
    return reconciliation.reconcile_cost(ClaimsModel.open(spark, data_dir, parameters))


def check_orphan_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the beneficiary ids that have diagnoses but no enrolment, and so no risk score.

    The check passes if the result is empty.
    """
    return reconciliation.orphan_beneficiaries(ClaimsModel.open(spark, data_dir))


def check_claim_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the claim count in the diagnosis rows doesn't exceed the staged claim count."""
    return reconciliation.compare_claim_counts(ClaimsModel.open(spark, data_dir))


def _get_expectations(test_type: str) -> dict[str, list[Expectation]]:
    """Return the expectations of one test type by dataset, omitting datasets that have none."""
    matching = {
        dataset: [
            expectation for expectation in expectations if expectation.test == test_type
        ]
        for dataset, expectations in EXPECTATIONS.items()
    }
    return {
        dataset: expectations
        for dataset, expectations in matching.items()
        if expectations
    }


def _run_check(model: ClaimsModel, test_type: str, *detail_columns: str) -> DataFrame:
    expectations = _get_expectations(test_type)
    report = evaluate_expectations(
        model.datasets(expectations), expectations, model.stored_claim_datasets()
    )
    return report.select(
        "dataset", "column_name", "rows_checked", "failures", *detail_columns
    )


def _materialize_staged_claims(model: ClaimsModel) -> ClaimsModel:
    """Materialize the staged claims and other intermediates shared by the datasets under test."""
    return (
        model.keep("staged_claims", "code_lookup")
        .keep("core_facts")
        .keep("code_totals")
    )
