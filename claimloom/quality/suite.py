"""Run the warehouse's data quality tests as one report. Failures never modify the data."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from claimloom.operators.joins import union_all
from claimloom.plans.model import LAYERS, ClaimsModel
from claimloom.quality import reconciliation
from claimloom.quality.expectations import EXPECTATIONS, evaluate_expectations
from claimloom.sources.store import TableStore

logger = logging.getLogger(__name__)

# Cross-dataset tests, keyed by the dataset they are reported under. Each value is
# (test name, comparison function, SQL predicate that matches failing rows).
_CROSS_DATASET_TESTS = {
    "claim_cost_by_diagnosis": (
        "cost_reconciliation",
        reconciliation.reconcile_cost,
        "NOT passed",
    ),
    "diagnoses_with_hcc": (
        "orphan_beneficiaries",
        reconciliation.orphan_beneficiaries,
        "true",
    ),
    "claim_diagnoses": (
        "claim_count_growth",
        reconciliation.compare_claim_counts,
        "NOT passed",
    ),
}

# Tested datasets by layer. The ICD-9 to ICD-10 translation table is tested in its raw form.
TESTED_LAYERS = {"raw": ("icd9_to_icd10_gem",), **LAYERS}


def get_tested_datasets(layers: Iterable[str]) -> list[str]:
    """Return the names of the tested datasets in the given layers."""
    if unknown := set(layers) - set(TESTED_LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown)}; choose from {list(TESTED_LAYERS)}"
        )
    return [dataset for layer in layers for dataset in TESTED_LAYERS[layer]]


def run_tests(model: ClaimsModel, datasets: Sequence[str]) -> DataFrame:
    """Run all data quality tests for the given datasets.

    Returns:
        A DataFrame with ``dataset``, ``column_name``, ``test``, ``rows_checked``, ``failures`` and
        ``passed``. Cross-dataset tests have an empty ``column_name`` and a null ``rows_checked``.
    """
    columns = ("dataset", "column_name", "test", "rows_checked", "failures")
    tables = {
        name: model.table_behind(df) for name, df in model.datasets(datasets).items()
    }
    expectation_results = evaluate_expectations(
        tables, EXPECTATIONS, model.stored_claim_datasets()
    )
    results = [expectation_results.select(*columns)]
    for dataset, (test_name, compare, is_failure) in _CROSS_DATASET_TESTS.items():
        if dataset in datasets:
            exprs = (
                f"'{dataset}'",
                "''",
                f"'{test_name}'",
                "NULL",
                f"count_if({is_failure})",
            )
            results.append(compare(model).selectExpr(*exprs).toDF(*columns))
    return union_all(results).selectExpr("*", "failures = 0 AS passed")


def run_and_record_tests(
    store: TableStore, name: str, model: ClaimsModel, datasets: Sequence[str]
) -> list[Row]:
    """Run the tests, write the report to ``tests/<name>``, then log and return its rows."""
    report = store.replace(f"tests/{name}", run_tests(model, datasets)).collect()
    for result in report:
        level = logging.INFO if result.passed else logging.WARNING
        target = f"{result.dataset}.{result.column_name}".rstrip(".")
        logger.log(level, "%s on %s: %d failures", result.test, target, result.failures)
    return report


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in the report passed."""
    return report.filter("NOT passed").isEmpty()
