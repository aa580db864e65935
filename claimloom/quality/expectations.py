"""Define and evaluate the column-level expectations for each dataset."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import ICD9_PATTERN, ICD10_PATTERN
from claimloom.functions.text import compact_binary_key, sorted_array_join
from claimloom.operators.joins import union_all
from claimloom.operators.sieve import with_possible_duplicate
from claimloom.plans.leakage import LEAKAGE_REASONS
from claimloom.plans.risk import RISK_TIERS
from claimloom.sources.tables import create_local_dataframe

_GROUPING_TESTS = ("unique", "accepted_values")


@dataclass(frozen=True)
class Expectation:
    """A data quality test on a single column. Nulls fail only the 'not_null' test.

    Attributes:
        test: 'not_null', 'unique', 'accepted_values', 'pattern' or 'lower_bound'.
        column: the column under test.
        argument: the allowed values, the pattern or the bound.
    """

    test: str
    column: str
    argument: Any = None

    def failure(self) -> str:
        """Return the SQL predicate for row-level failures."""
        match self.test:
            case "not_null":
                return f"{self.column} IS NULL"
            case "unique":
                return "false"
            case "accepted_values":
                return f"{self.column} NOT IN ({', '.join(map(repr, self.argument))})"
            case "pattern":
                return rf"{self.column} NOT RLIKE r'\A(?:{self.argument})\z'"
            case "lower_bound":
                return f"{self.column} < {self.argument}"
        raise ValueError(f"unknown test {self.test}")


def _expect_not_null(*columns: str) -> list[Expectation]:
    return [Expectation("not_null", column) for column in columns]


def _expect_primary_key(column: str) -> list[Expectation]:
    return [*_expect_not_null(column), Expectation("unique", column)]


_ICD10_FORMAT_EXPECTATION = Expectation("pattern", "icd10_code", ICD10_PATTERN)
_CODE_TABLE_EXPECTATIONS = [
    *_expect_primary_key("icd10_code"),
    _ICD10_FORMAT_EXPECTATION,
]
_STAGED_CLAIM_EXPECTATIONS = [
    *_expect_primary_key("claim_pk"),
    *_expect_not_null("beneficiary_id", "claim_id"),
]
_DIAGNOSIS_EXPECTATIONS = _expect_not_null("claim_pk", "diagnosis_code")
_RISK_TIER_EXPECTATIONS = [
    *_expect_not_null("risk_tier"),
    Expectation("accepted_values", "risk_tier", RISK_TIERS),
]

EXPECTATIONS: dict[str, list[Expectation]] = {
    "icd9_to_icd10_gem": _expect_not_null("icd9_code", "icd10_code"),
    "staged_beneficiaries": [
        *_expect_primary_key("beneficiary_pk"),
        *_expect_not_null("beneficiary_id"),
    ],
    "staged_inpatient_claims": _STAGED_CLAIM_EXPECTATIONS,
    "staged_outpatient_claims": _STAGED_CLAIM_EXPECTATIONS,
    "staged_carrier_claims": _STAGED_CLAIM_EXPECTATIONS,
    "staged_icd10_codes": _CODE_TABLE_EXPECTATIONS,
    "staged_ccsr_mappings": _CODE_TABLE_EXPECTATIONS,
    "staged_hcc_mappings": _CODE_TABLE_EXPECTATIONS,
    "staged_hcc_coefficients": _expect_primary_key("hcc_category"),
    "claim_diagnoses": [*_DIAGNOSIS_EXPECTATIONS, *_expect_not_null("icd9_code")],
    "icd9_to_icd10_map": [
        *_expect_primary_key("icd9_code"),
        Expectation("pattern", "icd9_code", ICD9_PATTERN),
        *_expect_not_null("icd10_code"),
        _ICD10_FORMAT_EXPECTATION,
    ],
    "diagnoses_with_ccsr": _DIAGNOSIS_EXPECTATIONS,
    "diagnoses_with_hcc": _DIAGNOSIS_EXPECTATIONS,
    "beneficiary_conditions": _expect_primary_key("beneficiary_id"),
    "claim_cost_by_diagnosis": [
        *_DIAGNOSIS_EXPECTATIONS,
        Expectation("lower_bound", "allocated_claim_cost", -1_000_000),
    ],
    "mapping_coverage_by_claim_type": _expect_primary_key("claim_type"),
    "patient_risk_scores": [
        *_expect_primary_key("beneficiary_id"),
        *_RISK_TIER_EXPECTATIONS,
        Expectation("lower_bound", "total_hcc_score", 0),
    ],
    "high_cost_conditions": [
        *_expect_primary_key("diagnosis_code"),
        *_expect_not_null("is_high_cost"),
    ],
    "diagnosis_category_summary": _expect_primary_key("ccsr_category"),
    "risk_tier_cohorts": [*_expect_primary_key("cohort_id"), *_RISK_TIER_EXPECTATIONS],
    "revenue_leakage_flags": [
        *_expect_primary_key("claim_pk"),
        *_expect_not_null("leakage_reason"),
        Expectation("accepted_values", "leakage_reason", LEAKAGE_REASONS),
    ],
}


def evaluate_expectations(
    datasets: Mapping[str, DataFrame],
    expectations: Mapping[str, Sequence[Expectation]],
    large_materialized: Collection[str] = (),
) -> DataFrame:
    """Evaluate the expectations for any number of datasets in one aggregation.

    A dataset is scanned once per 'unique' or 'accepted_values' test, or once if it has none. Each
    scan projects that test's grouping value and a failure flag per test, so that all scans share
    one schema. Datasets named in ``large_materialized`` get an extra scan for 'unique', so that
    only possible duplicates are shuffled in full. Datasets that refer to the same DataFrame object
    share their scans.

    Returns:
        One row per test: ``dataset``, ``column_name``, ``test``, ``rows_checked``, ``failures``,
        ``values_found`` (for 'accepted_values') and ``lowest_value`` (for 'lower_bound').
        Failures are distinct values for 'unique' and 'accepted_values', otherwise rows.
    """
    tests_by_df: dict[DataFrame, list[Expectation]] = {
        df: [] for df in datasets.values()
    }
    for name, df in datasets.items():
        tests_by_df[df] += [
            exp for exp in expectations[name] if exp not in tests_by_df[df]
        ]
    large_dfs = {df for name, df in datasets.items() if name in large_materialized}
    scans = [
        (df, tests)
        for df in tests_by_df
        for tests in _group_tests_into_scans(tests_by_df[df])
    ]
    slots = range(max(len(tests) for _, tests in scans))
    row_results = union_all(
        _evaluate_scan(df, scan_no, tests, len(slots), df in large_dfs)
        for scan_no, (df, tests) in enumerate(scans)
    )
    binary_value = F.when(F.col("is_listed"), F.col("value").cast("binary"))
    row_results = row_results.withColumn(
        "value", binary_value.otherwise(compact_binary_key(F.col("value")))
    )
    value_stats = row_results.groupBy("value", "scan_no", "is_listed").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(bounded) AS lowest"),
        *(F.expr(f"count_if(fails_{slot}) AS fails_{slot}") for slot in slots),
    )
    totals = value_stats.groupBy("scan_no").agg(
        F.expr("sum(copies) AS rows"),
        F.expr("min(lowest) AS lowest"),
        F.expr("count_if(value IS NOT NULL AND copies > 1) AS repeated_values"),
        F.expr("count_if(fails_0 > 0) AS failing_values"),
        F.expr(
            f"array({', '.join(f'sum(fails_{slot})' for slot in slots)}) AS failing_rows"
        ),
        sorted_array_join(
            F.expr("collect_list(string(value)) FILTER (WHERE is_listed)")
        ).alias("listed"),
    )
    report = create_local_dataframe(
        row_results.sparkSession,
        [
            (scan_no, slot, name, exp.column, exp.test)
            for scan_no, (df, tests) in enumerate(scans)
            for name in datasets
            for slot, exp in enumerate(tests)
            if datasets[name] is df and exp in expectations[name]
        ],
        "scan_no int, slot int, dataset string, column_name string, test string",
    )
    failures = """CASE test
        WHEN 'unique' THEN repeated_values
        WHEN 'accepted_values' THEN failing_values
        ELSE failing_rows[slot]
    END"""
    # The totals have only one row per scan, so they are safe to broadcast.
    return report.join(F.broadcast(totals), "scan_no", "left").selectExpr(
        "dataset",
        "column_name",
        "test",
        "coalesce(rows, 0) AS rows_checked",
        f"coalesce({failures}, 0) AS failures",
        "if(test = 'accepted_values', coalesce(listed, ''), NULL) AS values_found",
        "if(test = 'lower_bound', lowest, NULL) AS lowest_value",
    )


def _group_tests_into_scans(tests: Collection[Expectation]) -> list[list[Expectation]]:
    """Group a dataset's tests into as few scans as possible.

    Each scan has at most one grouping test, which comes first, and at most one lower-bound test.
    """
    grouping_tests = [exp for exp in tests if exp.test in _GROUPING_TESTS]
    bound_tests = [exp for exp in tests if exp.test == "lower_bound"]
    scans = [
        list(filter(None, pair)) for pair in zip_longest(grouping_tests, bound_tests)
    ] or [[]]
    scans[0] += [exp for exp in tests if exp not in (*grouping_tests, *bound_tests)]
    return scans


def _evaluate_scan(
    df: DataFrame,
    scan_no: int,
    tests: Sequence[Expectation],
    num_slots: int,
    allow_rescan: bool,
) -> DataFrame:
    def get_tested_column(*test_types: str) -> str:
        return next((exp.column for exp in tests if exp.test in test_types), "NULL")

    conditions = [exp.failure() for exp in tests] + ["false"] * (num_slots - len(tests))
    row_results = df.selectExpr(
        f"{scan_no} AS scan_no",
        f"{tests[0].test == 'accepted_values'} AS is_listed",
        f"string({get_tested_column(*_GROUPING_TESTS)}) AS value",
        f"double({get_tested_column('lower_bound')}) AS bounded",
        *(f"{condition} AS fails_{slot}" for slot, condition in enumerate(conditions)),
    )
    if not (allow_rescan and tests[0].test == "unique"):
        return row_results
    # Nulls never count as duplicates, so values known to be unique can be nulled before the shuffle.
    flagged = with_possible_duplicate(row_results, "value", "may_repeat")
    return flagged.withColumn("value", F.expr("if(may_repeat, value, NULL)")).drop(
        "may_repeat"
    )
