"""Test marts on a small synthetic claims dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.jobs import marts
from claimloom.parameters import Parameters, TierThresholds
from claimloom.plans.model import ClaimsModel
from claimloom.quality.checks import check_cost_reconciliation
from claimloom.sources.tables import create_local_dataframe
from tests.support.compare import index_by_key
from tests.support.folders import write_tables
from tests.support.made_up import make_claim, make_code_tables


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = make_code_tables({"100": "2", "200": "10", "300": None, "400": ""}) | {
        "beneficiary_summary": [
            {
                "desynpuf_id": "old",
                "bene_birth_dt": "19251231",
                "bene_sex_ident_cd": "2",
            },
            {
                "desynpuf_id": "ageless",
                "bene_birth_dt": "UNKNOWN",
                "bene_sex_ident_cd": "1",
            },
        ],
        "claims_inpatient": [
            make_claim("old", "stay", "20090101", "200", clm_pmt_amt="999"),
            make_claim(
                "old", "stay", "20090102", "100", "100", "9.9", clm_pmt_amt="99.50"
            ),
            make_claim("old", "uncoded", "20090301", " ", clm_pmt_amt="10"),
        ],
        "claims_outpatient": [
            make_claim("old", "visit", "20080101", "300", clm_pmt_amt="20")
        ],
        "claims_carrier": [
            make_claim("old", "late", "20101231", "200"),
            make_claim("old", "unscored", "20100101", "400"),
            make_claim("old", "untranslated", "20100101", "999"),
            make_claim("stranger", "healthy", "20100101", "300"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("example"), tables)


@pytest.fixture
def model(spark, example_dir):
    return ClaimsModel.read(spark, example_dir)


def test_risk_score_sums_distinct_hccs_and_demographic_factors(model):
    columns = (
        "beneficiary_id",
        "age_years",
        "total_hcc_score",
        "risk_tier",
        "top_hccs",
    )
    assert set(model.patient_risk_scores.select(*columns).collect()) == {
        ("old", 85, 2.25, "high", "2, 10"),
        ("ageless", None, 0.0, "low", ""),
    }


def test_null_age_defaults_to_oldest_cohort(model):
    assert [cohort.age_band for cohort in model.risk_tier_cohorts.collect()] == [
        "85+",
        "85+",
    ]


def test_latest_claim_version_cost_is_allocated_per_code_occurrence(model):
    columns = (
        "diagnosis_code",
        "total_allocated_cost",
        "claims",
        "cost_rank",
        "is_high_cost",
    )
    assert set(
        model.high_cost_conditions.filter("cost_rank < 4").select(*columns).collect()
    ) == {
        ("A100", Decimal("66.666666"), 1, 1, True),
        ("9.9", Decimal("33.333333"), 1, 2, False),
        ("A300", Decimal(20), 2, 3, False),
    }


def test_every_claim_with_diagnoses_has_leakage_reason(model):
    columns = ("claim_id", "leakage_reason", "missing_hcc_categories")
    assert set(model.revenue_leakage_flags.select(*columns).collect()) == {
        ("stay", "hcc_captured", "10"),
        ("late", "hcc_captured", "2"),
        ("unscored", "hcc_captured", "10, 2"),
        ("visit", "missing_hcc_vs_history", "10, 2"),
        ("untranslated", "no_icd10_mapping", "10, 2"),
        ("healthy", "review_needed", ""),
    }


def test_risk_score_uses_custom_parameters_and_coefficients(spark, example_dir):
    # The score is 0.1 + 1.0 + 0.1 + 0.05, which is exactly the highest tier threshold.
    parameters = Parameters(TierThresholds(0.1, 0.2, 1.25), as_of_date=date(2009, 1, 1))
    coefficients_df = create_local_dataframe(
        spark, [("2", 0.1)], "hcc_category string, hcc_coefficient double"
    )
    scores_df = marts.patient_risk_scores(
        spark, example_dir, parameters=parameters, coefficients=coefficients_df
    )
    row = index_by_key(scores_df, "beneficiary_id")["old"]
    assert (row["age_years"], row["total_hcc_score"], row["risk_tier"]) == (
        84,
        1.25,
        "very_high",
    )


def test_high_cost_percentile_is_configurable(spark, example_dir):
    model = ClaimsModel.read(spark, example_dir, Parameters(high_cost_percentile=0.6))
    high_cost_df = model.high_cost_conditions.filter("is_high_cost")
    assert [row.high_cost_cutoff for row in high_cost_df.collect()] == [20.0] * 3


@pytest.mark.parametrize(("tolerance", "passed"), [(0.05, False), (0.08, True)])
def test_paid_claim_without_diagnoses_causes_reconciliation_difference(
    spark, example_dir, tolerance, passed
):
    parameters = Parameters(reconciliation_tolerance=tolerance)
    result = check_cost_reconciliation(
        spark, example_dir, parameters=parameters
    ).first()
    assert (result.absolute_diff, result.passed) == (Decimal("10.000001"), passed)


def test_invalid_parameters_are_rejected():
    with pytest.raises(ValueError, match="must not decrease"):
        TierThresholds(2, 1, 3)
    with pytest.raises(ValueError, match="percentile"):
        Parameters(high_cost_percentile=90)
