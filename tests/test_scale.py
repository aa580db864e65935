"""Test that query plans suit large, skewed input and that non-broadcast paths return the same rows."""

import pytest

from claimloom.cli import find_jobs
from claimloom.plans.model import ClaimsModel
from tests.support.compare import assert_same_rows
from tests.support.folders import sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.splitlines()

    return explain


def find_shuffle_steps(plan, column):
    return [
        index
        for index, line in enumerate(plan)
        if f"hashpartitioning({column}#" in line
    ]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "diagnoses_with_hcc",
        "high_cost_conditions",
        "revenue_leakage_flags",
        "leakage_against_prior_history",
        "cost_by_risk_tier",
        "claims_outside_lifetime",
    ],
)
def test_results_match_sql_without_broadcast_joins(spark, dirty_dir, name):
    assert_same_rows(
        find_jobs()[name](spark, dirty_dir), sql(dirty_dir, f"SELECT * FROM {name}")
    )


def test_claim_deduplication_partially_aggregates_before_single_shuffle(
    spark, dirty_dir, plan_of
):
    plan = plan_of(ClaimsModel.read(spark, dirty_dir).diagnoses_with_hcc)
    (shuffle_index,) = find_shuffle_steps(plan, "clm_id")
    assert "partial_max" in plan[shuffle_index + 1]
    assert not any("Exchange" in line for line in plan[:shuffle_index])


def test_distinct_claim_count_does_not_shuffle_diagnosis_rows(
    spark, dirty_dir, plan_of
):
    plan = plan_of(ClaimsModel.read(spark, dirty_dir).diagnosis_category_summary)
    assert len(find_shuffle_steps(plan, "claim_pk")) == 1
    assert not find_shuffle_steps(plan, "claim_id")


def test_orphan_check_applies_semi_join_before_claim_shuffle(spark, dirty_dir, plan_of):
    plan = plan_of(find_jobs()["check_orphan_beneficiaries"](spark, dirty_dir))
    (shuffle_index,) = find_shuffle_steps(plan, "clm_id")
    assert any("LeftSemi" in line for line in plan[shuffle_index:])


def test_unused_code_tables_are_not_read(spark, dirty_dir):
    files = " ".join(
        ClaimsModel.read(spark, dirty_dir).patient_risk_scores.inputFiles()
    )
    assert "hcc_crosswalk" in files
    assert "ccs_mappings" not in files


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_uses_salted_sort_merge_join(spark, dirty_dir, plan_of):
    plan = plan_of(ClaimsModel.read(spark, dirty_dir).diagnoses_with_ccsr)
    assert any(
        "SortMergeJoin [icd9_code#" in line and "_shard" in line for line in plan
    )
