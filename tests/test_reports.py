"""Test reports that have no single SQL definition against exact expected results."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from claimloom.reports import code_mappings, comorbidity, estimates
from tests.support import plain_parsers
from tests.support.compare import index_by_key, collect_rows
from tests.support.folders import read_tables, sql, write_tables
from tests.support.made_up import make_claim


@pytest.fixture
def released_dir(data_dir, tmp_path):
    """Write the input tables with the next release of the GEM mappings and HCC crosswalk."""
    tables = read_tables(data_dir)
    accepted, _ = plain_parsers.load(tables)
    release_tables = {
        name: accepted[name] for name in ("hcc_crosswalk", "icd9_to_icd10_gem")
    }
    return write_tables(tmp_path, tables | release_tables)


def query_as_dict(data_dir, query):
    return dict(tuple(row.values()) for row in sql(data_dir, query))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=0)


def test_release_changes_list_each_changed_code(spark, data_dir, released_dir):
    mappings_query = "SELECT icd10_code, concat(cms_hcc_v28) FROM staged_hcc_mappings"
    old = query_as_dict(data_dir, mappings_query)
    new = query_as_dict(released_dir, mappings_query)
    usage = query_as_dict(
        data_dir,
        "SELECT mapped_icd10_code, [count(*), count(DISTINCT beneficiary_id)]"
        " FROM diagnoses_with_hcc GROUP BY 1",
    )
    changes = {code: "recategorised" for code in old if old[code] != new.get(code)}
    changes |= dict.fromkeys(old.keys() - new, "removed") | dict.fromkeys(
        new.keys() - old, "added"
    )
    assert sorted(
        code_mappings.crosswalk_release_changes(spark, data_dir).collect()
    ) == [
        (code, change, old.get(code), new.get(code), *usage.get(code, [0, 0]))
        for code, change in sorted(changes.items())
    ]


def test_release_impact_matches_scores_before_and_after_release(
    spark, data_dir, released_dir
):
    scores_query = """
        SELECT beneficiary_id, total_hcc_score, risk_tier, list(hcc_category) AS categories
        FROM patient_risk_scores LEFT JOIN category_counts USING (beneficiary_id) GROUP BY ALL"""
    before = index_by_key(sql(data_dir, scores_query), "beneficiary_id")
    after = index_by_key(sql(released_dir, scores_query), "beneficiary_id")
    expected = []
    for beneficiary_id, old in before.items():
        new = after[beneficiary_id]
        old_hccs, new_hccs = (set(row["categories"]) - {None} for row in (old, new))
        if old_hccs != new_hccs:
            scores_and_tiers = (
                row[name]
                for name in ("total_hcc_score", "risk_tier")
                for row in (old, new)
            )
            hcc_changes = (
                ", ".join(sorted(hccs))
                for hccs in (new_hccs - old_hccs, old_hccs - new_hccs)
            )
            expected.append((beneficiary_id, *scores_and_tiers, *hcc_changes))
    actual = code_mappings.crosswalk_release_impact(spark, data_dir).collect()
    assert expected and sorted(actual) == sorted(expected)


def test_similar_beneficiaries_match_brute_force_jaccard(spark, data_dir):
    codes_by_id = query_as_dict(
        data_dir,
        "SELECT beneficiary_id, list(DISTINCT icd9_code) FROM claim_diagnoses"
        " WHERE beneficiary_id IS NOT NULL AND icd9_code <> '' GROUP BY 1",
    )
    code_sets = {
        beneficiary_id: set(codes)
        for beneficiary_id, codes in codes_by_id.items()
        if len(codes) >= 10
    }
    expected = []
    for a, b in combinations(sorted(code_sets), 2):
        intersection_size = len(code_sets[a] & code_sets[b])
        union_size = len(code_sets[a]) + len(code_sets[b]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    actual = comorbidity.similar_beneficiaries(spark, data_dir).collect()
    assert expected and sorted(actual) == expected


def test_condition_reach_approximates_exact_counts(spark, data_dir):
    exact = sql(data_dir, "SELECT * FROM high_cost_conditions")
    actual = estimates.approx_condition_reach(spark, data_dir).collect()
    assert {code: counts for code, *counts in actual} == {
        row["diagnosis_code"]: [
            row["diagnosis_rows"],
            approx_count(row["beneficiaries"]),
            approx_count(row["claims"]),
        ]
        for row in exact
    }


def test_category_reach_approximates_exact_counts_at_every_grain(spark, data_dir):
    ids_by_group = defaultdict(list)
    facts_query = (
        "SELECT ccsr_category, service_month, beneficiary_id FROM diagnosis_facts"
    )
    for category, month, beneficiary_id in map(dict.values, sql(data_dir, facts_query)):
        if month and beneficiary_id is not None:
            quarter = month.replace(month=(month.month - 1) // 3 * 3 + 1)
            period_starts = {
                "month": month,
                "quarter": quarter,
                "year": month.replace(month=1),
            }
            for grain, start in {**period_starts, "all": None}.items():
                ids_by_group[category, grain, start].append(beneficiary_id)
    actual = estimates.approx_category_reach_rollup(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        group: (len(ids), approx_count(len(set(ids))))
        for group, ids in ids_by_group.items()
    }


def test_large_sketches_update_incrementally_without_earlier_claims(spark, tmp_path):
    def write_monthly_claims(day, beneficiary_ids):
        claims = [
            make_claim(str(beneficiary_id), "1", day, "100")
            for beneficiary_id in beneficiary_ids
        ]
        return write_tables(tmp_path / day, {"claims_carrier": claims})

    output_dir = str(tmp_path / "out")
    estimates.approx_category_reach_rollup(
        spark, write_monthly_claims("20090115", range(30_000)), output_dir
    )
    rollup_df = estimates.approx_category_reach_rollup(
        spark,
        write_monthly_claims("20090215", range(20_000, 50_000)),
        output_dir,
        months=[date(2009, 2, 1)],
    )
    overall = rollup_df.filter("grain = 'all'").first()
    assert (overall.diagnosis_rows, overall.approx_beneficiaries) == (
        60_000,
        approx_count(50_000),
    )


def test_cost_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    costs_query = """
        SELECT claim_type, ccsr_category, list(allocated_claim_cost) AS costs
        FROM diagnosis_facts WHERE allocated_claim_cost IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(sql(data_dir, costs_query), "claim_type", "ccsr_category")
    actual = collect_rows(estimates.approx_cost_quantiles(spark, data_dir))
    assert len(actual) == len(exact)
    for row in actual:
        costs = exact[row["claim_type"], row["ccsr_category"]]["costs"]
        assert row["costed_rows"] == len(costs)
        for name, quantile in {
            "p50_cost": 0.5,
            "p90_cost": 0.9,
            "p99_cost": 0.99,
        }.items():
            assert row[name] in costs
            assert (
                sum(cost < row[name] for cost in costs)
                <= (quantile + 0.005) * len(costs) + 1
            )
            assert (
                sum(cost <= row[name] for cost in costs)
                >= (quantile - 0.005) * len(costs) - 1
            )


def test_cost_quantiles_preserve_decimal_precision(spark, tmp_path):
    stay = make_claim("P", "1", "20090101", "1", "2", "3", clm_pmt_amt="100000000000")
    input_dir = write_tables(tmp_path, {"claims_inpatient": [stay]})
    [row] = estimates.approx_cost_quantiles(spark, input_dir).collect()
    assert row[2:] == (3, *[Decimal("33333333333.333333")] * 3)
