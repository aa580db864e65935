"""Test reports on small synthetic claims datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.reports import coding_audit, population, risk_adjustment, spend, timing
from claimloom.sources.schemas import RAW_COLUMNS
from tests.support.folders import write_tables
from tests.support.made_up import make_claim, make_code_tables

# Code 100 maps to HCC 1 and CCSR category "heart"; code 200 maps to HCC 2 and "lung".
CODE_TABLES = make_code_tables(
    {"100": "1", "200": "2", "300": None, "400": "4", "500": "5"}
) | {
    "ccs_mappings": [
        {"icd_10_cm_code": "A100", "ccsr_category_1": "heart"},
        {"icd_10_cm_code": "A200", "ccsr_category_1": "lung"},
    ]
}


def rows(table, *values):
    return [dict(zip(RAW_COLUMNS[table], row)) for row in values]


def make_paid_claim(
    beneficiary_id, claim_id, from_date, code, amount, until=None, **columns
):
    claim_fields = {"clm_pmt_amt": str(amount), "clm_thru_dt": until or from_date}
    return make_claim(
        beneficiary_id, claim_id, from_date, code, **claim_fields, **columns
    )


@pytest.fixture
def run(spark, tmp_path):
    def collect_report_rows(report, tables, **options):
        actual = report(
            spark, write_tables(tmp_path, CODE_TABLES | tables), **options
        ).collect()
        assert len(set(actual)) == len(actual)
        return set(actual)

    return collect_report_rows


def test_episode_ends_when_care_gap_exceeds_30_days(run):
    claims = [
        make_paid_claim("P", "long", "20090101", "100", 100, until="20090301"),
        make_paid_claim("P", "inside", "20090105", "100", 10),
        make_paid_claim("P", "day 30", "20090331", "100", 1, until="20090101"),
        make_paid_claim("P", "day 31", "20090501", "100", 7),
        make_paid_claim("P", "other", "20090105", "200", 5),
    ]
    assert run(spend.condition_episodes, {"claims_outpatient": claims}) == {
        ("P", "heart", date(2009, 1, 1), date(2009, 3, 31), 3, 111),
        ("P", "heart", date(2009, 5, 1), date(2009, 5, 1), 1, 7),
        ("P", "lung", date(2009, 1, 5), date(2009, 1, 5), 1, 5),
    }


def test_prior_history_lookback_spans_1_to_365_days(run):
    claim_dates = {
        "0": "20090101",
        "1": "20090102",
        "365": "20100101",
        "366": "20100102",
    }
    claims = [
        make_claim("P", claim_id, day, "300") for claim_id, day in claim_dates.items()
    ]
    claims.append(make_claim("P", "coded", "20090101", "100"))
    actual = run(coding_audit.leakage_against_prior_history, {"claims_carrier": claims})
    assert {row.claim_id: row[4:] for row in actual} == {
        "coded": (0, "", False),
        "0": (0, "", False),
        "1": (1, "1", True),
        "365": (1, "1", True),
        "366": (0, "", False),
    }


def test_spend_rollup_counts_each_claim_once_per_level(run):
    claims = [make_claim("P", "1", "20090101", "100", "200", clm_pmt_amt="10")]
    claims.append(make_paid_claim("P", "undated", "", "9", 3))
    assert run(spend.spend_rollup, {"claims_inpatient": claims}) == {
        (3, 2009, "inpatient", "heart", 1, 1, 1, 5),
        (3, 2009, "inpatient", "lung", 1, 1, 1, 5),
        (3, None, "inpatient", "UNMAPPED", 1, 1, 1, 3),
        (2, 2009, "inpatient", None, 2, 1, 1, 10),
        (2, None, "inpatient", None, 1, 1, 1, 3),
        (1, 2009, None, None, 2, 1, 1, 10),
        (1, None, None, None, 1, 1, 1, 3),
        (0, None, None, None, 3, 2, 1, 13),
    }


def test_recapture_gaps_exclude_deceased_and_use_yearly_coefficients(run):
    tables = {
        "beneficiary_summary": rows(
            "beneficiary_summary", "A", "B", "C", ("D", "", "20081231")
        ),
        "claims_carrier": [
            *(
                make_claim(beneficiary_id, "1", "20080601", "100")
                for beneficiary_id in "ABCD"
            ),
            make_claim("A", "2", "20090601", "100"),
        ],
        "hcc_coefficients": rows(
            "hcc_coefficients", ("2008", "1", "9"), ("2009", "1", "0.25")
        ),
    }
    assert run(risk_adjustment.hcc_recapture_value, tables) == {
        (2009, "1", 3, 1, 0.3333, 0.25, 0.5),
        (2010, "1", 1, 0, 0, 1, 1),
    }


def test_single_claim_hccs_ignore_duplicate_codes_within_claim(run):
    claims = [
        make_claim("P", "twice", "20090101", "100", "100", "200"),
        make_claim("P", "again", "20091231", "200"),
        make_claim("P", "next year", "20100101", "200"),
        make_claim("P", "undated", "", "400"),
    ]
    assert run(coding_audit.single_claim_hccs, {"claims_carrier": claims}) == {
        ("P", 2009, "1", "carrier", "twice", date(2009, 1, 1)),
        ("P", 2010, "2", "carrier", "next year", date(2010, 1, 1)),
    }


def test_members_and_payments_count_from_birth_month_to_death_month(run):
    tables = {
        "beneficiary_summary": rows(
            "beneficiary_summary",
            ("A", "19400101", "20080210"),
            ("B", "20080229", "20080301"),
        ),
        "claims_outpatient": [
            make_paid_claim("A", "1", "20080228", "300", 30),
            make_paid_claim("A", "too late", "20080301", "300", 99),
        ],
    }
    assert run(population.cost_per_member_month, tables) == {
        (date(2008, 1, 1), "low", 1, 0, 0),
        (date(2008, 2, 1), "low", 2, 30, 15),
        (date(2008, 3, 1), "low", 1, 0, 0),
    }


def test_regional_cost_index_compares_state_cost_to_overall_tier_averages(run):
    states = {"A": "01", "B": "02", "C": "02"}
    tables = {
        "beneficiary_summary": [
            {"desynpuf_id": bene_id, "sp_state_code": states[bene_id]}
            for bene_id in states
        ],
        "claims_inpatient": [
            make_paid_claim("A", "1", "20090101", "300", 30),
            make_paid_claim("B", "1", "20090101", "300", 10),
            make_paid_claim("C", "1", "20090101", "100", 80),
        ],
    }
    expected = {("01", 1, 30, 20, 1.5), ("02", 2, 90, 100, 0.9)}
    assert run(population.regional_cost_index, tables) == expected


def test_lifetime_includes_birth_and_death_dates(run):
    days = ["20071230", "20080101", "20090101", "20090104"]
    tables = {
        "beneficiary_summary": rows(
            "beneficiary_summary", ("P", "20080101", "20090101")
        ),
        "claims_inpatient": [
            make_paid_claim("P", day, day, "300", 5, prvdr_num="H") for day in days
        ],
    }
    assert run(population.claims_outside_lifetime, tables) == {
        ("inpatient", "P", days[0], "H", date(2007, 12, 30), 5, "before_birth", 2),
        ("inpatient", "P", days[3], "H", date(2009, 1, 4), 5, "after_death", 3),
    }


def test_readmission_window_spans_1_to_30_days_after_discharge(run):
    next_admissions = {
        "same day": "20090110",
        "1": "20090111",
        "30": "20090209",
        "31": "20090210",
    }
    stays = [
        make_paid_claim(bene_id, "1", "20090101", "100", 1, until="20090110")
        for bene_id in next_admissions
    ]
    stays += [
        make_paid_claim(bene_id, "2", day, "200", 1)
        for bene_id, day in next_admissions.items()
    ]
    expected = {("heart", 4, 2, 0.5), ("lung", 4, 0, 0)}
    assert run(population.readmission_rates, {"claims_inpatient": stays}) == expected


def test_claim_during_stays_matches_earliest_ongoing_stay(run):
    stays = [
        make_paid_claim(
            "P", "first", "20090101", "100", 9, until="20090110", prvdr_num="H"
        ),
        make_paid_claim(
            "P", "second", "20090105", "100", 8, until="20090120", prvdr_num=""
        ),
    ]
    days = ["20090101", "20090107", "20090110", "20090120"]
    visits = [
        make_paid_claim("P", day[-2:], day, "100", 1, prvdr_num="H") for day in days
    ]
    tables = {"claims_inpatient": stays, "claims_outpatient": visits}
    actual = run(timing.claims_during_stays, tables)
    assert {
        (row.claim_id, row.stays, row.stay_claim_id, row.same_provider)
        for row in actual
    } == {
        ("second", 1, "first", False),
        ("07", 2, "first", True),
        ("10", 1, "second", False),
    }


def test_completion_factors_follow_historical_payment_development(run):
    # Payments double from lag 0 to lag 1 (200 to 400), then grow by 25% to lag 2.
    payments = [
        ("10", "10", 100),
        ("10", "11", 60),
        ("10", "12", 40),
        ("11", "09", 100),
    ]
    payments += [("11", "12", 140), ("12", "12", 80), ("12", "13", 999)]
    tables = {
        "claims_inpatient": [
            make_paid_claim(None, month + received, f"2010{month}01", "1", amount)
            for month, received, amount in payments
        ],
        "claim_receipts": rows(
            "claim_receipts",
            *(
                ("inpatient", None, month + received, f"2010{received}15")
                for month, received, _ in payments
            ),
            ("inpatient", None, "1010", "20101231"),
        ),
    }
    assert run(timing.claim_completion_factors, tables) == {
        ("inpatient", date(2010, 10, 1), 2, 3, 200, 1.0, 0),
        ("inpatient", date(2010, 11, 1), 1, 2, 240, 0.8, 60),
        ("inpatient", date(2010, 12, 1), 0, 1, 80, 0.4, 120),
    }


def test_hierarchy_drops_hccs_transitively_but_not_within_cycles(run):
    rules = [("2009", *rule) for rule in ("13", "32", "45", "54")] + [
        ("2010", "1", "4")
    ]
    tables = {
        "beneficiary_summary": rows("beneficiary_summary", "P"),
        "claims_carrier": [
            make_claim("P", "1", "20090101", "100", "200", "400", "500")
        ],
        "hcc_hierarchies": rows("hcc_hierarchies", *rules),
        "hcc_coefficients": rows(
            "hcc_coefficients", ("2009", "1", "0.7"), ("2009", "2", "0.3")
        ),
    }
    actual = run(risk_adjustment.hierarchical_risk_scores, tables, first_year=2009)
    assert actual == {
        ("P", 2009, 3, "2", 3, "very_high", Decimal("2.7"), "high"),
        ("P", 2010, 0, "", 0, "low", 0, "low"),
    }


def test_physician_attribution_ranks_by_visit_count_then_recency(run):
    visits = [("A", "x", "0101"), ("A", "x", "0102"), ("A", "y", "1231")]
    visits += [("B", "x", "0101"), ("B", "y", "0102"), ("C", "", "0101")]
    tables = {
        "beneficiary_summary": rows("beneficiary_summary", "A", "B", "C", "D"),
        "claims_carrier": [
            make_claim(
                beneficiary_id, day, f"2010{day}", "100", prf_physn_npi_1=physician
            )
            for beneficiary_id, physician, day in visits
        ],
        "claims_inpatient": [
            make_paid_claim("A", "1", "20100301", "200", 300),
            make_paid_claim("D", "1", "20100301", "", 100),
        ],
    }
    assert run(risk_adjustment.physician_panels, tables, first_year=2010) == {
        (2010, "x", 1, 2, 300, 200, 1.5),
        (2010, "y", 1, 1, 0, 100, 0),
        (2010, None, 2, 1, 100, 100, 1),
    }
