"""High-cardinality tests for per-category jobs, with 5,000 synthetic HCC and CCSR categories each."""

from collections import Counter

import numpy as np
import pytest

from claimloom.learning import cost_models, segments, suggestions
from claimloom.reports.comorbidity import hcc_comorbidity_pairs
from tests.support.folders import write_tables
from tests.support.made_up import make_claim, make_code_tables

NUM_CATEGORIES = 5000
CATEGORY_NAMES = [f"{i:04d}" for i in range(NUM_CATEGORIES)]
# Each beneficiary has two adjacent categories, so the co-occurrence graph is a ring.
NEXT_CATEGORY = dict(zip(CATEGORY_NAMES, [*CATEGORY_NAMES[1:], CATEGORY_NAMES[0]]))
PAID_AMOUNT_BY_CATEGORY = {name: 100 + int(name) % 7 for name in CATEGORY_NAMES} | {
    "0042": 9000
}


@pytest.fixture(scope="module")
def ring_dir(tmp_path_factory):
    tables = make_code_tables(dict(zip(CATEGORY_NAMES, CATEGORY_NAMES))) | {
        "ccs_mappings": [
            {"icd_10_cm_code": f"A{name}", "ccsr_category_1": name}
            for name in CATEGORY_NAMES
        ],
        "beneficiary_summary": [{"desynpuf_id": name} for name in CATEGORY_NAMES],
        "claims_inpatient": [
            make_claim(
                name,
                "1",
                "20090101",
                name,
                next_name,
                clm_pmt_amt=str(PAID_AMOUNT_BY_CATEGORY[name]),
            )
            for name, next_name in NEXT_CATEGORY.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("ring"), tables)


def test_comorbidity_pairs(spark, ring_dir):
    expected = [
        (*sorted(pair), 1, 2, 2, NUM_CATEGORIES / 4) for pair in NEXT_CATEGORY.items()
    ]
    assert sorted(hcc_comorbidity_pairs(spark, ring_dir).collect()) == sorted(expected)


def test_reweighting(spark, ring_dir):
    rows = cost_models.reweighted_cost_allocation(
        spark, ring_dir, iterations=3
    ).collect()
    assert sorted(row.ccsr_category for row in rows) == CATEGORY_NAMES
    assert sum(row.reweighted_cost for row in rows) == pytest.approx(
        sum(PAID_AMOUNT_BY_CATEGORY.values())
    )


def test_ridge_gradient_is_zero_at_fitted_coefficients(spark, ring_dir):
    rows = cost_models.fit_hcc_coefficients(spark, ring_dir).orderBy("term").collect()
    *weights, intercept = (row.coefficient for row in rows)
    payments = np.array(list(PAID_AMOUNT_BY_CATEGORY.values()))
    residuals = payments / payments.mean() - intercept - weights - np.roll(weights, -1)
    assert residuals + np.roll(residuals, 1) == pytest.approx(weights, abs=1e-8)
    assert residuals.sum() == pytest.approx(0, abs=1e-6)


def test_unusual_payments(spark, ring_dir):
    rows = cost_models.unusual_claim_payments(spark, ring_dir).collect()
    assert len(rows) == NUM_CATEGORIES
    assert [row.beneficiary_id for row in rows if row.deviation_rank == 1] == ["0042"]


def test_suggestions_rank_adjacent_categories_before_most_common(spark, ring_dir):
    rows = suggestions.suggest_uncoded_hccs(spark, ring_dir).collect()
    assert len(rows) == 3 * NUM_CATEGORIES
    beneficiary_rows = sorted(row for row in rows if row.beneficiary_id == "4500")
    assert [row.hcc_category for row in beneficiary_rows] == ["4499", "4502", "0000"]


def test_segments(spark, ring_dir):
    rows = segments.segment_beneficiaries(spark, ring_dir).collect()
    sizes = Counter(row.segment for row in rows)
    assert sizes.keys() == set(range(8)) and sizes.total() == NUM_CATEGORIES
