"""Tests for the models against NumPy reference implementations and on the holdout year."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from claimloom.jobs.marts import patient_risk_scores
from claimloom.learning import cost_models, high_cost, segments, suggestions
from claimloom.sources.store import TableStore
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.folders import read_tables, sql, write_tables
from tests.support.made_up import make_claim, make_code_tables


def query_category_sets(data_dir, condition="true"):
    query = f"""
        SELECT beneficiary_id, list(DISTINCT cms_hcc_v28) FROM diagnoses_with_hcc
        WHERE beneficiary_id IS NOT NULL AND cms_hcc_v28 <> '' AND {condition} GROUP BY 1"""
    return {
        bene_id: set(hccs) for bene_id, hccs in map(dict.values, sql(data_dir, query))
    }


def area_under_curve(rows, score_column):
    positive_scores, negative_scores = (
        np.array(
            [row[score_column] for row in rows if row["is_high_cost"] == label], float
        )
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_reweighting_matches_reference_implementation(spark, data_dir):
    query = """
        SELECT claim_payment_amount::DOUBLE, list([claim_type, ccsr_category])
        FROM diagnosis_facts WHERE claim_payment_amount > 0
        GROUP BY claim_type, beneficiary_id, claim_id, claim_payment_amount"""
    claims = [
        (amount, [*map(tuple, groups)])
        for amount, groups in map(dict.values, sql(data_dir, query))
    ]
    row_counts = Counter(group for _, groups in claims for group in groups)
    weights, history = dict.fromkeys(row_counts, 1.0), []
    for _ in range(10):
        shares = defaultdict(float)
        for payment, groups in claims:
            for group in groups:
                shares[group] += (
                    payment * weights[group] / sum(map(weights.get, groups))
                )
        weights = {group: shares[group] / row_counts[group] for group in row_counts}
        history.append(shares)
    actual = cost_models.reweighted_cost_allocation(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        group: pytest.approx(
            (count, history[0][group], history[-1][group], weights[group])
        )
        for group, count in row_counts.items()
    }


def test_fitted_coefficients_match_ridge_solution_and_apply_to_risk_scores(
    spark, data_dir, tmp_path
):
    beneficiaries = sql(
        data_dir,
        """SELECT beneficiary_id, age_years, sex_code, greatest(sum(cost), 0)::DOUBLE AS cost
        FROM patient_risk_scores LEFT JOIN diagnosis_facts USING (beneficiary_id)
        WHERE beneficiary_id IS NOT NULL GROUP BY ALL""",
    )
    hcc_sets = query_category_sets(data_dir)

    def get_active_terms(beneficiary):
        age = beneficiary["age_years"] or 0
        is_female = beneficiary["sex_code"] == "2"
        flags = {
            "age_75_84": 75 <= age < 85,
            "age_85_plus": age >= 85,
            "sex_2": is_female,
        }
        hcc_terms = (
            f"hcc_{hcc}" for hcc in hcc_sets.get(beneficiary["beneficiary_id"], ())
        )
        return {"intercept", *filter(flags.get, flags), *hcc_terms}

    term_sets = [get_active_terms(beneficiary) for beneficiary in beneficiaries]
    terms = sorted(set().union(*term_sets))
    design = np.array(
        [[term in term_set for term in terms] for term_set in term_sets], float
    )
    cost = np.array([beneficiary["cost"] for beneficiary in beneficiaries])
    penalty = np.diag([term != "intercept" for term in terms])
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ cost / cost.mean()
    )

    actual_df = cost_models.fit_hcc_coefficients(spark, data_dir, str(tmp_path))
    expected = zip(terms, design.sum(axis=0).astype(int).tolist(), solution.tolist())
    assert_same_rows(actual_df, [dict(zip(actual_df.columns, row)) for row in expected])

    stored_df = TableStore(spark, tmp_path).read(cost_models.FITTED_COEFFICIENTS)
    for row in patient_risk_scores(spark, data_dir, coefficients=stored_df).collect():
        weights = (
            solution[terms.index(f"hcc_{hcc}")]
            for hcc in hcc_sets.get(row.beneficiary_id, ())
        )
        assert row.hcc_component_score == pytest.approx(sum(weights), abs=1e-8)


def test_high_cost_predictions_generalize_to_holdout_year(spark, sample_dir, tmp_path):
    predictions = collect_rows(
        high_cost.predict_high_cost_beneficiaries(spark, sample_dir, str(tmp_path))
    )
    outcomes = sql(
        sample_dir,
        """SELECT *, cost_2010 >= quantile_cont(cost_2010::DOUBLE, 0.9) OVER () AS is_high_cost
        FROM (
            SELECT beneficiary_id,
                coalesce(sum(cost) FILTER (year(claim_thru_date) = 2009), 0) AS cost_2009,
                coalesce(sum(cost) FILTER (year(claim_thru_date) = 2010), 0) AS cost_2010
            FROM staged_beneficiaries LEFT JOIN diagnosis_facts USING (beneficiary_id)
            WHERE beneficiary_id IS NOT NULL AND coalesce(year(death_date) >= 2010, true)
            GROUP BY 1
        )""",
    )
    assert_same_rows(
        [{name: row[name] for name in outcomes[0]} for row in predictions], outcomes
    )

    metrics = TableStore(spark, tmp_path).read(high_cost.HIGH_COST_QUALITY).first()
    assert metrics.model_auc == pytest.approx(
        area_under_curve(predictions, "probability")
    )
    assert metrics.last_cost_auc == pytest.approx(
        area_under_curve(predictions, "cost_2009")
    )
    assert metrics.model_auc >= metrics.last_cost_auc - 0.01
    assert metrics.mean_probability == pytest.approx(metrics.true_share, abs=0.05)


def test_holdout_claims_and_deaths_do_not_leak_into_predictions(
    spark, dirty_dir, tmp_path
):
    tables = read_tables(dirty_dir)
    for record in tables["beneficiary_summary"]:
        if (record["bene_death_dt"] or "").startswith("2010"):
            record["bene_death_dt"] = "20101231"
    tables["claims_inpatient"] += [
        make_claim(f"P{i:02d}", "later", "20100601", "4001", clm_pmt_amt="90000")
        for i in range(10, 20)
    ]
    before_df, after_df = (
        high_cost.predict_high_cost_beneficiaries(spark, input_dir).select(
            "beneficiary_id", "probability"
        )
        for input_dir in (dirty_dir, write_tables(tmp_path, tables))
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_holdout_claims_with_colliding_keys_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    costliest_stays_query = """
        SELECT * FROM staged_inpatient_claims WHERE year(claim_thru_date) = 2009
            AND claim_id NOT IN (SELECT clm_id FROM claims_outpatient WHERE clm_id IS NOT NULL)
        ORDER BY claim_payment_amount DESC LIMIT 40"""
    tables = read_tables(sample_dir)
    tables["claims_outpatient"] += [
        make_claim(
            stay["desynpuf_id"],
            stay["clm_id"],
            "20100601",
            *["1"] * 10,
            segment=stay["segment"],
        )
        for stay in sql(sample_dir, costliest_stays_query)
    ]
    before, after = (
        index_by_key(
            high_cost.predict_high_cost_beneficiaries(spark, input_dir),
            "beneficiary_id",
        )
        for input_dir in (sample_dir, write_tables(tmp_path, tables))
    )
    assert any(
        row["cost_2009"] != after[bene_id]["cost_2009"]
        for bene_id, row in before.items()
    )
    assert all(
        row["probability"] == after[bene_id]["probability"]
        for bene_id, row in before.items()
    )


def test_suggestions_rank_uncoded_hccs_by_cooccurrence(spark, data_dir):
    hcc_sets = query_category_sets(data_dir, "year(claim_thru_date) <= 2009")
    pair_counts = Counter(
        (a, b) for hccs in hcc_sets.values() for a in hccs for b in hccs
    )
    all_hccs = set().union(*hcc_sets.values())

    def score_candidate(hccs, candidate):
        prior = 10 * pair_counts[candidate, candidate] / len(hcc_sets)
        return np.mean(
            [
                (pair_counts[hcc, candidate] + prior) / (pair_counts[hcc, hcc] + 10)
                for hcc in hccs
            ]
        )

    actual = defaultdict(list)
    for row in sorted(suggestions.suggest_uncoded_hccs(spark, data_dir).collect()):
        actual[row.beneficiary_id].append(row)
    assert actual.keys() <= hcc_sets.keys()
    for bene_id, hccs in hcc_sets.items():
        scores = {
            candidate: score_candidate(hccs, candidate) for candidate in all_hccs - hccs
        }
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [row.suggestion_rank for row in actual[bene_id]] == [1, 2, 3][
            : len(top_scores)
        ]
        assert [row.score for row in actual[bene_id]] == pytest.approx(top_scores)
        assert [
            scores.pop(row.hcc_category) for row in actual[bene_id]
        ] == pytest.approx(top_scores)


def test_suggestions_match_or_beat_popularity_baseline_on_holdout_year(
    spark, sample_dir, tmp_path
):
    train_hccs = query_category_sets(sample_dir, "year(claim_thru_date) <= 2009")
    holdout_hccs = defaultdict(
        set, query_category_sets(sample_dir, "year(claim_thru_date) = 2010")
    )
    hcc_counts = Counter(hcc for hccs in train_hccs.values() for hcc in hccs)
    ranked_hccs = sorted(hcc_counts, key=lambda hcc: (-hcc_counts[hcc], hcc))
    baseline_hits = sum(
        len(
            holdout_hccs[bene_id].intersection(
                [hcc for hcc in ranked_hccs if hcc not in hccs][:3]
            )
        )
        for bene_id, hccs in train_hccs.items()
    )
    actual = suggestions.suggest_uncoded_hccs(
        spark, sample_dir, str(tmp_path)
    ).collect()
    hits = sum(row.hcc_category in holdout_hccs[row.beneficiary_id] for row in actual)
    metrics_df = TableStore(spark, tmp_path).read(suggestions.SUGGESTION_QUALITY)
    assert metrics_df.collect() == [(len(train_hccs), hits, baseline_hits)]
    assert hits >= baseline_hits


def test_segments_converge_with_lower_inertia_than_single_cluster(
    spark, data_dir, tmp_path
):
    hcc_sets = query_category_sets(data_dir)
    actual = index_by_key(
        segments.segment_beneficiaries(spark, data_dir, str(tmp_path)), "beneficiary_id"
    )
    assert actual.keys() == hcc_sets.keys()
    categories = sorted(set().union(*hcc_sets.values()))
    points = np.array(
        [[hcc in hccs for hcc in categories] for hccs in hcc_sets.values()], float
    )
    labels = np.array([actual[bene_id]["segment"] for bene_id in hcc_sets])
    assert len(np.unique(points, axis=0)) >= 8
    assert set(labels) == set(range(8))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [
        actual[bene_id]["squared_distance"] for bene_id in hcc_sets
    ] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.98
    assert (
        assigned_distances.sum() <= 0.93 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    for segment, size, centroid in (
        TableStore(spark, tmp_path).read(segments.SEGMENTS).collect()
    ):
        assert size == np.sum(labels == segment)
        assert [centroid[hcc] for hcc in categories] == pytest.approx(
            centroids[segment]
        )


def test_segments_are_independent_of_partitioning(spark, dirty_dir, request):
    expected = sorted(segments.segment_beneficiaries(spark, dirty_dir).collect())
    request.getfixturevalue("nothing_is_small")
    assert (
        sorted(segments.segment_beneficiaries(spark, dirty_dir).collect()) == expected
    )


def test_injected_payment_outliers_rank_highest(spark, tmp_path):
    rng = Random(13)
    base_payments = {"100": 20_000, "300": 200}
    payments = [
        (code, amount * rng.uniform(1, 1.2))
        for code, amount in [*base_payments.items()] * 300
    ]
    claims = [
        make_claim("P", str(i), "20090101", code, clm_pmt_amt=str(amount))
        for i, (code, amount) in enumerate(payments)
    ]
    # Each of the two synthetic outliers would be a typical payment for the other diagnosis.
    claims.append(make_claim("P", "overpaid", "20090101", "300", clm_pmt_amt="21000"))
    claims.append(make_claim(None, "underpaid", "20090101", "100", clm_pmt_amt="230"))
    claims.append(make_claim("P", "unreadable", "20090101", "100", clm_pmt_amt="N/A"))
    claims.append(make_claim("P", "denied", "20090101", "100", clm_pmt_amt="0"))
    claims.append(make_claim("P", "reversed", "20090101", "100", clm_pmt_amt="-21000"))
    tables = make_code_tables({"100": "7", "300": None}) | {"claims_inpatient": claims}

    ranked_df = cost_models.unusual_claim_payments(
        spark, write_tables(tmp_path, tables)
    )
    actual = index_by_key(ranked_df, "claim_id")
    outliers = {claim_id: row for claim_id, row in actual.items() if row["is_unusual"]}
    assert len(actual) == 604
    assert outliers.keys() == {"overpaid", "underpaid"}
    assert actual["denied"]["deviation_rank"] is None
    assert {row["deviation_rank"] for row in outliers.values()} == {1, 2}
    assert outliers["overpaid"]["deviation"] > 0 > outliers["underpaid"]["deviation"]
    assert outliers["overpaid"]["expected_payment"] == pytest.approx(220, rel=0.15)
