"""Tests that data quality checks detect failures and that quarantining loses no rows."""

from claimloom.jobs.builds import build_warehouse
from claimloom.plans.model import ClaimsModel
from claimloom.quality import quarantine
from claimloom.quality.checks import check_claim_count_growth, run_data_tests
from claimloom.quality.expectations import Expectation, evaluate_expectations
from claimloom.quality.suite import all_passed
from claimloom.sources.schemas import CLAIM_TABLES, DIAGNOSIS_COLUMNS, RAW_COLUMNS
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows, select_columns
from tests.support.folders import sql, write_tables
from tests.support.made_up import make_claim


def test_each_expectation_type_counts_failures(spark):
    # The two rows with key 'a' differ in the accepted_values column but must count as duplicates.
    rows = [
        ("a", "ok", 0),
        ("a", "bad", -1),
        (None, "bad", None),
        (None, None, -7),
        ("B\n", "", 3),
    ]
    expectations = [
        Expectation("not_null", "key"),
        Expectation("unique", "key"),
        Expectation("pattern", "key", "[a-zB]"),
        Expectation("accepted_values", "state", ("ok",)),
        Expectation("lower_bound", "amount", -1),
    ]
    df = create_local_dataframe(spark, rows, "key string, state string, amount int")
    report_df = evaluate_expectations({"made_up": df}, {"made_up": expectations}).drop(
        "dataset", "column_name"
    )
    assert set(report_df.collect()) == {
        ("not_null", 5, 2, None, None),
        ("unique", 5, 1, None, None),
        ("pattern", 5, 1, None, None),
        ("accepted_values", 5, 2, ", bad, ok", None),
        ("lower_bound", 5, 1, None, -7.0),
    }


def test_data_tests_filter_by_layer_and_report_pass_or_fail(
    spark, sample_dir, empty_dir
):
    report_df = run_data_tests(spark, sample_dir, layers=["raw"])
    assert {row.dataset for row in report_df.collect()} == {"icd9_to_icd10_gem"}
    assert not all_passed(report_df)
    assert all_passed(run_data_tests(spark, empty_dir, layers=["raw"]))


def test_every_input_row_is_quarantined_or_accepted(spark, data_dir, tmp_path):
    enrolled_ids = {
        row["desynpuf_id"] for row in sql(data_dir, "SELECT * FROM beneficiary_summary")
    }
    rows = sql(data_dir, "SELECT * FROM typed_claims")
    for row in rows:
        bene_id = row["desynpuf_id"]
        start = row["claim_from_date"]
        end = row["claim_thru_date"]
        violations = {
            "missing_id": not bene_id or not row["clm_id"],
            "unknown_beneficiary": bene_id and bene_id not in enrolled_ids,
            "bad_date": not start or not end,
            "dates_reversed": start and end and start > end,
            "bad_amount": row["claim_type"] != "carrier"
            and row["claim_payment_amount"] is None,
            "no_diagnosis": not any(
                (row[name] or "").strip(" ") for name in DIAGNOSIS_COLUMNS
            ),
        }
        row["reasons"] = [reason for reason, applies in violations.items() if applies]

    quarantined_df = quarantine.quarantine_invalid_claims(
        spark, data_dir, str(tmp_path)
    )
    assert_same_rows(
        quarantined_df,
        select_columns((row for row in rows if row["reasons"]), quarantined_df.columns),
    )
    store = TableStore(spark, tmp_path)
    for claim_type, table in CLAIM_TABLES.items():
        valid_rows = (
            row
            for row in rows
            if row["claim_type"] == claim_type and not row["reasons"]
        )
        assert_same_rows(
            store.read(f"accepted/{table}"),
            select_columns(valid_rows, RAW_COLUMNS[table]),
        )
    counts = dict(store.read(quarantine.REASON_COUNTS_TABLE).collect())
    assert counts == {
        reason: sum(reason in row["reasons"] for row in rows) for reason in violations
    }


def test_data_test_failure_is_isolated_to_invalid_dataset(spark, tmp_path, monkeypatch):
    tables = {
        "beneficiary_summary": [{"desynpuf_id": "P"}],
        "claims_carrier": [make_claim("P", "1", "20090101", "100", "200")],
    }
    # Stub the dataset with a deliberately invalid row (null claim_pk).
    invalid_df = create_local_dataframe(
        spark, [(None, "100")], "claim_pk string, diagnosis_code string"
    )
    monkeypatch.setattr(ClaimsModel, "diagnoses_with_ccsr", invalid_df)
    failed_df = build_warehouse(spark, write_tables(tmp_path, tables)).filter(
        "tests_failed > 0"
    )
    assert failed_df.collect() == [("diagnoses_with_ccsr", "intermediate", 1, 2, 1)]


def test_claims_missing_from_staging_fail_growth_check(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path, {"claims_carrier": [make_claim("P", "1", "20090101", "100")]}
    )
    # Stub the dataset with claims that are deliberately absent from staging.
    extra_claims_df = create_local_dataframe(spark, [("a",), ("b",)], "claim_pk string")
    monkeypatch.setattr(ClaimsModel, "claim_diagnoses", extra_claims_df)
    assert check_claim_count_growth(spark, input_dir).collect() == [(2, 1, False)]
