"""Test layered warehouse builds, resuming interrupted builds, and reading published tables."""

import pytest

from claimloom.cli import find_jobs
from claimloom.jobs import builds
from claimloom.jobs.warehouse import CONTROL_COLUMNS, TABLES
from claimloom.parameters import Parameters, TierThresholds
from claimloom.plans.model import LAYERS, ClaimsModel
from claimloom.reports import dashboard, risk_adjustment, spend
from claimloom.sources.store import TableStore
from claimloom.sources.tables import fingerprint_files
from tests.support import plain_parsers
from tests.support.compare import assert_same_rows, select_columns, collect_rows
from tests.support.folders import read_tables, sql, write_tables
from tests.support.made_up import make_claim, make_code_tables

MARTS = LAYERS["marts"]


def control_totals(data_dir):
    queries = (
        f"SELECT '{mart}' AS dataset, count(*) AS row_count,"
        f" coalesce(sum({column}), 0)::DECIMAL(38, 6) AS control_total FROM {mart}"
        for mart, column in CONTROL_COLUMNS.items()
    )
    return sql(data_dir, " UNION ALL ".join(queries))


@pytest.fixture(scope="module")
def warehouse_dir(spark, dirty_dir, tmp_path_factory):
    """Build a warehouse one layer per run and return its directory, which has no raw tables."""
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    for layer, datasets in LAYERS.items():
        report_df = builds.build_warehouse(spark, dirty_dir, output_dir, layers=[layer])
        assert tuple(row.dataset for row in report_df.collect()) == datasets
    return output_dir


def test_every_published_dataset_can_be_queried_by_name(
    spark, dirty_dir, warehouse_dir
):
    session = spark.newSession()
    ClaimsModel.open(session, warehouse_dir).register_views()
    for datasets in LAYERS.values():
        for query in (f"SELECT * FROM {dataset}" for dataset in datasets):
            assert_same_rows(session.sql(query), sql(dirty_dir, query))


def test_rejects_unknown_layer(spark, dirty_dir):
    with pytest.raises(ValueError, match="unknown layers"):
        builds.build_warehouse(spark, dirty_dir, layers=["gold"])


def test_build_marts_from_files_ignores_duplicate_deliveries(
    spark, dirty_dir, tmp_path
):
    tables = read_tables(dirty_dir)
    accepted, _ = plain_parsers.load(tables)
    lines = tables["claim_file_lines"]
    duplicate_lines = [
        line | {"delivery_id": -1 - line["delivery_id"]} for line in lines
    ]
    source_dir = write_tables(
        tmp_path / "source", tables | {"claim_file_lines": duplicate_lines + lines}
    )
    report_df = builds.build_marts_from_files(spark, source_dir, str(tmp_path / "out"))
    assert_same_rows(
        report_df, control_totals(write_tables(tmp_path / "loaded", accepted))
    )
    store = TableStore(spark, tmp_path / "out")
    assert {"tests/marts", "rejected/claims_carrier"} < set(store.names())


def test_resume_reuses_only_completed_marts_from_same_run(
    spark, dirty_dir, tmp_path, monkeypatch
):
    original_replace = TableStore.replace

    def fail_on_third_mart(store, name, rows, **options):
        if name == TABLES[MARTS[2]]:
            original_replace(store, name, rows.limit(1), **options)
            raise InterruptedError
        return original_replace(store, name, rows, **options)

    def resume(**options):
        return collect_rows(
            builds.resume_warehouse_build(spark, dirty_dir, str(tmp_path), **options)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "replace", fail_on_third_mart)
        resume()
    interrupted_store = TableStore(spark, tmp_path)
    assert TABLES[MARTS[2]] not in interrupted_store

    report = resume()
    assert [row["action"] for row in report] == ["reused"] * 2 + ["built"] * 3
    totals = select_columns(report, ["dataset", "row_count", "control_total"])
    assert_same_rows(totals, control_totals(dirty_dir))
    for table in (TABLES[mart] for mart in MARTS[:2]):
        assert TableStore(spark, tmp_path).folders(table) == interrupted_store.folders(
            table
        )
    dirs_on_disk = [
        str(path) for path in (tmp_path / "_tables" / TABLES[MARTS[2]]).iterdir()
    ]
    assert dirs_on_disk == TableStore(spark, tmp_path).folders(TABLES[MARTS[2]])

    report = resume(parameters=Parameters(high_cost_percentile=0.5))
    assert [row["action"] for row in report] == ["built"] * 5


def test_input_fingerprint_changes_when_files_are_added(spark, tmp_path):
    paths = TableStore(spark, write_tables(tmp_path, {})).raw_paths("claims_carrier")
    original_fingerprint = fingerprint_files(spark, paths)
    assert fingerprint_files(spark, paths) == original_fingerprint
    write_tables(tmp_path, {})
    assert fingerprint_files(spark, paths) != original_fingerprint


def test_reports_use_persisted_thresholds_and_ignore_stale_tables(spark, tmp_path):
    tables = make_code_tables({"100": "7"}) | {
        "beneficiary_summary": [{"desynpuf_id": "P"}],
        "claims_inpatient": [make_claim("P", "1", "20090101", "100", clm_pmt_amt="10")],
    }
    data_dir = write_tables(tmp_path, tables)
    low_threshold_params = Parameters(TierThresholds(0.1, 0.2, 0.3))
    builds.build_warehouse(spark, data_dir, data_dir, parameters=low_threshold_params)

    def get_tier_counts(report_fn, column="risk_tier", **options):
        return set(
            report_fn(spark, data_dir, **options)
            .select(column, "beneficiaries")
            .collect()
        )

    assert get_tier_counts(dashboard.risk_tier_distribution) == {("very_high", 1)}
    assert get_tier_counts(spend.cost_by_risk_tier) == {("very_high", 1)}
    assert get_tier_counts(risk_adjustment.hcc_model_comparison, "v28_tier") == {
        ("very_high", 1)
    }
    assert get_tier_counts(spend.cost_by_risk_tier, parameters=Parameters()) == {
        ("medium", 1)
    }
    assert (
        "_tables"
        in ClaimsModel.open(spark, data_dir).patient_risk_scores.inputFiles()[0]
    )

    write_tables(tmp_path, {"beneficiary_summary": [{"desynpuf_id": "NEW"}]})
    assert get_tier_counts(dashboard.risk_tier_distribution) == {
        ("very_high", 1),
        ("low", 1),
    }
