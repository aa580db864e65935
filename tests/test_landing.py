"""Tests for ingesting source files from disk and writing line tables back to a landing folder."""

import logging

import pytest

from claimloom.jobs import landing, loads
from claimloom.plans.datasets import staged_carrier_claims
from claimloom.sources.code_files import CODE_FILE_NAMES
from claimloom.sources.tables import read_table
from tests.support import plain_parsers
from tests.support.folders import read_tables

LINES = ["Clm Id,Desynpuf Id", *(f"{i},P{i % 7}" for i in range(3000))]
RELEASE_NAMES = [f"Release [2011]+ 5% {name}" for name in CODE_FILE_NAMES]


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    (source_dir / "claims_carrier").mkdir(parents=True)
    (source_dir / "claims_carrier" / "july.csv").write_text("\r\n".join(LINES))
    (source_dir / RELEASE_NAMES[-1]).write_text("icd9_code,icd10_code\n\n0010,A000\n")
    return source_dir


@pytest.fixture
def land(spark, source, tmp_path):
    """Return a callable that lands the source files in small splits and counts lines per table."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    options = {"source_dir": str(source), "code_files": RELEASE_NAMES}
    return lambda: dict(
        landing.land_source_files(session, str(tmp_path), **options).collect()
    )


def test_source_files_are_loaded_into_staging(spark, land, tmp_path):
    assert land() == {"code_file_lines": 3, "claim_file_lines": 3001}
    lines_df = read_table(spark, str(tmp_path), "claim_file_lines").select(
        "line_no", "line"
    )
    assert sorted(lines_df.collect()) == list(enumerate(LINES, start=1))

    loads.load_claim_files(spark, str(tmp_path), str(tmp_path))
    assert (
        staged_carrier_claims(spark, str(tmp_path))
        .filter("beneficiary_id = 'P0'")
        .count()
        == 429
    )
    assert loads.load_gem_file(spark, str(tmp_path)).first()[:2] == ("0010", "A000")


def test_line_tables_round_trip_through_landing_folder(spark, dirty_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    tables = read_tables(dirty_dir)
    line_dfs = [
        read_table(spark, dirty_dir, name)
        for name in ("claim_file_lines", "code_file_lines")
    ]
    for _ in range(2):
        landing.write_landing_files(*line_dfs, str(landing_dir), RELEASE_NAMES)
    hcc_lines = [
        row["line"]
        for row in tables["code_file_lines"]
        if row["file_name"] == "hcc.csv"
    ]
    assert (landing_dir / RELEASE_NAMES[2]).read_text(encoding="utf-8") == "\n".join(
        hcc_lines
    ) + "\n"

    accepted, rejected = plain_parsers.load(tables)
    report = landing.load_landing_folder(
        spark, str(landing_dir), code_files=RELEASE_NAMES
    ).collect()
    assert {row.table_name: (row.rows_loaded, row.rows_rejected) for row in report} == {
        table: (len(rows), len(rejected[table])) for table, rows in accepted.items()
    }


def test_missing_files_are_logged(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        report = landing.load_landing_folder(spark, str(tmp_path)).collect()
    assert [row[1:] for row in report] == [(0, 0, 0, 0)] * 8
    assert all(name in caplog.text for name in CODE_FILE_NAMES)
