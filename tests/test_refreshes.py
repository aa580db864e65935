"""Tests that applying deliveries incrementally matches a full build over raw and delivered rows."""

from datetime import UTC, datetime

import pytest

from claimloom.jobs import history
from claimloom.sources.schemas import DELIVERED_TABLES
from claimloom.streaming.live_marts import stream_risk_scores
from tests.support import plain_parsers
from tests.support.compare import collect_rows
from tests.support.folders import read_tables, sql, write_tables
from tests.support.made_up import make_claim, make_code_tables, make_delivery


@pytest.fixture
def merged_dir(data_dir, tmp_path_factory):
    """Return a directory of raw tables with the accepted delivery records appended."""
    tables = read_tables(data_dir)
    accepted, _ = plain_parsers.load(tables)
    merged = {name: tables[name] + accepted[name] for name in DELIVERED_TABLES}
    return write_tables(tmp_path_factory.mktemp("merged"), tables | merged)


@pytest.fixture
def twins_dir(tmp_path):
    """Write identical beneficiaries A and B, and a delivery that gives A a claim but no new HCC."""
    lines = ["DESYNPUF_ID,CLM_ID,ICD9_DGNS_CD_1", "A,2,100", "C,2,100"]
    tables = make_code_tables({"100": "7"}) | {
        "beneficiary_summary": [{"desynpuf_id": bene_id} for bene_id in "ABC"],
        "claims_carrier": [
            make_claim(bene_id, "1", "20090101", "100") for bene_id in "AB"
        ],
        "claim_file_lines": make_delivery(1, "claims_carrier", lines),
    }
    return write_tables(tmp_path / "in", tables)


@pytest.mark.parametrize(
    "runs", [[(0, 1, 2, 3)], [(3, 2), (0,), (1, 3)]], ids=["at once", "mixed"]
)
def test_enrolment_history_is_independent_of_delivery_order(spark, tmp_path, runs):
    records = [
        ["P,19300101,", "NEW,19500101,", "NEW,19510101,"],
        ["P,19400101,20100501"],
        ["P,19400101,20100501", "NEW,19510101,", 'P,"broken'],
        ["P,19400101,20100601", "P,19990101,"],
    ]
    enrolment = [
        {"desynpuf_id": "P", "bene_birth_dt": "19400101", "bene_death_dt": ""},
        {},
    ]
    for run_index, delivery_numbers in enumerate(runs):
        lines = [
            line
            for delivery_number in delivery_numbers
            for line in make_delivery(
                delivery_number,
                "beneficiary_summary",
                ["DESYNPUF_ID,BENE_BIRTH_DT,BENE_DEATH_DT", *records[delivery_number]],
            )
        ]
        tables = {"beneficiary_summary": enrolment, "claim_file_lines": lines}
        input_dir = write_tables(tmp_path / str(run_index), tables)
        history_df = history.enrolment_history(spark, input_dir, str(tmp_path / "out"))

    first_ts, second_ts = (
        datetime(2010, 7, 1, hour, 30, tzinfo=UTC) for hour in (22, 23)
    )
    last_ts = datetime(2010, 7, 2, 1, 30, tzinfo=UTC)
    assert {tuple(row.values())[:6] for row in collect_rows(history_df)} == {
        (None, 1, None, None, None, None),
        ("NEW", 1, first_ts, None, "19510101", ""),
        ("P", 1, None, second_ts, "19400101", ""),
        ("P", 2, second_ts, last_ts, "19400101", "20100501"),
        ("P", 3, last_ts, None, "19400101", "20100601"),
    }
