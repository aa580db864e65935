"""Test that streaming jobs match batch results across micro-batches, crashes and restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.sources.schemas import CLAIM_TABLES
from claimloom.sources.store import TableStore
from claimloom.streaming import live_marts
from claimloom.streaming.runner import Pace
from tests.support.compare import assert_same_rows
from tests.support.folders import sql, write_tables
from tests.support.made_up import make_claim, make_code_tables, generate_dirty_tables

CLAIM_TABLE_NAMES = tuple(CLAIM_TABLES.values())


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Run a stream one file per micro-batch, crashing just after its first commit and just before the next."""
    original_commit = TableStore.commit

    def crash(store):
        raise InterruptedError("made-up crash")

    def commit_and_crash(store):
        original_commit(store)
        crash(store)

    def run_with_failures(job, input_dir):
        output_dir = str(tmp_path / "out")
        trigger = Pace(files_per_batch=1)
        for failing_commit in (commit_and_crash, crash):
            with monkeypatch.context() as patch:
                patch.setattr(TableStore, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job(spark, input_dir, output_dir, pace=trigger)
        return job(spark, input_dir, output_dir, pace=trigger), TableStore(
            spark, output_dir
        )

    return run_with_failures


def write_streaming_input(input_dir, tables, streaming_table_names):
    rng = Random(11)
    shuffled = {
        name: rng.sample(tables[name], len(tables[name]))
        for name in streaming_table_names
    }
    for batch_index in range(3):
        batch_tables = {name: rows[batch_index::3] for name, rows in shuffled.items()}
        write_tables(input_dir, batch_tables if batch_index else tables | batch_tables)
    return str(input_dir)


@pytest.mark.parametrize(
    "job",
    [
        live_marts.stream_monthly_category_cost,
        live_marts.stream_risk_scores,
        live_marts.stream_leakage_flags,
    ],
)
def test_claim_stream_matches_sql_definition(run_roughly, tmp_path, job):
    input_dir = write_streaming_input(
        tmp_path / "in", generate_dirty_tables(seed=2), CLAIM_TABLE_NAMES
    )
    actual_df, store = run_roughly(job, input_dir)
    assert_same_rows(actual_df, sql(input_dir, f"SELECT * FROM {job.__name__}"))
    assert list(store.progress.values()) == [2]


def test_later_claims_and_corrections_update_earlier_results(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    static_tables = make_code_tables({"100": "7", "300": None})
    static_tables["beneficiary_summary"] = [{"desynpuf_id": "P"}]

    def process_claim(claim, **tables):
        write_tables(input_dir, {"claims_carrier": [claim], **tables})
        flags_df = live_marts.stream_leakage_flags(spark, str(input_dir), output_dir)
        score = live_marts.stream_risk_scores(spark, str(input_dir), output_dir).first()
        return (
            flags_df.select("claim_id", "missing_hcc_categories").collect(),
            score.top_hccs,
        )

    assert process_claim(
        make_claim("P", "plain", "20090101", "300"), **static_tables
    ) == ([], "")
    assert process_claim(make_claim("P", "risky", "20090201", "100")) == (
        [("plain", "7")],
        "7",
    )
    assert process_claim(make_claim("P", "risky", "20090202", "300")) == ([], "")
