"""Test the command-line interface."""

import pytest

from claimloom.cli import find_jobs, main
from claimloom.sources.store import TableStore


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) < set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, dirty_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    save_path = str(tmp_path / "saved")
    options = [
        "--output-dir",
        output_dir,
        "--save",
        save_path,
        "--tier-thresholds",
        "50",
        "60",
        "70",
    ]
    assert main(["patient_risk_scores", dirty_dir, *options]) == 0
    published_df = TableStore(spark, output_dir).read("marts/patient_risk_scores")
    for scores_df in (published_df, spark.read.parquet(save_path)):
        assert {row.risk_tier for row in scores_df.collect()} == {"low"}


@pytest.mark.usefixtures("spark")
def test_failed_data_test_returns_nonzero_exit_code(sample_dir, empty_dir, capsys):
    assert main(["run_data_tests", empty_dir, "--layers", "raw"]) == 0
    assert main(["run_data_tests", sample_dir, "--layers", "raw"]) == 1
    assert "icd9_to_icd10_gem" in capsys.readouterr().out


def test_coefficients_load_from_table_and_persist_across_runs(
    spark, dirty_dir, tmp_path
):
    def compute_scores(*options):
        main(
            ["patient_risk_scores", dirty_dir, "--output-dir", str(tmp_path), *options]
        )
        published_df = TableStore(spark, tmp_path).read("marts/patient_risk_scores")
        return {row.hcc_component_score for row in published_df.collect()}

    coefficients_path = f"{dirty_dir}/hcc_coefficients.parquet"
    weighted_scores = compute_scores(
        "--coefficients", coefficients_path, "--payment-year", "2009"
    )
    assert not all(score.is_integer() for score in weighted_scores)
    assert compute_scores("--as-of-date", "2011-01-01") == weighted_scores
