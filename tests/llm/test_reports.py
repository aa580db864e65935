"""Test the reports against their reference SQL and on empty input tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimloom.llm import report_sql, reports
from claimloom.llm.__main__ import main
from claimloom.session import run_concurrently
from tests.support.compare import assert_same_rows

TABLES = ("documents", "labels", "pages", "embeddings")

EXPECTED_COLUMNS = {
    reports.source_mix: "doc_id size source_size target taken copies",
    reports.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    reports.near_duplicates: "doc_id fingerprint component_id",
    reports.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    reports.toxicity_scores: "doc_id held_out score predicted",
    reports.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    reports.quality_scores: "doc_id held_out score predicted",
    reports.page_texts: "page_id url text n_chars",
    reports.deduplicated_lines: "doc_id n_lines n_dropped kept_sha256",
    reports.nearest_embeddings: "query_id rank vec_id score",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.exact_duplicates, report_sql.EXACT_DUPLICATES),
        (reports.deduplicated_lines, report_sql.DEDUPLICATED_LINES),
        (reports.nearest_embeddings, report_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["exact duplicates", "deduplicated lines", "nearest embeddings"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    connection = duckdb.connect()
    for table in TABLES:
        connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
    assert_same_rows(
        report(spark, sample_dir), connection.sql(sql).to_arrow_table().to_pylist()
    )


def test_empty_input_produces_empty_output_with_expected_columns(
    spark, sample_dir, tmp_path
):
    for table in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    tasks = [
        lambda job=job: job(spark, str(tmp_path)).toArrow() for job in EXPECTED_COLUMNS
    ]
    for result, columns in zip(
        run_concurrently(spark, tasks), EXPECTED_COLUMNS.values()
    ):
        assert (len(result), result.column_names) == (0, columns.split())


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, f"{tmp_path}/texts"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/texts"), reports.page_texts(spark, sample_dir)
    )
