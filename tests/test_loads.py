"""Tests for loading source files, using reference parsers and write/read round trips."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.jobs import builds, loads
from claimloom.jobs.raw_tables import LOADED_TABLES
from claimloom.plans import datasets
from claimloom.quality.raw_input import file_header_drift
from claimloom.session import session_settings
from claimloom.sources import code_files
from claimloom.sources.csv_files import read_csv_files, write_csv_files
from claimloom.sources.schemas import (
    CLAIM_COLUMNS,
    CLAIM_TABLES,
    DELIVERED_TABLES,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
)
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe
from tests.support import plain_parsers
from tests.support.compare import assert_same_rows, index_by_key, select_columns
from tests.support.folders import read_tables, write_tables
from tests.support.made_up import BOM, make_delivery


@cache
def parsed(data_dir):
    return plain_parsers.load(read_tables(data_dir))


def test_raw_load_accepts_or_rejects_every_record(spark, data_dir, tmp_path):
    accepted, rejected = parsed(data_dir)
    report = loads.load_raw_files(spark, data_dir, str(tmp_path)).collect()
    assert report == [
        (name, len(accepted[name]), len(rejected[name])) for name in LOADED_TABLES
    ]
    store = TableStore(spark, tmp_path)
    for table in LOADED_TABLES:
        lineage_columns = LINEAGE_COLUMNS if table in DELIVERED_TABLES else ()
        for name, records, columns in (
            (f"raw/{table}", accepted[table], [*lineage_columns, *RAW_COLUMNS[table]]),
            (f"rejected/{table}", rejected[table], [*lineage_columns, "line"]),
        ):
            assert_same_rows(
                store.read(name).select(*columns), select_columns(records, columns)
            )


def test_load_overwrites_previous_load(spark, dirty_dir, empty_dir, tmp_path):
    loads.load_claim_files(spark, dirty_dir, str(tmp_path))
    report = loads.load_raw_files(spark, empty_dir, str(tmp_path)).collect()
    assert report == [(name, 0, 0) for name in LOADED_TABLES]


@pytest.mark.usefixtures("nothing_is_small")
def test_deliveries_load_without_broadcasting_their_headers(spark, dirty_dir):
    accepted, _ = parsed(dirty_dir)
    claims = [record for table in CLAIM_TABLES.values() for record in accepted[table]]
    columns = [*LINEAGE_COLUMNS, "target_table", *CLAIM_COLUMNS]
    assert_same_rows(
        loads.load_claim_files(spark, dirty_dir), select_columns(claims, columns)
    )
    columns = [*LINEAGE_COLUMNS, *RAW_COLUMNS["beneficiary_summary"]]
    enrolment = select_columns(accepted["beneficiary_summary"], columns)
    assert_same_rows(loads.load_beneficiary_files(spark, dirty_dir), enrolment)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_icd10_code_file, "icd10_codes"),
        (loads.load_ccsr_file, "ccs_mappings"),
        (loads.load_hcc_mapping_file, "hcc_crosswalk"),
        (loads.load_gem_file, "icd9_to_icd10_gem"),
    ],
)
def test_code_file_loads_records_spanning_blocks(
    spark, dirty_dir, monkeypatch, job, table
):
    monkeypatch.setattr(code_files, "_LINES_PER_BLOCK", 3)
    accepted, _ = parsed(dirty_dir)
    assert_same_rows(
        job(spark, dirty_dir), select_columns(accepted[table], RAW_COLUMNS[table])
    )


def test_gem_mappings_with_null_codes_are_reported(spark, sample_dir, tmp_path):
    loads.load_gem_file(spark, sample_dir, str(tmp_path))
    report = index_by_key(TableStore(spark, tmp_path).read("tests/raw"), "column_name")
    records = parsed(sample_dir)[0]["icd9_to_icd10_gem"]
    for column in ("icd9_code", "icd10_code"):
        assert (
            report[column]["failures"]
            == sum(row[column] is None for row in records)
            > 0
        )


def test_header_drift_lists_expected_unknown_and_missing_columns(spark, data_dir):
    expected = []
    for header, cells, _ in plain_parsers.iter_delivered_files(
        read_tables(data_dir)["claim_file_lines"]
    ):
        file_key = (header["delivery_id"], header["target_table"])
        names = [plain_parsers.name_of(cell) for cell in cells]
        schema_columns = {
            name.upper() for name in RAW_COLUMNS.get(header["target_table"], ())
        }
        expected += [
            (*file_key, name, "missing", None, None)
            for name in schema_columns - set(names)
        ]
        for name in set(names):
            status = "expected" if name in schema_columns else "unknown"
            index = names.index(name)
            expected.append((*file_key, name, status, index + 1, cells[index]))
    assert Counter(file_header_drift(spark, data_dir).collect()) == Counter(expected)


def test_bulk_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases for CSV parsing.
    values = [
        "007",
        " a ",
        "\t",
        "a,b",
        '"',
        '""',
        'x"y',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    values += [
        "NULL",
        "N/A",
        "#1",
        "é日本",
        f"{BOM}x",
        "FIRST",
        "\0",
        "x" * 50_000,
        "",
        None,
    ]
    rows = [(first, second) for first in values for second in (first, None, "SECOND")]
    csv_dir = tmp_path / "files"
    df = create_local_dataframe(spark, rows, "first string, second string")
    write_csv_files(df, str(csv_dir), rows_per_file=5)
    for file in csv_dir.glob("*.csv"):
        assert file.read_bytes().startswith(f"{BOM}FIRST,SECOND\n".encode())
    loaded_df = loads.load_csv_table(
        spark, str(csv_dir), table="pairs", line_ending="\n"
    )
    assert loaded_df.columns == ["first", "second"]
    assert Counter(loaded_df.collect()) == Counter((a or "", b or "") for a, b in rows)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path, line_ending):
    single_line_records = [f'{i},"a, ""b"""' for i in range(3000)]
    for name, records in {
        "plain file.csv": single_line_records,
        "wrapped é.csv": ['x,"a\nb"'] * 3000,
    }.items():
        (tmp_path / name).write_text(
            line_ending.join([f"{BOM}ID,NOTE", *records]), "utf-8"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv_files(spark, str(tmp_path)).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        actual = df.collect()
    assert Counter(row.note for row in actual) == {'a, "b"': 3000, "a\nb": 3000}
    assert {row.id for row in actual} == {"x", *map(str, range(3000))}
    assert max(Counter(row.task for row in actual if row.id != "x").values()) < 1000


def test_unclosed_quote_in_code_file_rejects_only_that_line(spark):
    # Synthetic file in which record 'b' is truncated.
    lines = ["CODE,NOTE", 'a,"two', 'lines"', 'b,"cut', "c,plain", 'd,"quoted"']
    lines_df = create_local_dataframe(
        spark, enumerate(lines, start=1), "line_no long, line string"
    )
    records_df = code_files.parse_csv(lines_df, ["code", "note"]).orderBy("line_no")
    assert records_df.select("reject_reason", "note").collect() == [
        (None, "two\nlines"),
        ("broken_quoting", ""),
        (None, "plain"),
        (None, "quoted"),
    ]


def test_undeclared_delivery_columns_are_preserved_and_used_as_final_tiebreaker(
    spark, tmp_path
):
    files = [
        (
            "claims_carrier",
            ["DESYNPUF_ID,CLM_ID,Zeta,2nd note,zeta,", "P,1,z,a,-", "P,2", "P,4,x"],
        ),
        (
            "claims_carrier",
            ["2ND-NOTE,CLM_ID,DESYNPUF_ID,Claim Id,Segment", "b,1,P,own,7"],
        ),
        ("claims_carrier", ["DESYNPUF_ID,CLM_ID", "P,3", "P,4"]),
        ("claims_inpatient", ["DESYNPUF_ID,CLM_ID,SEGMENT", "P,1,1"]),
        ("beneficiary_summary", ["DESYNPUF_ID,Line,Größe", "P,l,g", "Q,1,2,too many"]),
    ]
    lines = [line for i, file in enumerate(files) for line in make_delivery(i, *file)]
    actual_df = loads.evolve_delivery_schema(
        spark, write_tables(tmp_path, {"claim_file_lines": lines})
    )
    assert {
        (row.target_table, row.claim_id): row.extra_values
        for row in actual_df.collect()
    } == {
        ("claims_carrier", "1"): ["2ND_NOTE=b", "CLAIM_ID=own", "SEGMENT=7"],
        ("claims_carrier", "2"): ["2ND_NOTE=", "ZETA="],
        ("claims_carrier", "3"): [],
        ("claims_carrier", "4"): ["2ND_NOTE=", "ZETA=x"],
        ("claims_inpatient", "1"): [],
        ("beneficiary_summary", None): ["GRÖSSE=g", "LINE=l"],
    }


def test_staging_and_build_preserve_undeclared_input_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", {})
    output_dir = str(tmp_path / "out")
    wide_table = pa.table(
        {"desynpuf_id": ["P", "P"], "risk_tier": ["a", "b"], "plan no.": [1, 2]}
    )
    for table in ("beneficiary_summary", "claims_carrier"):
        pq.write_table(wide_table, f"{input_dir}/{table}.parquet/wide.parquet")
    builds.build_warehouse(spark, input_dir, output_dir)
    for source_dir in (input_dir, output_dir):
        for dataset in (datasets.staged_beneficiaries, datasets.staged_carrier_claims):
            [row] = dataset(spark, source_dir).collect()
            assert list(row.asDict().items())[-2:] == [
                ("risk_tier", "b"),
                ("plan_no_", "2"),
            ]
        assert (
            "risk_tier"
            not in datasets.staged_inpatient_claims(spark, source_dir).columns
        )
