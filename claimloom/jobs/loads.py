"""Jobs that load source files into raw, string-typed tables. Each load is a full overwrite."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.text import quoted
from claimloom.jobs.raw_tables import (
    LOADED_TABLES,
    find_undeclared_columns,
    report_load,
    load_raw_tables_from_dir,
    store_code_file,
    store_deliveries,
)
from claimloom.operators.joins import union_all
from claimloom.plans.model import ClaimsModel
from claimloom.quality.suite import run_and_record_tests
from claimloom.sources.csv_files import read_csv_files
from claimloom.sources.schemas import (
    CLAIM_COLUMNS,
    CLAIM_TABLES,
    ENROLMENT_TABLE,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
)
from claimloom.sources.store import TableStore
from claimloom.sources.tables import read_table

logger = logging.getLogger(__name__)


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all source files into the eight raw tables and return loaded and rejected row counts.

    The tables are committed atomically, so an interrupted run leaves the previous load intact.
    """
    store = TableStore(spark, output_dir)
    load_raw_tables_from_dir(store, data_dir)
    store.commit()
    return report_load(store, LOADED_TABLES)


def load_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered claim files into one raw table per claim type and return the loaded records.

    Each file is parsed using its own header. Records with malformed quoting or too many fields are
    rejected; values are never modified.
    """
    tables = list(CLAIM_TABLES.values())
    store = _load_deliveries(spark, data_dir, output_dir, tables)
    raw_dfs = (
        store.read(f"raw/{name}").withColumn("target_table", F.lit(name))
        for name in tables
    )
    return union_all(raw_dfs, fill=True).select(
        *LINEAGE_COLUMNS, "target_table", *CLAIM_COLUMNS
    )


def load_beneficiary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered enrolment files using the same rules as claim files and return the records."""
    store = _load_deliveries(spark, data_dir, output_dir, [ENROLMENT_TABLE])
    return store.read(f"raw/{ENROLMENT_TABLE}")


def evolve_delivery_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries with schema evolution and return the undeclared columns' staged values.

    Each undeclared header name is appended to its table's schema as a string column, which is null
    for files that lack it. The result has one row per staged beneficiary or claim, with its primary
    key and its extra values formatted as 'NAME=value'.
    """
    store = TableStore(spark, output_dir)
    lines_df = read_table(spark, data_dir, "claim_file_lines")
    extras = find_undeclared_columns(lines_df)
    store_deliveries(store, lines_df, extras=extras)
    store.commit()
    model = ClaimsModel(spark, store.raw)

    def select_extras(
        table: str, staged_df: DataFrame, claim_id: Column, pk_col: str
    ) -> DataFrame:
        values = (
            F.concat(F.lit(f"{name}="), quoted(col))
            for col, name in extras[table].items()
        )
        return staged_df.select(
            F.lit(table).alias("target_table"),
            "beneficiary_id",
            claim_id.alias("claim_id"),
            F.col(pk_col).alias("record_pk"),
            F.array_compact(F.array(*values).cast("array<string>")).alias(
                "extra_values"
            ),
        )

    dfs = [
        select_extras(
            ENROLMENT_TABLE, model.staged_beneficiaries, F.lit(None), "beneficiary_pk"
        )
    ]
    for claim_type, table in CLAIM_TABLES.items():
        claims_df = getattr(model, f"staged_{claim_type}_claims")
        dfs.append(select_extras(table, claims_df, F.col("claim_id"), "claim_pk"))
    return union_all(dfs)


def load_icd10_code_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fixed-width file of ICD-10 codes and descriptions and return its rows."""
    return _load_code_file(spark, data_dir, output_dir, "icd10_codes")


def load_ccsr_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CCSR category file, stripping single quotes around codes, and return its rows."""
    return _load_code_file(spark, data_dir, output_dir, "ccs_mappings")


def load_hcc_mapping_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the HCC crosswalk, skipping its preamble, and return the columns used by staging."""
    return _load_code_file(spark, data_dir, output_dir, "hcc_crosswalk")


def load_gem_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the ICD-9 to ICD-10 GEM crosswalk, as strings to preserve leading zeros.

    Rows missing either code are retained and counted in ``tests/raw``.
    """
    return _load_code_file(
        spark, data_dir, output_dir, "icd9_to_icd10_gem", tested=True
    )


def load_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    multi_line: bool = True,
    line_ending: str | None = None,
) -> DataFrame:
    """Bulk-load a directory of CSV files sharing a header into ``raw/<table>``; return the table.

    This is the fast path for large extracts. For the options, see
    :func:`~claimloom.sources.csv_files.read_csv_files`.
    """
    source_df = read_csv_files(
        spark, data_dir, multi_line=multi_line, line_ending=line_ending
    )
    store = TableStore(spark, output_dir)
    raw_df = store.replace(f"raw/{table}", source_df)
    store.commit()
    logger.info("%s: %d rows loaded", table, raw_df.count())
    return raw_df


def _load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None, tables: list[str]
) -> TableStore:
    store = TableStore(spark, output_dir)
    store_deliveries(store, read_table(spark, data_dir, "claim_file_lines"), tables)
    store.commit()
    report_load(store, tables)
    return store


def _load_code_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    tested: bool = False,
) -> DataFrame:
    store = TableStore(spark, output_dir)
    store_code_file(store, read_table(spark, data_dir, "code_file_lines"), table)
    if tested:
        run_and_record_tests(store, "raw", ClaimsModel(spark, store.raw), [table])
    store.commit()
    report_load(store, [table])
    return store.read(f"raw/{table}").select(*RAW_COLUMNS[table])
