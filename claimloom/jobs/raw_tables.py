"""Write parsed records to ``raw/<table>`` and route malformed ones to ``rejected/<table>``."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import union_all
from claimloom.session import run_concurrently
from claimloom.sources.code_files import CODE_FILES, SOURCE_COLUMNS, parse_code_file
from claimloom.sources.deliveries import parse_deliveries, unknown_names
from claimloom.sources.schemas import (
    DELIVERED_TABLES,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
    sanitise_extra_column_names,
)
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe, read_table

logger = logging.getLogger(__name__)

LOADED_TABLES = (*DELIVERED_TABLES, *CODE_FILES)


def load_raw_tables_from_dir(store: TableStore, data_dir: str) -> None:
    """Overwrite all eight raw tables from the two line tables in ``data_dir``."""
    delivery_lines_df = read_table(store.spark, data_dir, "claim_file_lines")
    load_raw_tables_from_lines(
        store, delivery_lines_df, read_table(store.spark, data_dir, "code_file_lines")
    )


def load_raw_tables_from_lines(
    store: TableStore, delivery_lines_df: DataFrame, code_lines_df: DataFrame
) -> None:
    """Overwrite all eight raw tables from delivery lines and code file lines."""
    code_loads = [
        partial(store_code_file, store, code_lines_df, table) for table in CODE_FILES
    ]
    run_concurrently(
        store.spark, [partial(store_deliveries, store, delivery_lines_df), *code_loads]
    )


def find_undeclared_columns(lines: DataFrame) -> dict[str, dict[str, str]]:
    """Return each raw table's undeclared columns as ``{sanitised column name: header name}``."""
    undeclared = unknown_names(lines)
    headers = sorted({name for names in undeclared.values() for name in names})
    sanitised = dict(
        zip(headers, sanitise_extra_column_names(name.lower() for name in headers))
    )
    return {
        table: {sanitised[name]: name for name in names}
        for table, names in undeclared.items()
    }


def store_deliveries(
    store: TableStore,
    lines: DataFrame,
    tables: Sequence[str] = DELIVERED_TABLES,
    *,
    namespace: str = "raw",
    append: bool = False,
    extras: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Parse delivered files and write their records in a single pass; return all parsed lines.

    Accepted records go to ``<namespace>/<table>``. Header and empty lines go to
    ``<namespace>/skipped_lines`` so that every input line is accounted for. Undeclared columns are
    written only if listed in ``extras``, as returned by :func:`find_undeclared_columns`.
    """
    extras = extras or {}
    parsed_df = parse_deliveries(lines, tables, ChainMap(*extras.values()))
    line_columns = lines.drop("header").columns
    is_accepted = F.col("is_record") & F.isnull("reject_reason")
    skipped_table = f"{namespace}/skipped_lines"
    destination = (
        F.when(is_accepted, F.concat(F.lit(f"{namespace}/"), "target_table"))
        .when(F.col("is_record"), F.concat(F.lit("rejected/"), "target_table"))
        .otherwise(skipped_table)
    )
    columns_by_table = {skipped_table: line_columns}
    for table in tables:
        columns = [*LINEAGE_COLUMNS, *RAW_COLUMNS[table], *extras.get(table, ())]
        columns_by_table[f"{namespace}/{table}"] = columns
        columns_by_table[f"rejected/{table}"] = [*line_columns, "reject_reason"]
    # Null out the raw line for accepted records, since their parsed fields are stored instead.
    output_df = parsed_df.withColumn("line", F.when(~is_accepted, F.col("line")))
    return store.route(output_df, destination, columns_by_table, append=append)


def store_code_file(store: TableStore, code_file_lines: DataFrame, table: str) -> None:
    """Parse a code file and overwrite its raw and rejected tables."""
    file_name, _ = CODE_FILES[table]
    parsed_df = parse_code_file(code_file_lines, table)
    raw_table = f"raw/{table}"
    rejected_table = f"rejected/{table}"
    store.route(
        parsed_df.select(
            *(F.col(name) for name in parsed_df.columns if name != "line"),
            F.when(F.isnotnull("reject_reason"), F.col("line")).alias("line"),
            F.lit(file_name).alias("source_file"),
        ),
        F.when(F.isnull("reject_reason"), raw_table).otherwise(rejected_table),
        {
            raw_table: parsed_df.drop(*SOURCE_COLUMNS).columns,
            rejected_table: ["source_file", *SOURCE_COLUMNS],
        },
    )


def report_load(store: TableStore, tables: Sequence[str]) -> DataFrame:
    """Log and return the loaded and rejected row counts for each raw table."""
    names = [
        f"{namespace}/{table}" for table in tables for namespace in ("raw", "rejected")
    ]
    counts = count_rows({name: store.read(name) for name in names})
    report_rows = [
        (table, counts[f"raw/{table}"], counts[f"rejected/{table}"]) for table in tables
    ]
    for row in report_rows:
        logger.info("%s: %d rows loaded, %d rejected", *row)
    schema = "table_name string, rows_loaded bigint, rows_rejected bigint"
    return create_local_dataframe(store.spark, report_rows, schema)


def count_rows(dfs: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single Spark job."""
    labelled_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(labelled_df.groupBy("name").count().collect())
