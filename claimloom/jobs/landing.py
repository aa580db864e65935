"""Ingest files from a landing directory into the line tables read by batch and streaming jobs.

Deliveries go in subdirectories named after their raw table, such as ``claims_carrier/``. The four
code files can be anywhere else. ``code_files`` lists their file names in this order: ICD-10 code
list, CCSR categories, HCC crosswalk and ICD-9 to ICD-10 GEM crosswalk.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.numbers import total
from claimloom.jobs.raw_tables import (
    LOADED_TABLES,
    count_rows,
    load_raw_tables_from_lines,
)
from claimloom.operators.joins import lookup_join, union_all
from claimloom.sources.code_files import CODE_FILE_NAMES, CODE_FILES
from claimloom.sources.filesystem import exists, archive_and_replace
from claimloom.sources.schemas import DELIVERED_TABLES, RAW_COLUMNS, get_table_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe, read_table, table_path
from claimloom.sources.text_files import (
    list_files,
    read_numbered_lines,
    write_whole_files,
)

logger = logging.getLogger(__name__)

SOURCE_FILES = "raw/source_files"


def land_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str,
    code_files: Sequence[str] = CODE_FILE_NAMES,
) -> DataFrame:
    """Ingest a landing directory into the two line tables in ``data_dir`` and return line counts.

    Only new deliveries are read and their lines are appended exactly once, so the table can be a
    streaming source and an interrupted run is safe to retry. A modified file counts as a new
    delivery. Code file lines are overwritten on each run.
    """
    files_df = _list_source_files(spark, source_dir, code_files)
    manifest_path = table_path(data_dir, "landed_files")
    lines_path = table_path(data_dir, "claim_file_lines")
    new_files_df = files_df.filter("is_delivery")
    if exists(spark.sparkContext, manifest_path):
        manifest_df = spark.read.schema(new_files_df.schema).parquet(manifest_path)
        new_files_df = materialize(
            new_files_df.join(manifest_df, "delivery_id", "left_anti")
        )
    lines_df = _read_delivery_lines(new_files_df)
    if exists(spark.sparkContext, lines_path):
        existing_df = read_table(spark, data_dir, "claim_file_lines")
        ingested_df = lookup_join(
            existing_df,
            new_files_df,
            ["delivery_id"],
            spread_by=["line_no"],
            how="left_semi",
        )
        lines_df = lines_df.join(
            ingested_df, ["delivery_id", "line_no"], "left_anti"
        ).select(lines_df.columns)
    lines_df.write.parquet(lines_path, mode="append")
    new_files_df.write.parquet(manifest_path, mode="append")

    temp_path = f"{data_dir}/_drafts/{uuid.uuid4().hex}"
    _read_code_file_lines(files_df).write.parquet(temp_path)
    archive_and_replace(
        spark.sparkContext, temp_path, table_path(data_dir, "code_file_lines"), data_dir
    )
    tables = ("code_file_lines", "claim_file_lines")
    counts = count_rows({table: read_table(spark, data_dir, table) for table in tables})
    return create_local_dataframe(
        spark, counts.items(), "table_name string, lines bigint"
    )


def load_landing_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    code_files: Sequence[str] = CODE_FILE_NAMES,
) -> DataFrame:
    """Overwrite the eight raw tables from the landing directory ``data_dir``; return load metrics.

    The metrics count files, loaded rows, rejected rows and characters in declared columns per
    table. A missing code file is logged and reported with a file count of 0. Each delivery's path
    is recorded in ``raw/source_files``.
    """
    store = TableStore(spark, output_dir)
    files_df = store.replace(
        SOURCE_FILES, _list_source_files(spark, data_dir, code_files)
    )
    load_raw_tables_from_lines(
        store,
        _read_delivery_lines(files_df.filter("is_delivery")),
        _read_code_file_lines(files_df),
    )
    store.commit()

    metrics = ("files", "rows_loaded", "rows_rejected", "stored_characters")
    dfs = [create_local_dataframe(spark, zip(LOADED_TABLES), "table_name string")]
    dfs.append(files_df.selectExpr("table_name", "1 AS files"))
    for table in LOADED_TABLES:
        name_sql = f"'{table}' AS table_name"
        length_sql = f"length(concat_ws('', {', '.join(RAW_COLUMNS[table])})) AS stored_characters"
        dfs.append(
            store.read(f"raw/{table}").selectExpr(
                name_sql, "1 AS rows_loaded", length_sql
            )
        )
        dfs.append(
            store.read(f"rejected/{table}").selectExpr(name_sql, "1 AS rows_rejected")
        )
    aggregations = (total(metric).alias(metric) for metric in metrics)
    return union_all(dfs, fill=True).groupBy("table_name").agg(*aggregations)


def write_landing_files(
    delivery_lines_df: DataFrame,
    code_lines_df: DataFrame,
    folder: str,
    code_files: Sequence[str] = CODE_FILE_NAMES,
) -> None:
    """Reconstruct the original files from the two line tables in a landing directory.

    Existing files are overwritten. Files that don't map to a raw table are skipped.
    """
    code_file_path = _map_name(F.col("file_name"), CODE_FILE_NAMES, code_files)
    delivery_path = F.format_string("%s/%d.csv", "target_table", "delivery_id")
    dfs = (
        code_lines_df.withColumn("path", code_file_path).filter("path IS NOT NULL"),
        delivery_lines_df.filter(
            F.col("target_table").isin(*DELIVERED_TABLES)
        ).withColumn("path", delivery_path),
    )
    write_whole_files(
        union_all(df.select("path", "line_no", "line") for df in dfs), folder
    )


def _list_source_files(
    spark: SparkSession, folder: str, code_files: Sequence[str]
) -> DataFrame:
    """Return a materialised listing of files that map to a raw table, with their ``table_name``."""
    path_parts = F.split("file_path", "/")
    parent = F.element_at(path_parts, -2)
    name = F.element_at(path_parts, -1)
    # Paths are URIs, where '+' is literal. Escape it so it isn't decoded as a space.
    decoded_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    is_delivery = parent.isin(*DELIVERED_TABLES)
    table = F.when(is_delivery, parent).otherwise(
        _map_name(decoded_name, code_files, CODE_FILES)
    )
    all_files_df = list_files(spark, folder).withColumns(
        {"table_name": table, "is_delivery": is_delivery, "delivery_id": _delivery_id()}
    )
    files_df = materialize(all_files_df.filter("table_name IS NOT NULL"))
    file_counts = dict(files_df.groupBy("table_name").count().collect())
    for table, file_name in zip(CODE_FILES, code_files):
        if table not in file_counts:
            logger.warning(
                "%s holds no %s, so %s gets no rows", folder, file_name, table
            )
        elif file_counts[table] > 1:
            raise ValueError(f"{folder} holds several files named {file_name}")
    return files_df


def _delivery_id() -> Column:
    return F.xxhash64("file_path", "modified_at")


def _read_delivery_lines(files_df: DataFrame) -> DataFrame:
    renames = {
        "table_name": "target_table",
        "modified_at": "received_at",
        "first_line": "header",
    }
    lines_df = read_numbered_lines(files_df).withColumnsRenamed(renames)
    return lines_df.select(get_table_schema("claim_file_lines").names)


def _read_code_file_lines(files_df: DataFrame) -> DataFrame:
    canonical_name = _map_name(F.col("table_name"), CODE_FILES, CODE_FILE_NAMES)
    lines_df = read_numbered_lines(files_df.filter("NOT is_delivery"))
    return lines_df.select(canonical_name.alias("file_name"), "line_no", "line")


def _map_name(
    name: Column, old_names: Sequence[str], new_names: Sequence[str]
) -> Column:
    """Map a name from ``old_names`` to ``new_names`` by position; return null if unmatched."""
    return F.coalesce(
        *(
            F.when(name == old, new)
            for old, new in zip(old_names, new_names, strict=True)
        )
    )
