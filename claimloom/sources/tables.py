"""Readers for the input tables, each a file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.functions.text import quoted
from claimloom.sources.filesystem import exists
from claimloom.sources.schemas import sanitise_extra_column_names, get_table_schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, all_columns: bool = False
) -> DataFrame:
    """Read an input table using its declared schema.

    With ``all_columns``, undeclared columns from any of its files are appended as strings. This
    requires a schema merge, which inspects every file.
    """
    declared_schema = get_table_schema(table)
    path = table_path(data_dir, table)
    df = spark.read.schema(declared_schema).parquet(path)
    if not (all_columns and df.inputFiles()):
        return df
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    extra_schema = StructType(
        [f for f in merged_schema if f.name.lower() not in declared_schema.names]
    )
    if not extra_schema:
        return df
    full_df = spark.read.schema(StructType([*declared_schema, *extra_schema])).parquet(
        path
    )
    string_casts = (f"string({quoted(name)})" for name in extra_schema.names)
    column_names = [
        *declared_schema.names,
        *sanitise_extra_column_names(extra_schema.names),
    ]
    return full_df.selectExpr(*declared_schema.names, *string_casts).toDF(*column_names)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(get_table_schema(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str | None:
    """Return a fingerprint that changes when any file under the paths is added, removed or rewritten.

    Uses only file paths, sizes and modification times, so no contents are read. Returns None if
    none of the paths exists.
    """
    paths = [path for path in paths if exists(spark.sparkContext, path)]
    if not paths:
        return None
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(paths)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    count, size, digest = files_df.agg(
        F.count("*"), F.sum("length"), F.hex(digest)
    ).first()
    return f"{count} files, {size} bytes, digest {digest}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
