"""Read and write directories of CSV files that share a header, preserving values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.csv import BYTE_ORDER_MARK, header_name, toggles_quoting
from claimloom.sources.tables import create_local_dataframe

# By default, Spark escapes with a backslash and trims values on write.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_files(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    line_ending: str | None = None,
) -> DataFrame:
    """Read CSV files as non-null string columns with normalised, lower-case names.

    Large files are read in splits. The read fails if the files' headers do not match.

    Args:
        spark: the Spark session.
        path: a file, directory or glob pattern.
        multi_line: whether quoted fields may contain line breaks. If true, the files are scanned
            for such fields first, and only files that contain one are read without splitting.
        line_ending: the record delimiter. If omitted, it is detected per file, and line breaks
            inside fields may be converted to line feeds.
    """
    options = _RFC_4180_OPTIONS | {"lineSep": line_ending, "enforceSchema": False}
    df = spark.read.csv(path, multiLine=multi_line, **options)
    if multi_line:
        is_multi_line = F.col("_metadata.file_path").isin(
            _find_multi_line_files(spark, path, line_ending)
        )
        splittable_df = spark.read.csv(path, df.schema, **options)
        df = df.filter(is_multi_line).union(splittable_df.filter(~is_multi_line))
    header_df = create_local_dataframe(
        spark, [(column,) for column in df.columns], "cell string"
    )
    column_names = [
        row[0]
        for row in header_df.select(F.lower(header_name(F.col("cell")))).collect()
    ]
    return df.toDF(*column_names).fillna("")


def write_csv_files(
    df: DataFrame, path: str, *, rows_per_file: int = 1_000_000
) -> None:
    """Write string columns to a new directory as CSV files with a BOM and an upper-case header."""
    first_column, *other_columns = (name.upper() for name in df.columns)
    writer = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write
    writer.options(**_RFC_4180_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, lineSep="\n", emptyValue=""
    )


def _find_multi_line_files(
    spark: SparkSession, path: str, line_ending: str | None
) -> list[str]:
    """Return the paths of files that have a line break inside a quoted field."""
    unbalanced_lines = spark.read.text(path, lineSep=line_ending).filter(
        toggles_quoting(F.col("value"))
    )
    return [
        file
        for (file,) in unbalanced_lines.select("_metadata.file_path")
        .distinct()
        .collect()
    ]
