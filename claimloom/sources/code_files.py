"""Parsers for each published code file format, reading from tables of ``line_no`` and ``line``.

Every parser returns one row per record: ``SOURCE_COLUMNS``, then the file's columns as strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.csv import (
    drop_byte_order_mark,
    fields_at,
    header_name,
    reject_reason,
    split_csv_record,
    toggles_quoting,
)
from claimloom.functions.text import strip_white_space
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.schemas import RAW_COLUMNS
from claimloom.sources.scratch import materialize

# A record's starting line number, raw text and reject reason (null for valid records).
SOURCE_COLUMNS = ("line_no", "line", "reject_reason")

CODE_WIDTH = 7
CROSSWALK_PREAMBLE_RECORDS = 3

_LINES_PER_BLOCK = 8192


def parse_icd10_codes(lines: DataFrame) -> DataFrame:
    """Parse the fixed-width ICD-10 code list, skipping lines that are too short or have no code."""
    records = lines.filter(F.length("line") >= CODE_WIDTH).select(
        "line_no",
        "line",
        F.lit(None).cast("string").alias("reject_reason"),
        strip_white_space(F.left("line", F.lit(CODE_WIDTH))).alias("icd10_code"),
        strip_white_space(F.substr("line", F.lit(CODE_WIDTH + 1))).alias("description"),
    )
    return records.filter("icd10_code != ''")


def parse_ccsr_mappings(lines: DataFrame) -> DataFrame:
    """Parse the CCSR mapping CSV, stripping the single quotes that enclose its codes."""
    return parse_csv(
        lines,
        RAW_COLUMNS["ccs_mappings"],
        clean=lambda value: F.regexp_replace(value, r"\A'([^\n]*)'\z", "$1"),
    )


def parse_hcc_crosswalk(lines: DataFrame) -> DataFrame:
    """Parse the HCC crosswalk CSV after its preamble. Footnotes load as rows; staging drops them."""
    return parse_csv(
        lines, RAW_COLUMNS["hcc_crosswalk"], preamble=CROSSWALK_PREAMBLE_RECORDS
    )


def parse_translations(lines: DataFrame) -> DataFrame:
    """Parse the ICD-9 to ICD-10 mapping CSV, converting empty fields to null."""
    return parse_csv(
        lines,
        RAW_COLUMNS["icd9_to_icd10_gem"],
        clean=lambda value: F.when(value != "", value),
    )


# Maps each raw code table to its file name and parser.
CODE_FILES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "icd10_codes": ("icd10_codes.txt", parse_icd10_codes),
    "ccs_mappings": ("ccsr.csv", parse_ccsr_mappings),
    "hcc_crosswalk": ("hcc.csv", parse_hcc_crosswalk),
    "icd9_to_icd10_gem": ("gem.csv", parse_translations),
}
CODE_FILE_NAMES = tuple(file_name for file_name, _ in CODE_FILES.values())


def parse_code_file(code_file_lines: DataFrame, table: str) -> DataFrame:
    """Filter ``code_file_lines`` to the source file for ``table`` and parse all of its records."""
    file_name, parse = CODE_FILES[table]
    return parse(
        code_file_lines.filter(F.col("file_name") == file_name).select(
            "line_no", "line"
        )
    )


def released_table(code_file_lines: DataFrame, table: str) -> DataFrame:
    """Build a raw code table from the valid records in its source file.

    The result is materialized; otherwise every pushed-down filter would parse the lines again.
    """
    records = parse_code_file(code_file_lines, table)
    return materialize(
        records.filter("reject_reason IS NULL").select(*RAW_COLUMNS[table])
    )


def parse_csv(
    lines: DataFrame,
    columns: Sequence[str],
    *,
    preamble: int = 0,
    clean: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Parse one CSV file whose quoted fields may span lines.

    Args:
        lines: the file's lines.
        columns: the columns to return first, filled with null if missing from the header. Any
            extra header columns follow, with lower-cased names.
        preamble: the number of records before the header.
        clean: a transformation applied to every field value.
    """
    records = join_continued_lines(lines)
    header_line_no, header_names = _find_header(records, preamble)
    file_columns = [
        name.lower()
        for name in header_names
        if name and name.lower() not in SOURCE_COLUMNS
    ]
    output_columns = list(dict.fromkeys((*columns, *file_columns)))
    positions = [
        header_names.index(name) + 1 if name in header_names else 0
        for name in map(str.upper, output_columns)
    ]
    return (
        records.filter(
            (F.col("line_no") > F.lit(header_line_no)) & (F.col("line") != "")
        )
        .withColumn("fields", split_csv_record(F.col("line")))
        .withColumns(
            {
                "reject_reason": reject_reason(
                    F.col("fields"), F.lit(len(header_names))
                ),
                "arranged": F.transform(fields_at("fields", F.lit(positions)), clean),
            }
        )
        .selectExpr(
            *SOURCE_COLUMNS,
            *(
                f"get(arranged, {index}) AS `{name}`"
                for index, name in enumerate(output_columns)
            ),
        )
    )


def join_continued_lines(lines: DataFrame) -> DataFrame:
    """Merge each multiline CSV record into one row, keeping its first line number.

    A line continues a record if an odd number of preceding lines toggled the quote state. That
    count is a running total, so no sequential scan is needed. An unterminated quote invalidates
    only its own line.
    """
    is_quote_toggle = toggles_quoting(F.col("line"))
    if lines.filter(is_quote_toggle).isEmpty():
        return lines
    lines_with_counts = with_running_totals(
        lines.withColumn("toggles", is_quote_toggle.cast("int")),
        ["toggles"],
        order="line_no",
        block=F.floor(F.col("line_no") / _LINES_PER_BLOCK),
    )
    preceding_toggles = F.expr("running_toggles - toggles")
    is_unterminated = F.expr(
        "running_toggles = overall_toggles AND overall_toggles % 2 = 1"
    )
    is_single_line = (~is_quote_toggle & (preceding_toggles % 2 == 0)) | is_unterminated
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return materialize(
        lines_with_counts.groupBy(
            F.floor(preceding_toggles / 2), F.when(is_single_line, F.col("line_no"))
        )
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
        .select("line_no", "line")
    )


def _find_header(records: DataFrame, preamble: int) -> tuple[int | None, list[str]]:
    """Return the line number and column names of the first non-empty record after the preamble."""
    candidates = records.filter("line != ''")
    if preamble:
        preamble_end = (
            records.orderBy("line_no").limit(preamble).agg(F.max("line_no")).scalar()
        )
        candidates = candidates.filter(F.col("line_no") > preamble_end)
    header_names = F.transform(
        split_csv_record(drop_byte_order_mark("line")), header_name
    )
    header = (
        candidates.orderBy("line_no")
        .limit(1)
        .select("line_no", header_names.alias("names"))
        .first()
    )
    return (header.line_no, header.names or []) if header else (None, [])
