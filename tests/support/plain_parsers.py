"""Single-process reference parsers that read the source file formats character by character."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

from claimloom.sources.schemas import DELIVERED_TABLES, RAW_COLUMNS
from tests.support.folders import Rows, Tables
from tests.support.made_up import BOM


def split(record: str) -> list[str] | None:
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in record:
        if character == '"':
            if state == "plain":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


@cache
def name_of(cell: str) -> str:
    """Normalize a header cell to a column name."""
    words = re.split(r"[\s/-]+", cell.strip().upper())
    return "".join(
        character
        for character in "_".join(words)
        if character.isalnum() or character == "_"
    )


def iter_delivered_files(lines: Rows) -> Iterator[tuple[dict, list[str], Rows]]:
    """Yield the header line, header cells and data lines of each delivered file."""
    lines_by_file = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        lines_by_file[line["delivery_id"], line["target_table"]].append(line)
    for header, *data_lines in lines_by_file.values():
        yield header, split(header["line"].removeprefix(BOM)) or [], data_lines


def load(tables: Tables) -> tuple[Tables, Tables]:
    """Parse all source files and return the accepted and rejected records, keyed by raw table."""
    accepted = defaultdict(list)
    rejected = defaultdict(list)

    def ingest_record(
        table: str, header_cells: list[str], source_row: dict, clean=lambda value: value
    ) -> None:
        fields, columns = split(source_row["line"]), [
            name_of(cell).lower() for cell in header_cells
        ]
        if not source_row["line"]:
            return
        if fields is None or len(fields) > len(header_cells):
            rejected[table].append(source_row)
            return
        fields += [""] * len(header_cells)
        values = {name: clean(fields[columns.index(name)]) for name in columns}
        accepted[table].append(
            source_row | {name: values.get(name) for name in RAW_COLUMNS[table]}
        )

    for header, header_cells, lines in iter_delivered_files(tables["claim_file_lines"]):
        if header["target_table"] in DELIVERED_TABLES:
            for line in lines:
                ingest_record(header["target_table"], header_cells, line)

    for table, file_name, skip_records, clean in (
        ("ccs_mappings", "ccsr.csv", 0, _strip_single_quotes),
        ("hcc_crosswalk", "hcc.csv", 3, str),
        ("icd9_to_icd10_gem", "gem.csv", 0, lambda value: value or None),
    ):
        header, *records = _join_multi_line_records(_get_file_lines(tables, file_name))[
            skip_records:
        ] or [""]
        for record in records:
            ingest_record(
                table, split(header.removeprefix(BOM)), {"line": record}, clean
            )

    accepted["icd10_codes"] = [
        {"icd10_code": line[:7].strip(), "description": line[7:].strip()}
        for line in _get_file_lines(tables, "icd10_codes.txt")
        if len(line) >= 7 and line[:7].strip()
    ]
    return accepted, rejected


def _get_file_lines(tables: Tables, file_name: str) -> list[str]:
    lines = sorted(tables["code_file_lines"], key=lambda line: line["line_no"])
    return [line["line"] for line in lines if line["file_name"] == file_name]


def _join_multi_line_records(lines: list[str]) -> list[str]:
    records = []
    for line in lines:
        if records and records[-1].count('"') % 2:
            records[-1] += "\n" + line
        else:
            records.append(line)
    return records


def _strip_single_quotes(value: str) -> str:
    is_quoted = len(value) > 1 and value[0] == value[-1] == "'" and "\n" not in value
    return value[1:-1] if is_quoted else value
