"""Column expressions for parsing CSV with RFC 4180 quoting.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each delivered
file has its own header and malformed records must be rejected, so records are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import (
    WHITE_SPACE,
    matches_fully,
    or_empty,
    strip_white_space,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"(?>{_FIELD})(?:,(?>{_FIELD}))*+"


def drop_byte_order_mark(text: Column | str) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def split_csv_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        matches_fully(record, _RECORD), F.transform(raw_fields, _unquote)
    )


def reject_reason(fields: Column, header_field_count: Column) -> Column:
    """Return the reject reason for a :func:`split_csv_record` result, or null if it is valid."""
    has_extra_fields = F.size(fields) > header_field_count
    return F.when(fields.isNull(), "broken_quoting").when(
        has_extra_fields, "too_many_fields"
    )


def toggles_quoting(line: Column) -> Column:
    """Check whether a line has unbalanced quotes, i.e. opens or closes a multiline field."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def fields_at(fields: Column | str, positions: Column | str) -> Column:
    """Select fields by 1-based position, returning '' past the last field and null for position 0.

    Using one array for all columns keeps the generated code small enough for the JVM to compile.
    """
    return F.transform(
        positions, lambda pos: F.when(pos > 0, or_empty(F.get(fields, pos - 1)))
    )


def header_name(cell: Column) -> Column:
    """Normalise a header cell to a column name, e.g. ' Clm / Id*' becomes 'CLM_ID'."""
    underscored = F.regexp_replace(
        strip_white_space(F.upper(cell)), rf"[{WHITE_SPACE}/\-]+", "_"
    )
    return F.regexp_replace(underscored, r"[^\p{L}\p{N}_]", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
