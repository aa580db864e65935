"""Column expressions for strings: blank checks, regex matching, hash keys and array joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "
WHITE_SPACE = r"\p{IsWhite_Space}"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Spaces count as content."""
    return or_empty(text) != ""


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return or_empty(F.trim(text)) == ""


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def concat_key(*columns: Column | str) -> Column:
    """Concatenate columns with '|', treating nulls as empty strings."""
    return F.concat_ws("|", *map(or_empty, columns))


def surrogate_key(*columns: Column | str) -> Column:
    """Build a surrogate key as the MD5 hex digest of :func:`concat_key`."""
    return F.md5(concat_key(*columns))


def compact_binary_key(text: Column) -> Column:
    """Encode a string as a binary grouping key, halving the size of lowercase hex such as hashes.

    Distinct strings cannot collide: packed hex is prefixed with a byte that never occurs in UTF-8.
    """
    packed = F.unhex(text)
    is_hex = F.lower(F.hex(packed)) == text
    return F.when(is_hex, F.concat(F.lit(b"\xff"), packed)).otherwise(
        text.cast("binary")
    )


def sorted_array_join(values: Column | str) -> Column:
    """Join array elements in code-point order, returning '' for an empty or null array."""
    return or_empty(F.array_join(F.sort_array(values), LIST_SEPARATOR))
