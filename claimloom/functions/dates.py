"""Column expressions for dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import matches_fully

SECONDS_PER_DAY = 86_400


def parse_date(name: str) -> Column:
    """Parse a ``YYYYMMDD`` string column as a date, returning null for invalid values."""
    iso_sql = (
        f"concat(left({name}, 4), '-', substr({name}, 5, 2), '-', substr({name}, 7))"
    )
    return F.when(
        matches_fully(name, "(?!0000)[0-9]{8}"), F.expr(f"try_cast({iso_sql} AS date)")
    )


def service_month() -> Column:
    """Truncate the claim's service end date to the first day of the month."""
    return F.trunc("claim_thru_date", "month")


def service_year() -> Column:
    """Return the year of the claim's service end date."""
    return F.year("claim_thru_date")


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
