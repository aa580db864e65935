"""Tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimloom.functions.codes import bare_code, clean_code
from claimloom.functions.csv import header_name, split_csv_record
from claimloom.functions.dates import parse_date, utc_date
from claimloom.functions.numbers import equal_share, rounded_ratio, parse_decimal
from claimloom.functions.text import (
    surrogate_key,
    matches_fully,
    sorted_array_join,
    strip_white_space,
)
from claimloom.sources.tables import create_local_dataframe
from tests.support import plain_parsers


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps each input to its expected value."""

    def assert_expression_results(expression, cases, input_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], f"x {input_type}"
        )
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression).collect())))
            == cases
        )

    return assert_expression_results


def test_parse_date_requires_valid_ascii_yyyymmdd(check):
    valid = {
        "20080229": date(2008, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20090229",
        "00000101",
        "99999999",
        "2009-03-04",
        "200903",
        " 20090101",
        "20090101\n",
    ]
    check(
        parse_date("x"), valid | dict.fromkeys([*invalid, "２００９０１０１", "", None])
    )


def test_amounts_are_rounded_half_away_from_zero(check):
    valid = {
        "98.50": 99,
        "-0.5": -1,
        " +12 ": 12,
        ".49": 0,
        "7.": 7,
        "1.5e2": 150,
        "5E-1": 1,
    }
    extreme = {
        "9" * 38: 10**38 - 1,
        "9" * 39: None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    invalid = dict.fromkeys(
        ["N/A", "$40.00", "40,00", "\t1", "1e", "NaN", "1d", ".", "", None]
    )
    check(parse_decimal("x"), valid | extreme | invalid)


def test_shares_and_ratios_use_decimal_rounding(check):
    shares = {
        Decimal(1): Decimal("0.007813"),
        Decimal(-1): Decimal("-0.007813"),
        None: None,
    }
    check(equal_share("x", F.lit(128).cast("long")), shares, "decimal(38,0)")
    check(rounded_ratio(F.lit(1), "x", 4), {32: 0.0313, 3: 0.3333, 0: None}, "bigint")


def test_code_normalization(check):
    check(clean_code("x"), {" v10.2 ": "V10.2", "\t401": "\t401", "straße": "STRASSE"})
    check(bare_code("x"), {" v10.2 ": "V102", "é-?": "", None: ""})


def test_pattern_must_match_entire_string(check):
    check(
        matches_fully("x", "A|B1"),
        {"A": True, "B1": True, "A1": False, "A\n": False, None: None},
    )


def test_surrogate_key_hashes_null_as_empty_string(check):
    digest = md5(b"|7").hexdigest()
    check(surrogate_key("x", F.lit("7")), {None: digest, "": digest})


def test_sorted_array_join_sorts_by_code_point_and_never_returns_null(check):
    check(
        sorted_array_join("x"),
        {("2", "10", ""): ", 10, 2", (): "", None: ""},
        "array<string>",
    )


def test_strips_unicode_whitespace(check):
    long_gap = "a" + " " * 100_000 + "b"
    check(
        strip_white_space("x"), {"\t\N{NO-BREAK SPACE}a b\n": "a b", long_gap: long_gap}
    )


def test_utc_date_ignores_session_time_zone(check):
    check(
        utc_date("x"),
        {datetime(2010, 7, 2, 0, 30, tzinfo=UTC): date(2010, 7, 2)},
        "timestamp",
    )


def test_header_cells_are_normalized_to_column_names(check):
    names = {" Clm / Id* ": "CLM_ID", "'ICD-10-CM CODE'": "ICD_10_CM_CODE"}
    check(header_name(F.col("x")), names | {"a\r\nö": "A_Ö", "*": ""})


def test_split_csv_record_matches_reference_parser(check):
    records = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    records.append('"' + 'long "" ' * 20_000 + '",end')
    check(
        split_csv_record(F.col("x")),
        {record: plain_parsers.split(record) for record in records},
    )
