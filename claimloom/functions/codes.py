"""Column expressions for diagnosis codes and their categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import or_empty

# Regex patterns for well-formed diagnosis codes.
ICD9_PATTERN = "[0-9VE][0-9A-Z]{2,4}"
ICD10_PATTERN = "[A-Z0-9.]{3,8}"

UNMAPPED = "UNMAPPED"


def clean_code(code: Column | str) -> Column:
    """Trim and uppercase a code, preserving dots."""
    return F.upper(F.trim(code))


def bare_code(code: Column | str) -> Column:
    """Normalise a code to uppercase alphanumerics to match the GEM crosswalk; null becomes ''."""
    return F.regexp_replace(F.upper(or_empty(code)), "[^A-Z0-9]", "")


def clinical_category(primary_category: Column | str = "ccsr_category_1") -> Column:
    """Return a diagnosis's reporting category: its first CCSR category, or ``UNMAPPED``."""
    return F.coalesce(primary_category, F.lit(UNMAPPED))


def condition_code(
    mapped_code: Column | str = "mapped_icd10_code",
    billed_code: Column | str = "diagnosis_code",
) -> Column:
    """Return a diagnosis's reporting code: the mapped ICD-10 code, or else the billed code."""
    return F.coalesce(mapped_code, billed_code)
