"""Map ICD-9 codes to ICD-10 codes, clinical categories (CCSR) and risk categories (HCC).

The code tables are joined to each other first, so a diagnosis needs a single lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimloom.functions.codes import clean_code
from claimloom.functions.numbers import parse_decimal
from claimloom.operators.dedupe import get_min_row_per_key

# Flags used to rank translations, in priority order. Lower values are preferred.
PREFERENCE_ORDER = ("approximate", "combination", "scenario", "choice_list")

_FLAGS = ("approximate", "no_map", "combination", "scenario", "choice_list")


def get_usable_translations(gem: DataFrame) -> DataFrame:
    """Clean the candidate translations and keep those with both codes and ``no_map = 0``."""
    codes = {name: clean_code(name) for name in ("icd9_code", "icd10_code")}
    flags = {name: parse_decimal(name) for name in _FLAGS}
    cleaned = gem.selectExpr(*codes, *flags).withColumns(codes | flags)
    # A predicate on icd9_code alone would propagate across later joins and run on every diagnosis.
    return cleaned.filter("'' NOT IN (icd9_code, icd10_code) AND no_map = 0")


def select_best_translations(gem: DataFrame) -> DataFrame:
    """Select the most exact and simplest usable translation for each ICD-9 code."""
    best = get_min_row_per_key(
        get_usable_translations(gem), "icd9_code", [*PREFERENCE_ORDER, "icd10_code"]
    )
    return best.selectExpr("*", "1 AS mapping_rank", "true AS is_preferred_mapping")


def clinical_lookup(translations: DataFrame, ccsr_mappings: DataFrame) -> DataFrame:
    """Build a lookup from each translated ``icd9_code`` to its ICD-10 code and CCSR categories."""
    translated = translations.selectExpr(
        "icd9_code",
        "icd10_code AS mapped_icd10_code",
        *(f"{flag} AS icd9_to_icd10_{flag}" for flag in PREFERENCE_ORDER),
        "true AS has_icd9_to_icd10_map",
    )
    return _join_mappings(
        translated, ccsr_mappings.drop("default_assignment_rationale"), "has_ccsr_match"
    )


def with_risk_categories(lookup: DataFrame, hcc_mappings: DataFrame) -> DataFrame:
    """Add each ICD-10 code's category under every risk model to a clinical lookup."""
    return _join_mappings(lookup, hcc_mappings, "has_hcc_match")


def _join_mappings(lookup: DataFrame, mappings: DataFrame, flag_col: str) -> DataFrame:
    columns = [name for name in mappings.columns if not name.startswith("icd10_")]
    flagged = mappings.selectExpr(
        "icd10_code AS mapped_icd10_code", *columns, f"true AS {flag_col}"
    )
    return lookup.join(flagged, "mapped_icd10_code", "left")
