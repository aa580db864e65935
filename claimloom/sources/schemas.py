"""Declared schemas of the input tables. All raw columns are strings; staging casts them."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DIAGNOSIS_COLUMNS = (
    "admtng_icd9_dgns_cd",
    *(f"icd9_dgns_cd_{n}" for n in range(1, 11)),
)

CCSR_CATEGORY_COLUMNS = tuple(f"ccsr_category_{n}" for n in range(1, 7))

_FACILITY_COLUMNS = (
    "desynpuf_id",
    "clm_id",
    "segment",
    "clm_from_dt",
    "clm_thru_dt",
    "prvdr_num",
    "clm_pmt_amt",
    "at_physn_npi",
    *DIAGNOSIS_COLUMNS,
)

# Columns of each raw table, in schema order. Column order breaks ties between versions of a row.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "beneficiary_summary": (
        "desynpuf_id",
        "bene_birth_dt",
        "bene_death_dt",
        "bene_sex_ident_cd",
        "bene_race_cd",
        "bene_esrd_ind",
        "sp_state_code",
        "bene_county_cd",
    ),
    "claims_inpatient": _FACILITY_COLUMNS,
    "claims_outpatient": _FACILITY_COLUMNS,
    "claims_carrier": (
        "desynpuf_id",
        "clm_id",
        "clm_from_dt",
        "clm_thru_dt",
        *(f"icd9_dgns_cd_{n}" for n in range(1, 9)),
        "prf_physn_npi_1",
        "hcpcs_cd_1",
    ),
    "icd10_codes": ("icd10_code", "description"),
    "ccs_mappings": (
        "icd_10_cm_code",
        "icd_10_cm_code_description",
        "default_ccsr_category_ip",
        "default_ccsr_category_description_ip",
        "default_ccsr_category_op",
        "default_ccsr_category_description_op",
        *(
            name + suffix
            for name in CCSR_CATEGORY_COLUMNS
            for suffix in ("", "_description")
        ),
        "rationale_for_default_assignment",
    ),
    "hcc_crosswalk": (
        "diagnosis_code",
        "description",
        "cms_hcc_esrd_model_category_v21",
        "cms_hcc_esrd_model_category_v24",
        "cms_hcc_model_category_v22",
        "cms_hcc_model_category_v24",
        "cms_hcc_model_category_v28",
        "rxhcc_model_category_v05",
        "rxhcc_model_category_v08",
    ),
    "icd9_to_icd10_gem": (
        "icd9_code",
        "icd10_code",
        "approximate",
        "no_map",
        "combination",
        "scenario",
        "choice_list",
    ),
    "hcc_coefficients": ("payment_year", "hcc_category", "hcc_coefficient"),
    "hcc_hierarchies": ("payment_year", "hcc_category", "superseded_hcc_category"),
    "claim_receipts": ("claim_type", "desynpuf_id", "clm_id", "received_dt"),
}

# Columns that trace a delivered record back to its source file and line.
LINEAGE_COLUMNS = ("delivery_id", "line_no")

ENROLMENT_TABLE = "beneficiary_summary"
FACILITY_TYPES = ("inpatient", "outpatient")
CLAIM_TYPES = (*FACILITY_TYPES, "carrier")
CLAIM_TABLES = {claim_type: f"claims_{claim_type}" for claim_type in CLAIM_TYPES}

# Tables loaded incrementally from delivered files.
DELIVERED_TABLES = (ENROLMENT_TABLE, *CLAIM_TABLES.values())

_LINE_SCHEMAS = {
    "code_file_lines": StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType()),
    "claim_file_lines": StructType()
    .add("delivery_id", LongType())
    .add("target_table", StringType())
    .add("received_at", TimestampType())
    .add("line_no", LongType())
    .add("line", StringType())
    # Optional: a copy of the file's first line, so that each line can be parsed independently.
    .add("header", StringType()),
}

# Names reserved for columns added during loading and staging.
_DERIVED_COLUMNS = (
    "beneficiary_id beneficiary_pk birth_date death_date sex_code race_code esrd_indicator "
    "claim_type claim_id claim_pk claim_segment claim_from_date claim_thru_date has_own_key "
    "claim_payment_amount admitting_icd9_diagnosis_code primary_icd9_diagnosis_code "
    "is_header is_record reject_reason route is_stored key_bucket by_key_bucket"
).split()


def get_table_columns(*tables: str) -> tuple[str, ...]:
    """Return the distinct column names of the given raw tables, in order of first appearance."""
    return tuple(dict.fromkeys(name for table in tables for name in RAW_COLUMNS[table]))


CLAIM_COLUMNS = get_table_columns(*CLAIM_TABLES.values())


def sanitise_extra_column_names(names: Iterable[str]) -> list[str]:
    """Sanitise the names of undeclared raw columns, appending ``_raw`` to resolve collisions."""
    line_columns = _LINE_SCHEMAS["claim_file_lines"].names
    reserved = {*get_table_columns(*DELIVERED_TABLES), *line_columns, *_DERIVED_COLUMNS}
    sanitised = []
    for name in (re.sub(r"\W", "_", name) for name in names):
        while name.lower() in reserved:
            name += "_raw"
        reserved.add(name.lower())
        sanitised.append(name)
    return sanitised


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    if table in _LINE_SCHEMAS:
        return _LINE_SCHEMAS[table]
    return StructType([StructField(name, StringType()) for name in RAW_COLUMNS[table]])
