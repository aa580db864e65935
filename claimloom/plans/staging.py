"""Staging: deduplicate the raw tables into one typed row per beneficiary, claim and code.

Versions are compared on the raw string values of all columns. Deduplication is therefore
independent of row order and arrival time, so incremental merges and streaming produce the same
tables as a full build.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import ICD10_PATTERN
from claimloom.functions.dates import parse_date
from claimloom.functions.numbers import parse_decimal
from claimloom.functions.text import (
    surrogate_key,
    is_non_empty,
    concat_key,
    matches_fully,
    quoted,
)
from claimloom.operators.dedupe import (
    get_max_row_per_key,
    get_min_row_per_key,
    deduplicate_hot_keys,
)
from claimloom.operators.joins import union_all
from claimloom.operators.sieve import with_possible_match
from claimloom.operators.sizing import estimate_sort_partitions
from claimloom.sources.parquet import short_splits
from claimloom.sources.schemas import CLAIM_COLUMNS, CLAIM_TABLES, RAW_COLUMNS
from claimloom.sources.scratch import materialize

CLAIM_KEY = ("claim_type", "beneficiary_id", "claim_id")

# Deduplication key and leading sort columns for combined claims.
_RAW_CLAIM_KEY = ("desynpuf_id", "clm_id", "claim_type")
_CLAIM_ORDER = ("clm_thru_dt", "clm_from_dt")

# Leading sort columns for deduplicating enrolment records.
ENROLMENT_ORDER = ("bene_death_dt", "bene_birth_dt")

# The columns that staging derives from an enrolment record and from a combined claim.
MEMBER_COLUMNS = (
    "beneficiary_pk",
    "beneficiary_id",
    "birth_date",
    "death_date",
    "sex_code",
    "race_code",
    "esrd_indicator",
)
_TYPED_CLAIM_COLUMNS = (
    "claim_pk",
    "has_own_key",
    "claim_id",
    "claim_from_date",
    "claim_thru_date",
    "claim_payment_amount",
)

# Maps each risk model's staged column name to its raw crosswalk column.
RISK_MODELS = {
    "cms_hcc_esrd_v21": "cms_hcc_esrd_model_category_v21",
    "cms_hcc_esrd_v24": "cms_hcc_esrd_model_category_v24",
    "cms_hcc_v22": "cms_hcc_model_category_v22",
    "cms_hcc_v24": "cms_hcc_model_category_v24",
    "cms_hcc_v28": "cms_hcc_model_category_v28",
    "rxhcc_v05": "rxhcc_model_category_v05",
    "rxhcc_v08": "rxhcc_model_category_v08",
}
CURRENT_MODEL = "cms_hcc_v28"

# Column renames for the clinical category (CCSR) table; other columns keep their names.
_CCSR_NAMES = {
    "icd_10_cm_code": "icd10_code",
    "icd_10_cm_code_description": "icd10_description",
    "default_ccsr_category_description_ip": "default_ccsr_description_ip",
    "default_ccsr_category_description_op": "default_ccsr_description_op",
    "rationale_for_default_assignment": "default_assignment_rationale",
}


def stage_beneficiaries(enrolment: DataFrame) -> DataFrame:
    """Deduplicate enrolment records by id, preferring a record with a death date.

    The result has the typed columns first, followed by the raw columns.
    """
    typed_columns = {
        "beneficiary_pk": surrogate_key("desynpuf_id"),
        "beneficiary_id": F.col("desynpuf_id"),
        "birth_date": parse_date("bene_birth_dt"),
        "death_date": parse_date("bene_death_dt"),
        "sex_code": F.col("bene_sex_ident_cd"),
        "race_code": F.col("bene_race_cd"),
        "esrd_indicator": F.col("bene_esrd_ind"),
    }
    deduped = get_max_row_per_key(enrolment, ["desynpuf_id"], ENROLMENT_ORDER)
    return deduped.withColumns(typed_columns).selectExpr(
        *MEMBER_COLUMNS, *map(quoted, enrolment.columns)
    )


def get_raw_columns(staged: DataFrame) -> list[str]:
    """Return the source columns needed to restage beneficiaries or claims."""
    return [
        name
        for name in staged.columns
        if name not in (*MEMBER_COLUMNS, *_TYPED_CLAIM_COLUMNS)
    ]


def alive_in(year: Column | int) -> Column:
    """Return whether a staged beneficiary has no recorded death before the given year."""
    return F.isnull("death_date") | (F.year("death_date") >= year)


def combine_claims(
    tables: Mapping[str, DataFrame], *, extras: bool = False
) -> DataFrame:
    """Union raw claim tables, keyed by claim type, with ``claim_type`` and every raw claim column.

    Columns missing from a type are null. The combined table needs one shuffle instead of three.
    With ``extras``, each table's undeclared columns are appended as ``<claim type>:<name>``.
    """

    def align_schema(claim_type: str, table: DataFrame) -> DataFrame:
        declared = set(table.columns) & set(RAW_COLUMNS[CLAIM_TABLES[claim_type]])
        columns = (
            name if name in declared else f"string(NULL) AS {name}"
            for name in CLAIM_COLUMNS
        )
        extra_columns = (
            name for name in table.columns if extras and name not in declared
        )
        extra_exprs = (
            f"{quoted(name)} AS {quoted(f'{claim_type}:{name}')}"
            for name in extra_columns
        )
        return table.selectExpr(f"'{claim_type}' AS claim_type", *columns, *extra_exprs)

    return union_all(map(align_schema, tables, tables.values()), fill=extras)


def stage_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate combined claims by latest end date and add the typed columns."""
    keys = ["clm_id", "desynpuf_id", "claim_type"]
    return with_typed_claim_columns(get_max_row_per_key(claims, keys, _CLAIM_ORDER))


def stage_claims_with_partitioning(
    claims: DataFrame, partition_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as :func:`stage_claims`, with ``partition_fn`` as the only shuffle.

    ``partition_fn`` must partition the claims by their ids, or by columns it derives from them.
    """
    partitioned = partition_fn(
        deduplicate_hot_keys(claims, _RAW_CLAIM_KEY, _CLAIM_ORDER)
    )
    derived_columns = [
        name for name in partitioned.columns if name not in claims.columns
    ]
    deduped = get_max_row_per_key(
        partitioned, [*_RAW_CLAIM_KEY, *derived_columns], _CLAIM_ORDER
    )
    return with_typed_claim_columns(deduped.drop(*derived_columns))


def in_beneficiary_order(claims: DataFrame) -> DataFrame:
    """Range-partition combined claims by beneficiary; a very long history spans partitions.

    Claims that may share a key come first. The partition count scales with the input so that
    partition size stays bounded. This also bounds file size and downstream task memory, since an
    input split can't divide a row group.
    """
    flagged = claims.withColumn("has_own_key", _has_unique_key())
    return flagged.repartitionByRange(
        estimate_sort_partitions(claims), "has_own_key", *_RAW_CLAIM_KEY
    )


def claim_version() -> Column:
    """Return a combined claim's content as a sortable struct; staging keeps the maximum."""
    sort_columns = dict.fromkeys(("clm_thru_dt", "clm_from_dt", *CLAIM_COLUMNS))
    return F.struct(
        *(name for name in sort_columns if name not in ("desynpuf_id", "clm_id"))
    )


def claim_hash(
    beneficiary_col: str = "beneficiary_id", claim_col: str = "claim_id"
) -> Column:
    """Compute ``claim_pk``. It doesn't compress, so it is cheaper to recompute than to shuffle."""
    carrier_key = F.when(
        F.col("claim_type") == "carrier", surrogate_key(beneficiary_col, claim_col)
    )
    return carrier_key.otherwise(surrogate_key(beneficiary_col, claim_col, "segment"))


def with_typed_claim_columns(claims: DataFrame) -> DataFrame:
    """Add the surrogate key, ids, dates, payment amount and ``has_own_key`` to combined claims.

    The key excludes the claim type and treats null as empty, so a few claims collide and share
    their cost and categories. A carrier claim with two non-empty ids without '|' never collides.
    """
    return claims.withColumns(
        {
            "claim_pk": claim_hash("desynpuf_id", "clm_id"),
            "has_own_key": _has_unique_key(),
            "beneficiary_id": F.col("desynpuf_id"),
            "claim_id": F.col("clm_id"),
            "claim_from_date": parse_date("clm_from_dt"),
            "claim_thru_date": parse_date("clm_thru_dt"),
            "claim_payment_amount": parse_decimal("clm_pmt_amt"),
        }
    )


def split_by_key_uniqueness(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed claims into those that may share a ``claim_pk`` and those with a unique one.

    Most claims have a unique key and need no shuffle by key. Spark pushes both filters down to
    the scans.
    """
    return claims.filter("NOT has_own_key"), claims.filter("has_own_key")


def refine_unique_key_flag(claims: DataFrame) -> DataFrame:
    """Also set ``has_own_key`` on materialized claims whose key is unique in the actual data.

    The check shuffles only a 64-bit hash per claim, so a few unique keys may still be treated as
    shared (false positives). The ``is_settled`` column tells downstream steps that it has run.
    """
    hashed = claims.withColumns(
        {"_key": F.xxhash64("claim_pk"), "is_settled": F.lit(True)}
    )
    key_counts = hashed.filter("NOT has_own_key").groupBy("_key").count()
    with short_splits(claims.sparkSession):
        duplicate_keys = materialize(key_counts.filter("count > 1"))
    flagged = with_possible_match(hashed, duplicate_keys, ["_key"], "_met")
    return flagged.withColumn("has_own_key", F.expr("has_own_key OR NOT _met")).drop(
        "_key", "_met"
    )


def billing_provider() -> Column:
    """Return a combined claim's billing provider: the facility, falling back to the physician."""
    return F.coalesce("prvdr_num", "prf_physn_npi_1")


def claim_group_key(
    beneficiary_col: str = "beneficiary_id", claim_col: str = "claim_id"
) -> Column:
    """Return a key that groups all versions of a claim with all claims that may share its hash.

    A change to a claim affects only claims in the same group.
    """
    return F.substring_index(concat_key(beneficiary_col, claim_col), "|", 2)


def select_claims_by_type(staged_claims: DataFrame, claim_type: str) -> DataFrame:
    """Filter staged claims to one type and select only that type's columns."""
    columns = claim_type_select_exprs(staged_claims, claim_type)
    return staged_claims.filter(f"claim_type = '{claim_type}'").selectExpr(*columns)


def claim_type_select_exprs(staged_claims: DataFrame, claim_type: str) -> list[str]:
    """Return SQL select expressions for a claim type's derived, declared and extra columns."""
    date_columns = ["claim_from_date", "claim_thru_date"]
    facility_exprs = ["segment AS claim_segment", *date_columns, "claim_payment_amount"]
    primary_diagnosis = "icd9_dgns_cd_1 AS primary_icd9_diagnosis_code"
    typed_exprs = {
        "inpatient": [
            *facility_exprs,
            "admtng_icd9_dgns_cd AS admitting_icd9_diagnosis_code",
        ],
        "outpatient": [*facility_exprs, primary_diagnosis],
        "carrier": [*date_columns, primary_diagnosis],
    }[claim_type]
    prefix = f"{claim_type}:"
    extra_columns = (name for name in staged_claims.columns if name.startswith(prefix))
    extra_exprs = (
        f"{quoted(name)} AS {quoted(name.removeprefix(prefix))}"
        for name in extra_columns
    )
    declared = RAW_COLUMNS[CLAIM_TABLES[claim_type]]
    return [
        "claim_pk",
        "beneficiary_id",
        "claim_id",
        *typed_exprs,
        *declared,
        *extra_exprs,
    ]


def stage_icd10_codes(codes: DataFrame) -> DataFrame:
    """Deduplicate ICD-10 codes, keeping the first description in code-point order."""
    renamed = codes.selectExpr("icd10_code", "description AS icd10_description")
    return get_min_row_per_key(renamed.filter("icd10_code != ''"), "icd10_code")


def stage_ccsr_mappings(mappings: DataFrame) -> DataFrame:
    """Deduplicate CCSR mappings by ICD-10 code, keeping the row whose description sorts first."""
    renamed = mappings.selectExpr(
        *(
            f"{name} AS {_CCSR_NAMES.get(name, name)}"
            for name in RAW_COLUMNS["ccs_mappings"]
        )
    )
    return get_min_row_per_key(renamed.filter("icd10_code != ''"), "icd10_code")


def stage_hcc_mappings(crosswalk: DataFrame) -> DataFrame:
    """Return one row of risk categories per well-formed ICD-10 code, dropping footnote rows."""
    renamed = crosswalk.filter(
        matches_fully("diagnosis_code", ICD10_PATTERN)
    ).selectExpr(
        "diagnosis_code AS icd10_code",
        "description AS icd10_description",
        *(f"{raw_column} AS {model}" for model, raw_column in RISK_MODELS.items()),
    )
    return get_min_row_per_key(renamed, "icd10_code")


def build_placeholder_coefficients(hcc_mappings: DataFrame) -> DataFrame:
    """Return the current model's categories with null coefficients, in the scoring input schema."""
    categories = hcc_mappings.select(F.col(CURRENT_MODEL).alias("hcc_category"))
    return (
        categories.filter(is_non_empty("hcc_category"))
        .distinct()
        .withColumn("hcc_coefficient", F.lit(None).cast("double"))
    )


def _has_unique_key() -> Column:
    has_valid_ids = "desynpuf_id != '' AND clm_id != '' AND NOT contains(desynpuf_id || clm_id, '|')"
    return F.expr(f"(claim_type = 'carrier' AND {has_valid_ids}) IS TRUE")
