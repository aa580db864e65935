"""Revenue leakage: claims with no risk category whose beneficiary is known to have one.

The grain is one row per claim throughout. A claim's categories and its beneficiary's history are
arrays bounded by the size of the crosswalk, so a long history never causes join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import LIST_SEPARATOR
from claimloom.operators.joins import MAX_BROADCAST_ARRAY_BYTES, lookup_join
from claimloom.operators.sizing import estimate_sort_partitions
from claimloom.plans.diagnoses import look_up_diagnoses
from claimloom.plans.staging import (
    CLAIM_KEY,
    CURRENT_MODEL,
    claim_hash,
    split_by_key_uniqueness,
)
from claimloom.sources.parquet import short_splits
from claimloom.sources.scratch import materialize

LEAKAGE_REASONS = (
    "no_icd10_mapping",
    "hcc_captured",
    "missing_hcc_vs_history",
    "review_needed",
)

CLAIM_DATES = ("claim_from_date", "claim_thru_date")

# Claim columns required by :func:`merge_categories_by_claim_key`.
POOLING_COLUMNS = ("claim_pk", "has_own_key")

# Columns added by :func:`with_missing_categories`.
MISSING_HCC_COLUMNS = (
    "missing_hcc_count",
    "missing_hcc_categories",
    "is_potential_revenue_leakage",
)


def build_risk_category_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize the risk category of each mapped code, for :func:`summarise_claim_coding`.

    The category is null if the crosswalk lacks the code, and empty if the model doesn't score it.
    """
    category_sql = f"if(has_hcc_match, coalesce({CURRENT_MODEL}, ''), NULL)"
    return materialize(
        lookup.selectExpr("icd9_code", f"struct({category_sql} AS category) AS outcome")
    )


def summarise_claim_coding(
    claims: DataFrame, risk_lookup: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Return match counts, risk ``categories`` and ``extra_cols`` per diagnosed staged claim."""
    coded_claims = look_up_diagnoses(claims, risk_lookup, extra_cols)
    return coded_claims.withColumn(
        "listed", F.array_compact("found.category")
    ).selectExpr(
        *CLAIM_KEY,
        *extra_cols,
        "diagnosis_rows",
        "bigint(size(found)) AS mapped_rows",
        "bigint(size(listed)) AS hcc_matched_rows",
        "array_remove(listed, '') AS categories",
    )


def merge_categories_by_claim_key(claims: DataFrame) -> DataFrame:
    """Merge ``categories`` across materialized, coded claims that have the same ``claim_pk``."""
    shared_key_claims, unique_key_claims = split_by_key_uniqueness(claims)
    merged_categories = F.expr(
        "flatten(collect_list(categories) OVER (PARTITION BY claim_pk))"
    )
    return shared_key_claims.withColumn("categories", merged_categories).unionByName(
        unique_key_claims
    )


def is_leakage_candidate() -> Column:
    """Return whether a claim has diagnoses mapped to ICD-10 but none in the HCC crosswalk."""
    return F.expr("mapped_rows > 0 AND hcc_matched_rows = 0")


def with_missing_categories(claims: DataFrame) -> DataFrame:
    """Replace the sorted ``history`` array with ``MISSING_HCC_COLUMNS``.

    A category is missing if it is in the beneficiary's history but not on the claim.
    """
    missing_sql = "if(size(categories) > 0, array_except(history, categories), history)"
    return (
        claims.withColumn("missing", F.expr(f"coalesce({missing_sql}, array())"))
        .withColumns(
            {
                "missing_hcc_count": F.expr("bigint(size(missing))"),
                "missing_hcc_categories": F.array_join("missing", LIST_SEPARATOR),
                "is_potential_revenue_leakage": is_leakage_candidate()
                & F.expr("size(missing) > 0"),
            }
        )
        .drop("history", "missing")
    )


def build_category_histories(category_rows: DataFrame) -> DataFrame:
    """Materialize the sorted category ``history`` and row ``count`` of each ``beneficiary_id``.

    Rows with a null ``hcc_category`` are counted but add nothing to the history.
    """
    history = F.expr("sort_array(collect_set(hcc_category)) AS history")
    return materialize(
        category_rows.groupBy("beneficiary_id").agg(
            history, F.count("*").alias("count")
        )
    )


def compare_with_history(
    claims: DataFrame,
    histories: DataFrame,
    counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join claims to the output of :func:`build_category_histories` and add missing categories.

    ``counts`` optionally gives approximate claims per beneficiary, so the join need not count them.
    ``partitions`` is the join's partition count if the histories are too large to broadcast.
    """
    joined = lookup_join(
        claims,
        histories.filter("size(history) > 0").drop("count"),
        ["beneficiary_id"],
        spread_by=CLAIM_KEY,
        max_bytes=MAX_BROADCAST_ARRAY_BYTES,
        counts=counts,
        partitions=partitions,
    )
    return with_missing_categories(joined)


def flag_claims(
    claims: DataFrame, lookup: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Flag potential revenue leakage on each staged claim that has a diagnosis.

    Each claim is compared with all of its beneficiary's claims, both earlier and later.
    ``extra_cols`` lists the claim columns to keep in addition to the keys.
    """
    required_cols = list(dict.fromkeys(("segment", "has_own_key", *extra_cols)))
    coded_claims = materialize(
        summarise_claim_coding(
            claims, build_risk_category_lookup(lookup), required_cols
        ),
        dense=True,
    )
    category_rows = coded_claims.selectExpr(
        "beneficiary_id", "explode_outer(categories) AS hcc_category"
    )
    # Use small input splits because collect_set sorts each task's entire input.
    with short_splits(claims.sparkSession):
        histories = build_category_histories(category_rows)
    no_mapping, hcc_captured, missing_hcc, review_needed = LEAKAGE_REASONS
    merged_claims = merge_categories_by_claim_key(
        coded_claims.withColumn("claim_pk", claim_hash())
    ).drop("claim_pk")
    compared = compare_with_history(
        merged_claims,
        histories,
        counts=histories,
        partitions=estimate_sort_partitions(coded_claims),
    )
    return compared.withColumn("claim_pk", claim_hash()).selectExpr(
        "claim_pk",
        *reversed(CLAIM_KEY),
        *extra_cols,
        "diagnosis_rows",
        "mapped_rows",
        "hcc_matched_rows",
        *MISSING_HCC_COLUMNS,
        f"""CASE
            WHEN mapped_rows = 0 THEN '{no_mapping}'
            WHEN hcc_matched_rows > 0 THEN '{hcc_captured}'
            WHEN missing_hcc_count > 0 THEN '{missing_hcc}'
            ELSE '{review_needed}'
        END AS leakage_reason""",
    )
