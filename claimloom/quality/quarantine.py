"""Row-level validation of raw claims."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.text import is_non_empty
from claimloom.operators.joins import keyless_salt_columns, lookup_join
from claimloom.plans.diagnoses import first_position
from claimloom.plans.model import ClaimsModel
from claimloom.plans.staging import with_typed_claim_columns
from claimloom.sources.schemas import CLAIM_TABLES, RAW_COLUMNS
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine/claims"
REASON_COUNTS_TABLE = "quarantine/reason_counts"


def quarantine_invalid_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw claims into accepted and rejected rows, and return the rejects with all reasons.

    Accepted rows are written unchanged to ``accepted/claims_<type>``, rejected rows with all their
    columns to ``quarantine/claims``, and row counts per reason to ``quarantine/reason_counts``.
    Each run overwrites these tables in one commit. Negative payments and duplicates are accepted.
    """
    model = ClaimsModel.read(spark, data_dir)
    validated = with_reject_reasons(model.raw_claims, model.raw_enrolment)
    accepted_table = F.concat(F.lit("accepted/claims_"), "claim_type")
    tables = {
        f"accepted/{table}": RAW_COLUMNS[table] for table in CLAIM_TABLES.values()
    }

    store = TableStore(spark, output_dir)
    store.route(
        validated,
        F.when(F.size("reasons") > 0, QUARANTINE_TABLE).otherwise(accepted_table),
        {**tables, QUARANTINE_TABLE: validated.columns},
    )
    rejected = store.read(QUARANTINE_TABLE)
    reasons = rejected.select(F.explode("reasons").alias("reason"))
    counts = store.replace(
        REASON_COUNTS_TABLE, reasons.groupBy("reason").agg(F.count("*").alias("rows"))
    )
    store.commit()
    logger.info("quarantined rows per reason: %s", dict(counts.collect()))
    return rejected.select(
        "claim_type", "desynpuf_id", "clm_id", "clm_from_dt", "clm_thru_dt", "reasons"
    )


def with_reject_reasons(claims: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Add the array ``reasons`` to combined raw claims; it is empty for a valid row."""
    enrolled_ids = materialize(enrolment.select("desynpuf_id").distinct())
    typed_claims = with_typed_claim_columns(with_enrolment_flag(claims, enrolled_ids))
    start = F.col("claim_from_date")
    end = F.col("claim_thru_date")
    reject_rules = {
        "missing_id": ~is_non_empty("desynpuf_id") | ~is_non_empty("clm_id"),
        "unknown_beneficiary": is_non_empty("desynpuf_id") & ~F.col("is_enrolled"),
        "bad_date": start.isNull() | end.isNull(),
        "dates_reversed": start > end,
        "bad_amount": (F.col("claim_type") != "carrier")
        & F.isnull("claim_payment_amount"),
        "no_diagnosis": first_position().isNull(),
    }
    reasons = F.array(
        *(F.when(rule, reason).otherwise("") for reason, rule in reject_rules.items())
    )
    return typed_claims.select(
        *claims.columns, F.array_remove(reasons, "").alias("reasons")
    )


def with_enrolment_flag(claims: DataFrame, enrolled_ids: DataFrame) -> DataFrame:
    """Add ``is_enrolled`` to combined raw claims, using a materialized table of distinct ids."""
    flagged = enrolled_ids.withColumn("is_enrolled", F.lit(True))
    joined = lookup_join(
        claims, flagged, ["desynpuf_id"], spread_by=keyless_salt_columns(claims)
    )
    return joined.select(
        *claims.columns, F.isnotnull("is_enrolled").alias("is_enrolled")
    )
