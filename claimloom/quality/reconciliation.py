"""Cross-dataset reconciliation checks for payments, beneficiaries and claim counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import decimal_literal, safe_divide, total
from claimloom.functions.text import compact_binary_key
from claimloom.operators.sieve import with_possible_duplicate
from claimloom.plans.diagnoses import diagnosis_rows
from claimloom.plans.model import ClaimsModel
from claimloom.sources.schemas import FACILITY_TYPES
from claimloom.sources.scratch import materialize


def reconcile_cost(model: ClaimsModel) -> DataFrame:
    """Return one row comparing staged facility payments with the cost allocated to diagnoses.

    The difference is relative to the signed payment total, so a negative total always passes.
    """
    is_facility = F.col("claim_type").isin(*FACILITY_TYPES)
    payments = model.staged_claims.filter(is_facility).select("claim_payment_amount")
    allocations = model.claim_cost_by_diagnosis.filter(is_facility).select(
        "allocated_claim_cost"
    )
    paid = total("claim_payment_amount")
    allocated = total("allocated_claim_cost")
    abs_diff = F.abs(paid - allocated)
    allowed_diff = paid * decimal_literal(model.parameters.reconciliation_tolerance)
    return payments.unionByName(allocations, allowMissingColumns=True).agg(
        paid.alias("raw_paid_amount"),
        allocated.alias("int_allocated_amount"),
        abs_diff.alias("absolute_diff"),
        F.coalesce(safe_divide(abs_diff, paid), F.lit(0.0)).alias("pct_diff"),
        ((paid <= 0) | (abs_diff <= allowed_diff)).alias("passed"),
    )


def orphan_beneficiaries(model: ClaimsModel) -> DataFrame:
    """Return the distinct beneficiary ids that have diagnoses but no enrolment record.

    A null id always counts as an orphan. The anti join runs first, on the id column alone, so only
    the claims of unenrolled ids are staged.
    """
    billed_ids = model.billed_beneficiaries()
    orphan_ids = materialize(
        billed_ids.join(model.members, "beneficiary_id", "left_anti")
    )
    return (
        diagnosis_rows(model.staged_claims_of(orphan_ids))
        .select("beneficiary_id")
        .distinct()
    )


def compare_claim_counts(model: ClaimsModel) -> DataFrame:
    """Return one row comparing the distinct claim key counts of the diagnoses and of staging."""
    staged = model.staged_claims.select("claim_pk", F.lit(True).alias("staged"))
    diagnosed = model.claim_diagnoses.select("claim_pk", F.lit(False).alias("staged"))
    if "staged_carrier_claims" in model.stored_claim_datasets():
        staged = with_possible_duplicate(staged, "claim_pk", "may_repeat")
    else:
        staged = staged.withColumn("may_repeat", F.lit(True))
    # Keys known to be unique are counted map-side; only possible duplicates are shuffled.
    group_key = F.when(F.col("may_repeat"), compact_binary_key(F.col("claim_pk")))
    key_counts = (
        staged.unionByName(diagnosed.withColumn("may_repeat", F.lit(True)))
        .groupBy(group_key, "may_repeat")
        .agg(
            F.count_if("staged").alias("staged"),
            F.bool_or(~F.col("staged")).alias("diagnosed"),
        )
    )
    staging_count = F.expr("coalesce(sum(if(may_repeat, least(staged, 1), staged)), 0)")
    return key_counts.agg(
        F.count_if("diagnosed").alias("intermediate_claim_count"),
        staging_count.alias("staging_claim_count"),
        (F.count_if("diagnosed") <= staging_count).alias("passed"),
    )
