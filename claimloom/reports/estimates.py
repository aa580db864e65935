"""Approximate aggregates from mergeable sketches, which use bounded memory per group.

Distinct counts use theta sketches. They are exact for small groups and, unlike HyperLogLog's
running estimate, don't depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.codes import clinical_category, condition_code
from claimloom.functions.dates import service_month
from claimloom.operators.joins import keyless_salt_columns, lookup_join
from claimloom.plans.model import ClaimsModel
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

MONTHLY_REACH_TABLE = "summaries/monthly_category_reach"

# A sketch retains up to 2**13 hashes (64 kB), giving a standard error of 1.1%.
_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

_QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}


def approx_condition_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and claim counts per diagnosis without shuffling their ids."""
    diagnoses = ClaimsModel.open(spark, data_dir).diagnoses_with_ccsr
    return diagnoses.groupBy(condition_code().alias("diagnosis_code")).agg(
        F.count("*").alias("diagnosis_rows"),
        F.theta_sketch_estimate(_theta_sketch("beneficiary_id")).alias(
            "approx_beneficiaries"
        ),
        F.theta_sketch_estimate(_theta_sketch("claim_pk")).alias("approx_claims"),
    )


def approx_category_reach_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[date] = (),
) -> DataFrame:
    """Estimate distinct patients per clinical category by month, quarter, year and overall.

    One sketch is stored per category and month, and every grain is rolled up from those sketches.
    Pass ``months`` to add or overwrite only those partitions; ``data_dir`` then only needs to
    contain the claims for those months.
    """
    months = [month.replace(day=1) for month in months]
    diagnoses = ClaimsModel.open(spark, data_dir).diagnoses_with_ccsr
    summaries = (
        diagnoses.filter("claim_thru_date IS NOT NULL AND beneficiary_id IS NOT NULL")
        .groupBy(
            clinical_category().alias("ccsr_category"), service_month().alias("month")
        )
        .agg(
            F.count("*").alias("rows"),
            _theta_sketch("beneficiary_id").alias("patients"),
        )
    )
    store = TableStore(spark, output_dir)
    if months:
        store.create(MONTHLY_REACH_TABLE, summaries.schema, ["month"])
        updates = summaries.filter(F.col("month").isin(months))
        store.replace_partitions(MONTHLY_REACH_TABLE, updates, zip(months))
    else:
        store.replace(MONTHLY_REACH_TABLE, summaries, partition_by=["month"])
    store.commit()

    period_starts = {
        grain: F.trunc("month", grain) for grain in ("month", "quarter", "year")
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in {**period_starts, "all": F.lit(None).cast("date")}.items()
    )
    merged_sketch = F.theta_union_agg("patients", _SKETCH_BITS)
    return (
        store.read(MONTHLY_REACH_TABLE)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ccsr_category", "grain", "period_start")
        .agg(
            F.sum("rows").alias("diagnosis_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_beneficiaries"),
        )
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of diagnosis cost per claim type and category.

    The sketch uses doubles, so each estimate is joined back to its group to recover the exact cost.
    """
    facts = ClaimsModel.open(spark, data_dir).claim_cost_by_diagnosis
    group_cols = ["claim_type", "ccsr_category"]
    costs = materialize(
        facts.filter("allocated_claim_cost IS NOT NULL")
        .withColumn("ccsr_category", clinical_category())
        .selectExpr(*group_cols, "allocated_claim_cost AS cost")
    )
    cost_as_double = F.col("cost").cast("double")
    quantiles = F.percentile_approx(
        cost_as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        costs.groupBy(*group_cols).agg(quantiles.alias("estimates"))
    )
    exact_costs = (
        F.min(F.when(cost_as_double == F.col("estimates")[index], F.col("cost"))).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    )
    joined = lookup_join(
        costs, estimates, group_cols, spread_by=keyless_salt_columns(costs)
    )
    return joined.groupBy(*group_cols).agg(
        F.count("*").alias("costed_rows"), *exact_costs
    )


def _theta_sketch(name: str) -> Column:
    # Theta sketches ignore empty strings, so prefix every value. Nulls stay null.
    return F.theta_sketch_agg(F.concat(F.lit("#"), name), _SKETCH_BITS)
