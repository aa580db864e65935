"""Spend reports by beneficiary, risk tier, clinical category, month and episode of care."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import UNMAPPED, bare_code, clinical_category
from claimloom.functions.dates import service_month, service_year
from claimloom.functions.numbers import equal_share, safe_divide, total
from claimloom.functions.text import is_blank
from claimloom.operators.ordering import (
    exact_percentile,
    reaches_percentile,
    build_cumulative_distribution,
    with_distribution_stats,
)
from claimloom.parameters import Parameters
from claimloom.plans.diagnoses import (
    transform_facts_per_claim,
    classify_diagnoses,
    diagnosis_count,
    diagnosis_facts,
    build_facts_with_distinct_flags,
    summarise_facts,
    with_allocated_cost,
)
from claimloom.plans.model import ClaimsModel
from claimloom.sources.schemas import CCSR_CATEGORY_COLUMNS
from claimloom.sources.scratch import materialize

_COST_COLUMN = "total_allocated_cost"


def high_cost_beneficiaries(
    spark: SparkSession, data_dir: str, *, parameters: Parameters | None = None
) -> DataFrame:
    """Rank beneficiaries with claims by cost, with cumulative share and a top-percentile flag.

    ``cumulative_cost`` includes all beneficiaries with an equal or higher cost, so ties get the
    same cumulative cost and rank.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    totals = materialize(_sum_cost_by_beneficiary(model.staged_claims))
    return with_distribution_stats(
        totals,
        build_cumulative_distribution(totals, _COST_COLUMN),
        _COST_COLUMN,
        ["beneficiary_id"],
    ).select(
        "beneficiary_id",
        _COST_COLUMN,
        F.col("dense_rank").alias("cost_rank"),
        F.col("sum_at_or_above").alias("cumulative_cost"),
        safe_divide("sum_at_or_above", "group_sum").alias("cumulative_share"),
        reaches_percentile(model.parameters.high_cost_percentile).alias("is_high_cost"),
    )


def cost_by_risk_tier(
    spark: SparkSession, data_dir: str, *, parameters: Parameters | None = None
) -> DataFrame:
    """Summarise cost per enrolled beneficiary by risk tier, to check whether tiers track spending.

    The median and the 90th percentile are exact, and count beneficiaries without claims as 0.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    costs = _sum_cost_by_beneficiary(model.staged_claims.filter("NOT has_own_key"))
    members = materialize(
        model.patient_risk_scores.join(costs, "beneficiary_id", "left").select(
            "risk_tier", F.coalesce(_COST_COLUMN, F.lit(0)).alias("cost")
        )
    )
    member_count = F.max("group_rows")
    total_cost = F.max("group_sum")
    tier_stats = (
        build_cumulative_distribution(members, "cost", by=["risk_tier"])
        .groupBy("risk_tier")
        .agg(
            member_count.alias("beneficiaries"),
            total_cost.alias("total_cost"),
            safe_divide(total_cost, member_count).alias("avg_cost"),
            exact_percentile("cost", 0.5).alias("median_cost"),
            exact_percentile("cost", 0.9).alias("p90_cost"),
        )
    )
    return tier_stats.withColumn(
        "cost_share", safe_divide("total_cost", members.agg(F.sum("cost")).scalar())
    )


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost per clinical category, with previous-month and trailing 12-month totals.

    Periods are calendar months, so a month without claims counts as 0 instead of being skipped.
    """
    model = ClaimsModel.open(spark, data_dir)
    group_exprs = {
        "ccsr_category": clinical_category(),
        "service_month": service_month(),
    }
    facts = build_facts_with_distinct_flags(
        model.staged_claims, model.clinical_lookup, opens_month=group_exprs.values()
    )
    monthly_totals = summarise_facts(facts, group_exprs, "opens_month")
    month_index = F.year("service_month") * 12 + F.month("service_month")
    month_window = Window.partitionBy("ccsr_category").orderBy(month_index)
    previous_month_cost = F.sum(_COST_COLUMN).over(month_window.rangeBetween(-1, -1))
    return monthly_totals.filter("service_month IS NOT NULL").select(
        "ccsr_category",
        "service_month",
        "claims",
        "beneficiaries",
        _COST_COLUMN,
        F.coalesce(previous_month_cost, F.lit(0)).alias("previous_month_cost"),
        F.sum(_COST_COLUMN)
        .over(month_window.rangeBetween(-11, 0))
        .alias("trailing_12_month_cost"),
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost, claim counts and patient counts by year, claim type and category.

    Includes subtotals and a grand total. ``detail_level`` is the number of dimensions that a row
    is grouped by. Distinct claim and patient counts are exact at every level.
    """
    dimensions = ["service_year", "claim_type", "ccsr_category"]
    model = ClaimsModel.open(spark, data_dir)

    # With rows sorted within a claim or patient, find the first depth at which each differs from
    # the previous row. At that depth and deeper, it is the key's first occurrence in its group.
    # This turns distinct counts into sums, which can be rolled up.
    def first_occurrence_depth_sql(partition_columns: Sequence[str]) -> str:
        over_clause = f"OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY {', '.join(dimensions)})"
        when_clauses = " ".join(
            f"WHEN lag({name}) {over_clause} IS DISTINCT FROM {name} THEN {depth}"
            for depth, name in enumerate(dimensions, start=1)
        )
        return f"CASE WHEN row_number() {over_clause} = 1 THEN 0 {when_clauses} END AS parts_at"

    def add_first_occurrence_depth(facts: DataFrame, key: Sequence[str]) -> DataFrame:
        enriched_facts = facts.withColumns(
            {"service_year": service_year(), "ccsr_category": clinical_category()}
        )
        return enriched_facts.selectExpr(
            "beneficiary_id",
            *dimensions,
            "allocated_claim_cost",
            first_occurrence_depth_sql(key),
        )

    depths = range(len(dimensions) + 1)
    beneficiary_totals = (
        transform_facts_per_claim(
            model.staged_claims, model.clinical_lookup, add_first_occurrence_depth
        )
        .groupBy("beneficiary_id", *dimensions)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("sum(allocated_claim_cost) AS cost"),
            *(
                F.expr(f"count_if(parts_at <= {depth}) AS claims_{depth}")
                for depth in depths
            ),
        )
    )
    distinct_count_aggs = (
        f"struct(sum(claims_{depth}) AS claims,"
        f" count_if(parts_at <= {depth} AND beneficiary_id IS NOT NULL) AS patients)"
        for depth in depths
    )
    leaf_totals = (
        beneficiary_totals.selectExpr(
            "*", first_occurrence_depth_sql(["beneficiary_id"])
        )
        .groupBy(*dimensions)
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(cost) AS cost"),
            F.expr(f"array({', '.join(distinct_count_aggs)}) AS firsts"),
        )
    )
    group_exprs = (
        F.expr(f"if(detail_level >= {depth}, {name}, NULL) AS {name}")
        for depth, name in enumerate(dimensions, start=1)
    )
    return (
        leaf_totals.selectExpr("*", "posexplode(firsts) AS (detail_level, counted)")
        .groupBy("detail_level", *group_exprs)
        .agg(
            F.expr("sum(rows) AS diagnosis_rows"),
            F.expr("sum(counted.claims) AS claims"),
            F.expr("sum(counted.patients) AS beneficiaries"),
            total("cost").alias(_COST_COLUMN),
        )
    )


def spend_by_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per clinical category using all of a diagnosis's categories, not just the first.

    ``touched_cost`` assigns the diagnosis's full cost to each category, so it is not additive.
    ``split_cost`` divides the cost equally among the categories, so it sums to the total.
    """
    model = ClaimsModel.open(spark, data_dir)
    non_blank_categories = F.filter(
        F.array(*CCSR_CATEGORY_COLUMNS), lambda name: ~is_blank(name)
    )
    lookup = model.clinical_lookup.select(
        "icd9_code", F.array_distinct(non_blank_categories).alias("categories")
    )
    categories = F.when(F.size("categories") > 0, F.col("categories")).otherwise(
        F.lit([UNMAPPED])
    )
    shares = diagnosis_facts(model.staged_claims, lookup).select(
        "beneficiary_id",
        "allocated_claim_cost",
        equal_share("allocated_claim_cost", F.size(categories)).alias("share"),
        F.explode(categories).alias("ccsr_category"),
    )
    return shares.groupBy("ccsr_category").agg(
        F.count("*").alias("diagnosis_rows"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        total("allocated_claim_cost").alias("touched_cost"),
        total("share").alias("split_cost"),
    )


def principal_diagnosis_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the principal diagnosis's default category, counting each claim once.

    Inpatient claims use the inpatient default and all others the outpatient default. A blank
    principal diagnosis maps to 'NO_DIAGNOSIS'; one without a default maps to 'UNMAPPED'.
    """
    model = ClaimsModel.open(spark, data_dir)
    principal_column = "icd9_dgns_cd_1"
    claims = classify_diagnoses(
        model.staged_claims.withColumn("icd9_code", bare_code(principal_column)),
        model.clinical_lookup,
    )
    default_category = F.when(
        F.col("claim_type") == "inpatient", F.col("default_ccsr_category_ip")
    ).otherwise(F.col("default_ccsr_category_op"))
    category = (
        F.when(is_blank(principal_column), "NO_DIAGNOSIS")
        .when(is_blank(default_category), UNMAPPED)
        .otherwise(default_category)
    )
    payment = F.col("claim_payment_amount")
    return claims.groupBy("claim_type", category.alias("default_category")).agg(
        F.count("*").alias("claims"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        total(payment).alias("total_payment"),
        safe_divide(F.sum(payment), F.count(payment)).alias("avg_payment"),
    )


def condition_episodes(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 30
) -> DataFrame:
    """Group each beneficiary's claims into episodes of care per clinical category.

    An episode ends when more than ``max_gap_days`` pass after the latest end date of its claims.
    Diagnoses are pre-aggregated by day, so the date range bounds the size of each window partition,
    even for a skewed placeholder id.
    """
    model = ClaimsModel.open(spark, data_dir)
    partition_columns = ["beneficiary_id", "ccsr_category"]

    # Track each claim key's previous start date so that it is counted only once per episode.
    def extract_visits(facts: DataFrame, key: Sequence[str]) -> DataFrame:
        claim_partition_sql = ", ".join(
            dict.fromkeys((*key, "beneficiary_id", "ccsr_category_1"))
        )
        return facts.filter(
            "beneficiary_id IS NOT NULL AND trim(ccsr_category_1) != ''"
        ).selectExpr(
            "beneficiary_id",
            "ccsr_category_1 AS ccsr_category",
            "claim_from_date AS start",
            "greatest(claim_from_date, claim_thru_date) AS end",
            "allocated_claim_cost",
            f"lag(claim_from_date) OVER (PARTITION BY {claim_partition_sql} ORDER BY claim_from_date)"
            " AS seen_on",
        )

    daily_totals = (
        transform_facts_per_claim(
            model.staged_claims, model.clinical_lookup, extract_visits
        )
        .filter("start IS NOT NULL")
        .groupBy(*partition_columns, "start", "seen_on")
        .agg(
            F.max("end").alias("end"),
            F.count("*").alias("rows"),
            F.sum("allocated_claim_cost").alias("cost"),
        )
    )
    date_window = Window.partitionBy(*partition_columns).orderBy("start")
    max_previous_end = F.max("end").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = max_previous_end.isNull() | (
        F.datediff("start", max_previous_end) > max_gap_days
    )
    is_new_claim = F.isnull("seen_on") | (F.col("seen_on") < F.col("episode_start"))
    return (
        daily_totals.withColumn("opening", F.when(is_new_episode, F.col("start")))
        .withColumn("episode_start", F.max("opening").over(date_window))
        .groupBy(*partition_columns, "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            F.sum(F.when(is_new_claim, F.col("rows"))).alias("claims"),
            total("cost").alias(_COST_COLUMN),
        )
    )


def _sum_cost_by_beneficiary(claims: DataFrame) -> DataFrame:
    """Sum allocated cost for each beneficiary with at least one diagnosis in the staged claims."""
    return (
        with_allocated_cost(claims.withColumn("diagnoses", diagnosis_count()))
        .filter("beneficiary_id IS NOT NULL AND diagnoses > 0")
        .groupBy("beneficiary_id")
        .agg(total(F.expr("allocated_claim_cost * diagnoses")).alias(_COST_COLUMN))
    )
