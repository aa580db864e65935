"""Population reports: per-member and regional cost, claims outside a lifetime, and readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import bare_code, clinical_category
from claimloom.functions.dates import service_month
from claimloom.functions.numbers import rounded_ratio, safe_divide, total
from claimloom.operators.joins import lookup_join, union_all
from claimloom.plans.diagnoses import classify_diagnoses
from claimloom.plans.model import ClaimsModel
from claimloom.plans.staging import CLAIM_KEY, billing_provider
from claimloom.sources.scratch import materialize


def cost_per_member_month(
    spark: SparkSession, data_dir: str, *, first_year: int = 2008, last_year: int = 2010
) -> DataFrame:
    """Compute facility payments per member per month (PMPM) for each month and risk tier.

    Unlike totals, PMPM is independent of population size. A member is counted from their birth
    month through their death month, and only claims that end in those months are included.
    """
    model = ClaimsModel.open(spark, data_dir)
    members = _get_members_with_tier(model).selectExpr(
        "beneficiary_id",
        "risk_tier",
        f"greatest(trunc(birth_date, 'month'), make_date({first_year}, 1, 1)) AS first_month",
        f"least(trunc(death_date, 'month'), make_date({last_year}, 12, 1)) AS last_month",
    )
    span_cols = ["risk_tier", "first_month", "last_month"]
    members = materialize(members.filter("first_month <= last_month"))
    # Pre-aggregate members by span before exploding each span into one row per month.
    exposure = (
        members.groupBy(*span_cols)
        .count()
        .withColumn(
            "month",
            F.expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"),
        )
    )
    payments = (
        _get_facility_claims(model)
        .groupBy("beneficiary_id", service_month().alias("month"))
        .agg(F.sum("claim_payment_amount").alias("paid"))
        .join(members, "beneficiary_id")
        .filter("month BETWEEN first_month AND last_month")
    )
    return (
        union_all([exposure, payments], fill=True)
        .groupBy(F.col("month").alias("service_month"), "risk_tier")
        .agg(
            F.sum("count").alias("members"),
            total("paid").alias("total_payment"),
            safe_divide(total("paid"), F.sum("count")).alias("payment_per_member"),
        )
    )


def regional_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's ratio of actual to risk-adjusted expected facility payments.

    Expected payments use each risk tier's average across all states. A ``cost_index`` of 1.2 means
    the state pays 20% more than expected for its risk tier mix.
    """
    model = ClaimsModel.open(spark, data_dir)
    payments = _get_facility_claims(model).groupBy("beneficiary_id")
    state_tier_totals = (
        _get_members_with_tier(model)
        .join(
            payments.agg(F.sum("claim_payment_amount").alias("paid")),
            "beneficiary_id",
            "left",
        )
        .groupBy(F.col("sp_state_code").alias("state_code"), "risk_tier")
        .agg(F.count("*").alias("members"), total("paid").alias("paid"))
    )
    tier_window = Window.partitionBy("risk_tier")
    tier_avg_cost = safe_divide(
        F.sum("paid").over(tier_window), F.sum("members").over(tier_window)
    )
    return (
        state_tier_totals.withColumn("expected", tier_avg_cost * F.col("members"))
        .groupBy("state_code")
        .agg(
            F.sum("members").alias("beneficiaries"),
            F.sum("paid").alias("total_payment"),
            F.sum("expected").alias("expected_payment"),
            safe_divide(F.sum("paid"), F.sum("expected")).alias("cost_index"),
        )
    )


def claims_outside_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose service starts after the beneficiary's death or before their birth.

    Either the claim or the enrolment record is wrong, and any payment may have to be recovered.
    """
    model = ClaimsModel.open(spark, data_dir)
    lifetimes = model.members.select("beneficiary_id", "birth_date", "death_date")
    dated_claims = model.staged_claims.filter("claim_from_date IS NOT NULL").select(
        *CLAIM_KEY,
        billing_provider().alias("provider_id"),
        "claim_from_date",
        "claim_payment_amount",
    )
    claims = lookup_join(
        materialize(dated_claims),
        materialize(lifetimes),
        ["beneficiary_id"],
        spread_by=CLAIM_KEY,
        how="inner",
    )
    is_after_death = "claim_from_date > death_date"
    return claims.filter(
        f"{is_after_death} OR claim_from_date < birth_date"
    ).selectExpr(
        *CLAIM_KEY,
        "provider_id",
        "claim_from_date",
        "claim_payment_amount",
        f"if({is_after_death}, 'after_death', 'before_birth') AS reason",
        f"abs(datediff(claim_from_date, if({is_after_death}, death_date, birth_date))) AS days_outside",
    )


def readmission_rates(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Compute inpatient readmission rates by the clinical category of each stay's first diagnosis.

    A readmission starts 1 to ``within_days`` days after discharge; a same-day admission is a
    transfer. Stays without a beneficiary id or a valid date range are excluded. Stays are
    pre-aggregated by day, so the number of days bounds each beneficiary's window partition.
    """
    model = ClaimsModel.open(spark, data_dir, claim_types=["inpatient"])
    stays = materialize(
        classify_diagnoses(
            model.staged_claims.withColumn("icd9_code", bare_code("icd9_dgns_cd_1")),
            model.clinical_lookup,
        )
        .filter("claim_type = 'inpatient' AND beneficiary_id != ''")
        .filter("claim_from_date <= claim_thru_date")
        .withColumn("ccsr_category", clinical_category())
        .select("beneficiary_id", "claim_from_date", "claim_thru_date", "ccsr_category")
    )
    admissions = stays.selectExpr(
        "beneficiary_id", "unix_date(claim_from_date) AS day"
    ).distinct()
    discharges = stays.groupBy(
        "beneficiary_id", F.unix_date("claim_thru_date").alias("day"), "ccsr_category"
    ).count()
    day_window = Window.partitionBy("beneficiary_id").orderBy(F.desc("day"))
    next_admission = F.min("admitted").over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    readmissions = total(F.when(F.col("days_at_home") <= within_days, F.col("count")))
    return (
        union_all(
            [admissions.withColumn("admitted", F.col("day")), discharges], fill=True
        )
        .withColumn("days_at_home", next_admission - F.col("day"))
        .filter("admitted IS NULL")
        .groupBy("ccsr_category")
        .agg(
            F.sum("count").alias("stays"),
            readmissions.alias("readmissions"),
            rounded_ratio(readmissions, F.sum("count"), 4).alias("readmission_rate"),
        )
    )


def _get_members_with_tier(model: ClaimsModel) -> DataFrame:
    """Return the staged beneficiaries that have an id, joined with their risk tier."""
    tiers = model.patient_risk_scores.select("beneficiary_id", "risk_tier")
    return model.members.join(tiers, "beneficiary_id")


def _get_facility_claims(model: ClaimsModel) -> DataFrame:
    return model.staged_claims.filter("claim_type != 'carrier'")
