"""Coding audit reports: point-in-time leakage, provider rankings, samples and single-claim HCCs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import service_year
from claimloom.functions.numbers import rounded_ratio, safe_divide, total
from claimloom.functions.text import surrogate_key, is_non_empty
from claimloom.operators.joins import MAX_BROADCAST_ARRAY_BYTES, lookup_join
from claimloom.operators.ordering import top_n_per_group
from claimloom.plans.leakage import (
    CLAIM_DATES,
    MISSING_HCC_COLUMNS,
    summarise_claim_coding,
    flag_claims,
    build_risk_category_lookup,
    with_missing_categories,
)
from claimloom.plans.model import ClaimsModel
from claimloom.plans.staging import CLAIM_KEY, billing_provider
from claimloom.sources.scratch import materialize


def leakage_against_prior_history(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 365
) -> DataFrame:
    """Flag leakage using only the risk categories known as of each claim's start date.

    The mart also compares a claim with later claims, which its coder couldn't have seen. Here the
    history is limited to claims that ended 1 to ``lookback_days`` days before its start.

    To avoid a self-join on claims, dates are bucketed into periods of ``lookback_days`` days, so a
    lookback window spans the end of the previous period and the start of the current one. A
    category is in the window if its last date in the previous period is on or after the window's
    start, or its first date in the current period is before the claim's start.
    """
    model = ClaimsModel.open(spark, data_dir)
    category_lookup = build_risk_category_lookup(model.code_lookup)
    claims = materialize(
        summarise_claim_coding(model.staged_claims, category_lookup, CLAIM_DATES)
    )
    start = F.unix_date("claim_from_date")
    joined = lookup_join(
        claims.withColumn("period", _period_index(start, lookback_days)),
        materialize(_get_category_dates_by_period(claims, lookback_days)),
        ["beneficiary_id", "period"],
        spread_by=CLAIM_KEY,
        max_bytes=MAX_BROADCAST_ARRAY_BYTES,
    )

    def in_lookback(entry: Column) -> Column:
        return (entry["last_before"] >= start - lookback_days) | (
            entry["first_within"] < start
        )

    with_history = joined.withColumn(
        "history", F.filter("sightings", in_lookback)["hcc_category"]
    )
    flagged = with_missing_categories(with_history)
    return flagged.select(*CLAIM_KEY, "claim_from_date", *MISSING_HCC_COLUMNS)


def provider_leakage_ranking(
    spark: SparkSession, data_dir: str, *, min_claims: int = 20
) -> DataFrame:
    """Rank providers (facilities or physicians) by leakage rate within each claim type.

    Providers with fewer than ``min_claims`` claims are included with a null rank.
    """
    model = ClaimsModel.open(spark, data_dir)
    claims = model.staged_claims.withColumn("provider_id", billing_provider())
    flags = flag_claims(
        claims, model.code_lookup, ["provider_id", "claim_payment_amount"]
    )
    is_flagged = F.col("is_potential_revenue_leakage")
    provider_stats = materialize(
        flags.filter(is_non_empty("provider_id"))
        .groupBy("claim_type", "provider_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_flagged).alias("leakage_claims"),
            rounded_ratio(F.count_if(is_flagged), F.count("*"), 4).alias(
                "leakage_rate"
            ),
            total(F.when(is_flagged, F.col("claim_payment_amount"))).alias(
                "flagged_payment"
            ),
        )
    )
    has_min_claims = F.col("claim_count") >= min_claims
    rank_window = Window.partitionBy("claim_type").orderBy(F.desc("leakage_rate"))
    # A four-decimal rate has 10,001 possible values, which bounds the window and broadcast sizes.
    ranks = (
        provider_stats.filter(has_min_claims)
        .select("claim_type", "leakage_rate")
        .distinct()
        .withColumn("rank", F.dense_rank().over(rank_window))
    )
    return provider_stats.join(
        F.broadcast(ranks), ["claim_type", "leakage_rate"], "left"
    ).select(
        *provider_stats.columns,
        F.when(has_min_claims, F.col("rank")).alias("leakage_rank"),
    )


def leakage_audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 100, salt: str = "audit"
) -> DataFrame:
    """Return an audit sample of claims stratified by claim type and leakage reason, with weights.

    Claims are selected by a hash of the salt and the claim key: the same salt reproduces the
    sample, and a different salt gives an independent one. The sampling weights extrapolate
    findings to all claims.
    """
    stratum_cols = ["claim_type", "leakage_reason"]
    id_cols = ["beneficiary_id", "claim_id", "claim_pk"]
    flags = ClaimsModel.open(spark, data_dir).revenue_leakage_flags
    claims = materialize(flags.select(*stratum_cols, *id_cols))
    sort_keys = [
        surrogate_key(F.lit(salt), "claim_pk"),
        *map(F.asc_nulls_last, id_cols),
    ]
    sample = top_n_per_group(
        claims, stratum_cols, sort_keys, per_stratum, "sample_position"
    )
    stratum_sizes = claims.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_claims")
    )
    weight = safe_divide(
        "stratum_claims", F.least("stratum_claims", F.lit(per_stratum))
    )
    return sample.join(stratum_sizes, stratum_cols).select(
        *stratum_cols,
        "sample_position",
        *id_cols,
        "stratum_claims",
        weight.alias("sample_weight"),
    )


def single_claim_hccs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk categories supported by only one claim per beneficiary and year, with that claim.

    This is the opposite risk to leakage: if an audit rejects the claim, the category and its
    payment are lost, so these claims need complete documentation.
    """
    claim = F.struct("claim_type", "claim_id", "claim_thru_date")
    return (
        ClaimsModel.open(spark, data_dir)
        .risk_diagnoses.withColumn("payment_year", service_year())
        .groupBy("beneficiary_id", "payment_year", "hcc_category")
        .agg(F.min(claim).alias("least"), F.max(claim).alias("greatest"))
        .filter("least = greatest AND least.claim_thru_date IS NOT NULL")
        .select("beneficiary_id", "payment_year", "hcc_category", "least.*")
    )


def _period_index(day: Column, period_days: int) -> Column:
    return F.floor(day / period_days)


def _get_category_dates_by_period(claims: DataFrame, period_days: int) -> DataFrame:
    """Collect risk category dates per beneficiary and period.

    Each entry holds a category's first day in the period and its last day in the previous period.
    """
    day = F.unix_date("claim_thru_date")
    claim_period = _period_index(day, period_days)
    is_claim_period = F.col("period") == claim_period
    return (
        claims.filter("claim_thru_date IS NOT NULL")
        .withColumn("hcc_category", F.explode("categories"))
        .withColumn("period", F.explode(F.array(claim_period, claim_period + 1)))
        .groupBy("beneficiary_id", "period", "hcc_category")
        .agg(
            F.min(F.when(is_claim_period, day)).alias("first_within"),
            F.max(F.when(~is_claim_period, day)).alias("last_before"),
        )
        .groupBy("beneficiary_id", "period")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hcc_category", "first_within", "last_before"))
            ).alias("sightings")
        )
    )
