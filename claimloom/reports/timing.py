"""Facility claim timing reports: overlaps with inpatient stays, and completion factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import parse_date, service_month
from claimloom.functions.numbers import safe_divide, total
from claimloom.operators.joins import lookup_join, null_safe_join_condition, union_all
from claimloom.plans.model import ClaimsModel
from claimloom.plans.staging import CLAIM_KEY
from claimloom.sources.schemas import FACILITY_TYPES
from claimloom.sources.scratch import materialize


def claims_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility claims that start during an inpatient stay, a sign of possible double billing.

    Admission and discharge days are excluded. Each claim includes the number of overlapping
    ``stays`` and details of the earliest one. To avoid a range join, claim and stay events are
    aggregated by day and scanned once in reverse order. The date range bounds the size of each
    beneficiary's window partition.
    """
    claim_columns = [*CLAIM_KEY, "claim_from_date", "claim_payment_amount"]
    claims = materialize(
        _load_facility_claims(spark, data_dir)[1]
        .filter("beneficiary_id != '' AND claim_from_date IS NOT NULL")
        .select(*claim_columns, "claim_thru_date", "prvdr_num")
    )
    stays = claims.filter(
        "claim_type = 'inpatient' AND claim_from_date + 1 < claim_thru_date"
    )
    stay_struct = "struct(claim_from_date, claim_id IS NULL, claim_id, claim_thru_date, prvdr_num) AS stay"
    events = [
        stays.selectExpr(
            "beneficiary_id", "claim_thru_date - 1 AS day", "1 AS change", stay_struct
        ),
        stays.selectExpr("beneficiary_id", "claim_from_date AS day", "-1 AS change"),
        claims.selectExpr("beneficiary_id", "claim_from_date AS day"),
    ]
    events_by_day = union_all(events, fill=True).groupBy("beneficiary_id", "day")
    reverse_date_window = Window.partitionBy("beneficiary_id").orderBy(F.desc("day"))
    # If any stay covers a day, the earliest-starting stay that ends after that day also covers it.
    daily_stays = events_by_day.agg(
        F.sum("change").alias("change"), F.min("stay").alias("stay")
    ).select(
        "beneficiary_id",
        F.col("day").alias("claim_from_date"),
        F.sum("change").over(reverse_date_window).alias("stays"),
        F.min("stay").over(reverse_date_window).alias("stay"),
    )
    join_keys = ["beneficiary_id", "claim_from_date"]
    inpatient_days = materialize(daily_stays.filter("stays > 0"))
    return lookup_join(
        claims, inpatient_days, join_keys, spread_by=CLAIM_KEY, how="inner"
    ).selectExpr(
        *claim_columns,
        "stays",
        "stay.claim_id AS stay_claim_id",
        "stay.claim_from_date AS stay_from_date",
        "stay.claim_thru_date AS stay_thru_date",
        "(prvdr_num != '' AND prvdr_num = stay.prvdr_num) IS TRUE AS same_provider",
    )


def claim_completion_factors(
    spark: SparkSession, data_dir: str, *, valuation_date: date = date(2010, 12, 31)
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) facility cost per service month at a valuation date.

    Uses the chain-ladder method. Each lag's development factor is the growth ratio of cumulative
    payments across the service months that have reached that lag. ``completion_factor`` is the
    reciprocal of the product of a month's remaining development factors. A claim's received date
    is its earliest date in ``claim_receipts``.
    """
    model, claims = _load_facility_claims(spark, data_dir)
    join_keys = ["claim_type", "desynpuf_id", "clm_id"]
    receipts = (
        model.raw("claim_receipts")
        .filter(F.col("claim_type").isin(*FACILITY_TYPES))
        .groupBy(*join_keys)
        .agg(F.min(parse_date("received_dt")).alias("received"))
    )
    lag = F.greatest(_months_after_service(F.col("received")), F.lit(0))
    lag_triangle = materialize(
        claims.alias("claim")
        .join(
            receipts.alias("receipt"),
            null_safe_join_condition("claim", "receipt", join_keys),
        )
        .filter(
            (F.col("received") <= valuation_date)
            & (F.col("claim_thru_date") <= valuation_date)
        )
        .withColumn("service_month", service_month())
        .groupBy("claim.claim_type", "service_month", lag.alias("lag"))
        .agg(F.count("*").alias("claims"), total("claim_payment_amount").alias("paid"))
        .withColumn("age_months", _months_after_service(F.lit(valuation_date)))
    )

    # Add each cell's payments to the running total at its lag, and subtract them at the first lag
    # that its service month has not reached.
    payment_deltas = [
        lag_triangle.selectExpr("claim_type", "lag", "paid AS joining"),
        lag_triangle.selectExpr(
            "claim_type", "age_months + 1 AS lag", "paid AS leaving"
        ),
    ]
    deltas_by_lag = union_all(payment_deltas, fill=True).groupBy("claim_type", "lag")
    lag_window = Window.partitionBy("claim_type").orderBy("lag")
    cumulative_paid = (
        deltas_by_lag.agg(
            total("joining").alias("joining"), total("leaving").alias("leaving")
        )
        .withColumn(
            "after", F.sum(F.col("joining") - F.col("leaving")).over(lag_window)
        )
        .withColumn("before", F.col("after") - F.col("joining"))
    )
    development_factor = F.when(
        F.expr("before > 0 AND after > 0"), safe_divide("after", "before")
    ).otherwise(1.0)
    cumulative_factors = cumulative_paid.withColumn(
        "growth", F.product(development_factor).over(lag_window.orderBy(F.desc("lag")))
    )

    monthly_totals = lag_triangle.groupBy(
        "claim_type", "service_month", "age_months"
    ).agg(F.sum("claims").alias("claims"), F.sum("paid").alias("paid_to_date"))
    totals_with_factors = monthly_totals.withColumn(
        "lag", F.col("age_months") + 1
    ).join(cumulative_factors, ["claim_type", "lag"])
    return totals_with_factors.selectExpr(
        *monthly_totals.columns,
        "1 / growth AS completion_factor",
        "double(paid_to_date) * (growth - 1) AS outstanding_cost",
    )


def _load_facility_claims(
    spark: SparkSession, data_dir: str
) -> tuple[ClaimsModel, DataFrame]:
    model = ClaimsModel.open(spark, data_dir, claim_types=FACILITY_TYPES)
    return model, model.staged_claims.filter(F.col("claim_type").isin(*FACILITY_TYPES))


def _months_after_service(day: Column) -> Column:
    year_diff = F.year(day) - F.year("service_month")
    return 12 * year_diff + F.month(day) - F.month("service_month")
