"""Models that estimate the cost of conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.codes import UNMAPPED, clinical_category
from claimloom.functions.numbers import safe_divide
from claimloom.functions.text import is_non_empty
from claimloom.learning.linear import fit_ridge
from claimloom.operators.joins import lookup_array_elements
from claimloom.operators.ordering import (
    build_cumulative_distribution,
    with_distribution_stats,
)
from claimloom.parameters import Parameters
from claimloom.plans.diagnoses import look_up_diagnoses
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import FEMALE_CODE, age_in
from claimloom.plans.staging import CLAIM_KEY, CURRENT_MODEL, billing_provider
from claimloom.sources.schemas import DIAGNOSIS_COLUMNS, FACILITY_TYPES
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe

FITTED_COEFFICIENTS = "models/hcc_coefficients"
PAYMENT_MODEL = "models/claim_payment"

_CATEGORY_TERM_PREFIX = "hcc_"


def fit_hcc_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Fit cost coefficients for risk categories, age bands and sex, as multiples of the mean cost.

    Runs a ridge regression over all enrolled beneficiaries, with negative totals clipped to 0.
    The category coefficients are written to ``models/hcc_coefficients``, in the format that
    ``patient_risk_scores`` expects for ``coefficients``.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    category_term = F.when(
        is_non_empty(CURRENT_MODEL),
        F.concat(F.lit(_CATEGORY_TERM_PREFIX), CURRENT_MODEL),
    )
    usage = (
        model.diagnosis_facts.groupBy("beneficiary_id", CURRENT_MODEL)
        .agg(F.sum("allocated_claim_cost").alias("cost"))
        .groupBy("beneficiary_id")
        .agg(
            F.collect_list(category_term).alias("categories"),
            F.sum("cost").alias("cost"),
        )
    )
    age = age_in(model.parameters.as_of_date.year)
    demographics = F.array(
        F.when(age >= 85, "age_85_plus").when(age >= 75, "age_75_84"),
        F.when(F.col("sex_code") == FEMALE_CODE, f"sex_{FEMALE_CODE}"),
    )
    all_terms = F.array_compact(
        F.concat(demographics, F.coalesce("categories", F.array()))
    )
    observations = materialize(
        model.members.filter("beneficiary_id IS NOT NULL")
        .join(usage, "beneficiary_id", "left")
        .select(all_terms.alias("terms"), F.greatest("cost", F.lit(0)).alias("cost"))
    )
    # The solution is linear in the target, so it can be normalized by the mean cost after fitting.
    scale = observations.agg(safe_divide(F.count("*"), F.sum("cost"))).first()[0] or 0.0
    ridge_model = fit_ridge(observations, "terms", "cost", penalty)
    terms = create_local_dataframe(
        spark,
        [(name, count, value * scale) for name, count, value in ridge_model.terms],
        "term string, beneficiaries bigint, coefficient double",
    )
    store = TableStore(spark, output_dir)
    category = F.substr("term", F.lit(len(_CATEGORY_TERM_PREFIX) + 1))
    coefficients = store.replace(
        FITTED_COEFFICIENTS,
        terms.select(
            "term",
            "beneficiaries",
            F.when(F.col("term").startswith(_CATEGORY_TERM_PREFIX), category).alias(
                "hcc_category"
            ),
            F.col("coefficient").alias("hcc_coefficient"),
        ),
    )
    store.commit()
    return coefficients.select(
        "term", "beneficiaries", F.col("hcc_coefficient").alias("coefficient")
    )


def reweighted_cost_allocation(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Allocate payments to diagnoses by each category's typical cost instead of equally.

    Starting from an equal split, each iteration allocates every positive payment in proportion to
    its diagnoses' weights, then sets each category's weight to its mean allocation. Claims with the
    same categories are pre-aggregated, so each iteration is one scan that shuffles only sums.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    model = ClaimsModel.open(spark, data_dir, claim_types=FACILITY_TYPES)
    category_sets = _aggregate_payments_by_category_set(model)

    def allocate_costs(weighted_df: DataFrame) -> DataFrame:
        """Compute each label's diagnosis count, cost and new weight from weighted ``entries``."""
        total_weight = (
            "aggregate(entries, 0D, (so_far, entry) -> so_far + entry.weight)"
        )
        rates = weighted_df.selectExpr(
            "claims", "entries", f"paid / {total_weight} AS rate"
        )
        by_label = rates.selectExpr("claims", "rate", "inline(entries)").groupBy(
            "label"
        )
        totals = by_label.agg(
            F.expr("sum(claims) AS rows"), F.expr("sum(rate * weight) AS cost")
        )
        return materialize(totals.withColumn("weight", F.col("cost") / F.col("rows")))

    equal_weights = F.expr("transform(labels, label -> struct(label, 1D AS weight))")
    equal_split = allocation = allocate_costs(
        category_sets.withColumn("entries", equal_weights)
    )
    keyed_df = category_sets.withColumn("entries", F.col("labels"))
    max_diagnoses = len(DIAGNOSIS_COLUMNS)
    for _ in range(iterations - 1):
        weights = allocation.selectExpr("label", "struct(label, weight)")
        weighted_df = lookup_array_elements(
            keyed_df, "entries", weights, max_length=max_diagnoses, row_key=["labels"]
        )
        allocation = allocate_costs(weighted_df)
    return allocation.join(
        equal_split.selectExpr("label", "cost AS equal_split_cost"), "label"
    ).selectExpr(
        "substring_index(label, ' ', 1) AS claim_type",
        "substr(label, instr(label, ' ') + 1) AS ccsr_category",
        "rows AS diagnosis_rows",
        "equal_split_cost",
        "cost AS reweighted_cost",
        "weight",
    )


def unusual_claim_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_deviation: float = 3.0,
    penalty: float = 5.0,
) -> DataFrame:
    """Rank facility claims by how far their payment deviates from that of similar claims.

    A ridge regression fitted on positive payments predicts the log payment from the claim type,
    length of stay, diagnosis count, and clinical and risk categories. The model is written to
    ``models/claim_payment``. ``deviation`` is the residual standardized within the claim type, and
    is positive if the claim was paid more than expected. Reversals are scored on their absolute
    amount. Zero payments are denials, so they are returned with a null deviation and rank. Claims
    with no parseable payment or no diagnoses are excluded; the quarantine handles them.
    """
    model = ClaimsModel.open(spark, data_dir, claim_types=FACILITY_TYPES)
    claims = materialize(_build_payment_features(model))
    is_paid = F.col("claim_payment_amount") > 0
    ridge_model = fit_ridge(claims.filter(is_paid), "terms", "log_payment", penalty)
    store = TableStore(spark, output_dir)
    schema = "term string, claims bigint, coefficient double"
    store.replace(
        PAYMENT_MODEL, create_local_dataframe(spark, ridge_model.terms, schema)
    )
    store.commit()

    residual = F.expr("cast(log_payment - predicted AS decimal(12,6))")
    predictions = ridge_model.predict(claims, "terms", "predicted")
    residuals = materialize(predictions.withColumn("error", residual).drop("terms"))
    rmse_by_type = (
        residuals.filter(is_paid)
        .groupBy("claim_type")
        .agg(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("spread"))
    )
    deviation = F.round(F.coalesce(safe_divide("error", "spread"), F.col("error")), 4)
    # Safe to broadcast: there is only one row per claim type.
    scored_claims = residuals.join(
        F.broadcast(rmse_by_type), "claim_type", "left"
    ).withColumns({"deviation": deviation, "distance": F.abs(deviation)})
    distribution = build_cumulative_distribution(
        scored_claims.filter("distance IS NOT NULL"), "distance"
    )
    return with_distribution_stats(
        scored_claims, materialize(distribution), "distance", CLAIM_KEY
    ).select(
        *CLAIM_KEY,
        "provider_id",
        "length_of_stay",
        "claim_payment_amount",
        F.round(F.exp("predicted"), 2).alias("expected_payment"),
        "deviation",
        F.col("dense_rank").alias("deviation_rank"),
        F.coalesce(F.col("distance") > max_deviation, F.lit(False)).alias("is_unusual"),
    )


def _aggregate_payments_by_category_set(model: ClaimsModel) -> DataFrame:
    """Aggregate positive payments by their diagnosis categories and materialize the result.

    Each row has a claim count (``claims``), a total payment (``paid``) and the sorted diagnosis
    ``labels``, each formatted as ``<claim type> <category>``.
    """
    category = clinical_category().alias("name")
    lookup = materialize(model.clinical_lookup.select("icd9_code", category))
    paid_claims = model.staged_claims.filter("claim_payment_amount > 0")
    claims = look_up_diagnoses(paid_claims, lookup, ["claim_payment_amount"])
    unmapped = f"array_repeat('{UNMAPPED}', int(diagnosis_rows) - size(found))"
    labels = (
        f"sort_array(transform(found || {unmapped}, name -> claim_type || ' ' || name))"
    )
    category_sets = claims.groupBy(F.expr(f"{labels} AS labels")).agg(
        F.expr("count(*) AS claims"),
        F.expr("double(sum(claim_payment_amount)) AS paid"),
    )
    return materialize(category_sets)


def _build_payment_features(model: ClaimsModel) -> DataFrame:
    """Build model terms, prefixed by claim type, for each claim with a payment and a diagnosis."""
    categories = F.array(
        F.concat(F.lit("ccsr "), clinical_category()),
        F.concat(F.lit("hcc "), F.nullif(CURRENT_MODEL, F.lit(""))),
    )
    lookup = model.code_lookup.select(
        "icd9_code", F.array_compact(categories).alias("terms")
    )
    stay_days = F.datediff("claim_thru_date", "claim_from_date")
    passthrough_columns = ["provider_id", "length_of_stay", "claim_payment_amount"]
    claims = model.staged_claims.filter("claim_payment_amount IS NOT NULL").withColumns(
        {
            "provider_id": billing_provider(),
            "length_of_stay": F.when(stay_days >= 0, stay_days),
        }
    )
    # Length of stay is binned on a log2 scale: 0, 1-2, 3-6, 7-14 days and so on.
    base_terms = """array(
        'base',
        'stay band ' || coalesce(string(floor(log2(length_of_stay + 1))), 'unknown'),
        'diagnoses ' || string(diagnosis_rows)
    )"""
    terms = f"transform(array_union({base_terms}, flatten(found)), term -> claim_type || ' ' || term)"
    log_payment = "ln(nullif(abs(claim_payment_amount), 0))"
    return look_up_diagnoses(
        claims, materialize(lookup), passthrough_columns
    ).selectExpr(
        *CLAIM_KEY,
        *passthrough_columns,
        f"{terms} AS terms",
        f"{log_payment} AS log_payment",
    )
