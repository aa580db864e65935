"""Predict next year's high-cost beneficiaries."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import parse_date, service_year
from claimloom.functions.numbers import equal_share, safe_divide, total
from claimloom.functions.text import is_non_empty
from claimloom.operators.ordering import (
    get_percentile_threshold,
    build_cumulative_distribution,
    with_distribution_stats,
)
from claimloom.plans import diagnoses
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import age_in
from claimloom.plans.staging import CURRENT_MODEL, alive_in, stage_beneficiaries
from claimloom.session import run_concurrently
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

HIGH_COST_MODEL = "models/high_cost"
HIGH_COST_QUALITY = "models/high_cost_quality"

FEATURES = (
    "cost",
    "visit_cost",
    "diagnoses",
    "risk_diagnoses",
    "risk_categories",
    "age",
)

_REG_PARAM = 0.01
_REFERENCE_AGE = 75


def predict_high_cost_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2010,
    percentile: float = 0.90,
) -> DataFrame:
    """Predict the probability that each beneficiary alive in ``year`` reaches its cost percentile.

    A logistic regression is trained on the previous year's labels with features from earlier years,
    then applied one year forward. It uses no data dated in the prediction year, whose actual costs
    are returned alongside the probabilities. The weights are written to ``models/high_cost`` for
    :func:`predict`. The ROC AUCs of the model and of a baseline that ranks by prior-year cost are
    written to ``models/high_cost_quality``.
    """
    model = ClaimsModel.open(spark, data_dir)
    known_enrolment = _get_point_in_time_enrolment(model.raw_enrolment, year)
    usage = materialize(_aggregate_yearly_usage(model))

    def build_labelled_examples(
        members: DataFrame, outcome_year: int, outcome_column: str
    ) -> DataFrame:
        examples = materialize(
            _build_examples(members, usage, outcome_year, outcome_column)
        )
        threshold = get_percentile_threshold(examples, "outcome", percentile)
        return examples.withColumn("is_high_cost", F.col("outcome") >= F.lit(threshold))

    living_members = known_enrolment.join(
        model.members.filter(alive_in(year)), "beneficiary_id", "left_semi"
    )
    weights, scoring_examples = run_concurrently(
        spark,
        [
            lambda: _fit_logistic_regression(
                build_labelled_examples(
                    known_enrolment.filter(alive_in(year - 1)), year - 1, "own_cost"
                )
            ),
            lambda: build_labelled_examples(living_members, year, "cost"),
        ],
    )
    store = TableStore(spark, output_dir)
    predictions = predict(scoring_examples, store.replace(HIGH_COST_MODEL, weights))
    metrics = store.replace(HIGH_COST_QUALITY, _evaluate_predictions(predictions))
    store.commit()
    logger.info("high-cost model on %d: %s", year, metrics.first().asDict())
    return predictions.select(
        "beneficiary_id",
        F.col("last_cost").alias(f"cost_{year - 1}"),
        F.col("outcome").alias(f"cost_{year}"),
        "is_high_cost",
        "probability",
    )


def predict(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a ``probability`` column by applying stored model weights to the ``FEATURES`` columns."""
    weight_by_term = dict(weights.collect())
    log_odds = sum(
        (F.col(name) * weight_by_term[name] for name in FEATURES),
        F.lit(weight_by_term["intercept"]),
    )
    return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _get_point_in_time_enrolment(enrolment: DataFrame, year: int) -> DataFrame:
    """Stage enrolment, nulling death dates from ``year`` on so they can't affect deduplication."""
    died_before_year = F.year(parse_date("bene_death_dt")) < year
    death_date = F.when(died_before_year, F.col("bene_death_dt"))
    return stage_beneficiaries(enrolment.withColumn("bene_death_dt", death_date))


def _aggregate_yearly_usage(model: ClaimsModel) -> DataFrame:
    """Aggregate diagnosis counts and costs by beneficiary, year and risk category.

    ``own_cost`` splits a payment within its own claim only. Unlike the allocated ``cost``, it is
    safe from data leakage from later claims with the same key.
    """
    claims = diagnoses.with_allocated_cost(model.staged_claims).withColumn(
        "own_cost", equal_share("claim_payment_amount", diagnoses.diagnosis_count())
    )
    diagnosis_rows = diagnoses.diagnosis_rows(
        claims, ["allocated_claim_cost", "own_cost"]
    )
    return (
        diagnoses.classify_diagnoses(diagnosis_rows, model.code_lookup)
        .groupBy("beneficiary_id", service_year().alias("year"), CURRENT_MODEL)
        .agg(
            F.count("*").alias("rows"),
            F.sum("allocated_claim_cost").alias("cost"),
            F.sum("own_cost").alias("own_cost"),
            F.expr(
                "sum(own_cost) FILTER (WHERE claim_type = 'outpatient') AS visit_cost"
            ),
        )
    )


def _build_examples(
    members: DataFrame, usage: DataFrame, year: int, outcome_column: str
) -> DataFrame:
    """Build each member's ``FEATURES`` from data before ``year``, plus ``outcome`` and ``last_cost``.

    ``outcome`` is the sum of ``outcome_column`` in ``year``. Cost and diagnosis count features use
    yearly averages, so they are comparable across different lengths of history.
    """
    is_past = F.col("year") < year
    is_past_risk_diagnosis = is_past & is_non_empty(CURRENT_MODEL)
    history_years = F.coalesce(year - F.min(F.when(is_past, F.col("year"))), F.lit(1))

    def log_yearly_average(column: str, condition: Column, unit: int = 1) -> Column:
        amount = F.greatest(total(F.when(condition, F.col(column))), F.lit(0))
        return F.log1p(safe_divide(amount, history_years * unit))

    categories = F.collect_set(F.when(is_past_risk_diagnosis, F.col(CURRENT_MODEL)))
    age = F.greatest(
        F.least(F.coalesce(age_in(year), F.lit(_REFERENCE_AGE)), F.lit(110)), F.lit(0)
    )
    return (
        members.filter("beneficiary_id IS NOT NULL")
        .join(usage, "beneficiary_id", "left")
        .groupBy("beneficiary_id", age.cast("double").alias("age"))
        .agg(
            log_yearly_average("own_cost", is_past, 1000).alias("cost"),
            log_yearly_average("visit_cost", is_past, 1000).alias("visit_cost"),
            log_yearly_average("rows", is_past).alias("diagnoses"),
            log_yearly_average("rows", is_past_risk_diagnosis).alias("risk_diagnoses"),
            F.log1p(F.size(categories)).alias("risk_categories"),
            total(F.when(F.col("year") == year - 1, F.col("cost"))).alias("last_cost"),
            total(F.when(F.col("year") == year, F.col(outcome_column))).alias(
                "outcome"
            ),
        )
    )


def _fit_logistic_regression(examples: DataFrame) -> DataFrame:
    """Return fitted ``term`` and ``weight`` rows, using the smoothed base rate for a single class."""
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if("is_high_cost")
    ).first()
    weights = [math.log((positive_count + 1) / (row_count - positive_count + 1))] + [
        0.0
    ] * len(FEATURES)
    if 0 < positive_count < row_count:
        training_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples.withColumn("label", F.col("is_high_cost").cast("double")))
        model = LogisticRegression(regParam=_REG_PARAM).fit(training_df)
        weights = [model.intercept, *model.coefficients]
    # Round off floating-point noise caused by summing task gradients in a nondeterministic order.
    terms = zip(
        ("intercept", *FEATURES), (round(float(weight), 5) for weight in weights)
    )
    return create_local_dataframe(
        examples.sparkSession, terms, "term string, weight double"
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count("*").alias("beneficiaries"),
        F.avg(F.col("is_high_cost").cast("int")).alias("true_share"),
        F.avg("probability").alias("mean_probability"),
    ).withColumns(
        {
            "model_auc": _roc_auc(predictions, "probability"),
            "last_cost_auc": _roc_auc(predictions, "last_cost"),
        }
    )


def _roc_auc(predictions: DataFrame, score: str) -> Column:
    """Compute the exact ROC AUC from the midranks of the high-cost rows (Mann-Whitney U)."""
    ranked = with_distribution_stats(
        predictions,
        build_cumulative_distribution(predictions, score),
        score,
        ["beneficiary_id"],
    )
    rank = (F.col("first_position") + F.col("last_position")) / 2
    positive_count = F.count_if("is_high_cost").cast("double")
    u_statistic = (
        F.sum(F.when(F.col("is_high_cost"), rank))
        - positive_count * (positive_count - 1) / 2
    )
    return ranked.agg(
        safe_divide(u_statistic, positive_count * (F.count("*") - positive_count))
    ).scalar()
