"""Risk scores by payment year, with comparisons across tier thresholds and risk models."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import service_year
from claimloom.functions.numbers import MONEY, rounded_ratio, safe_divide, total
from claimloom.functions.text import sorted_array_join
from claimloom.operators.joins import lookup_join, union_all
from claimloom.parameters import Parameters, TierThresholds
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import (
    DEFAULT_COEFFICIENT,
    RISK_TIERS,
    SCORE,
    demographic_adjustment,
    get_published_coefficients,
    risk_tier,
)
from claimloom.plans.staging import CURRENT_MODEL, RISK_MODELS, alive_in
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import create_local_dataframe

SCENARIOS = MappingProxyType(
    {
        "default": TierThresholds(),
        "strict": TierThresholds(0.25, 1.1, 2.0),
        "lenient": TierThresholds(1.1, 2.5, 5.0),
    }
)

_MEMBER_YEAR_KEY = ["beneficiary_id", "payment_year"]


def annual_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2008,
    last_year: int = 2010,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Compute each beneficiary's risk score for every payment year in which they were alive.

    Scores use only that year's diagnoses and published coefficients. A missing or unparseable
    coefficient defaults to 1.0, and ``defaulted_hcc_count`` counts the categories affected.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    return _compute_annual_scores(
        model, _get_annual_categories(model), first_year, last_year
    )


def hierarchical_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2008,
    last_year: int = 2010,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Compute annual risk scores before and after dropping HCCs superseded by a more severe one.

    One category supersedes another if that year's rules in ``hcc_hierarchies`` contain a path of
    any length to it and no reverse path. Categories in a cycle therefore never drop each other.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    join_keys = ["year_text", "hcc_category"]
    ancestors = materialize(
        _find_category_ancestors(model.raw("hcc_hierarchies")).toDF(
            *join_keys, "superiors"
        )
    )
    categories = lookup_join(
        _get_annual_categories(model),
        ancestors,
        join_keys,
        spread_by=["beneficiary_id"],
    )
    member_year_hccs = F.collect_list("hcc_category").over(
        Window.partitionBy(*_MEMBER_YEAR_KEY)
    )
    flagged_categories = categories.withColumn(
        "is_dropped", F.arrays_overlap("superiors", member_year_hccs)
    )
    dropped_aggs = {
        "dropped": F.collect_list(F.when(F.col("is_dropped"), F.col("hcc_category"))),
        "lost": F.sum(
            F.when(F.col("is_dropped"), _coefficient_or_default()).otherwise(0)
        ),
    }
    scores = _compute_annual_scores(
        model, flagged_categories, first_year, last_year, **dropped_aggs
    )
    adjusted_score = F.col("total_hcc_score") - F.coalesce("lost", F.lit(0))
    return scores.select(
        *_MEMBER_YEAR_KEY,
        F.expr("unique_hcc_count - coalesce(array_size(dropped), 0) AS kept_hcc_count"),
        sorted_array_join("dropped").alias("dropped_hccs"),
        F.col("total_hcc_score").alias("score_before"),
        F.col("risk_tier").alias("tier_before"),
        adjusted_score.alias("total_hcc_score"),
        risk_tier(adjusted_score, model.parameters.tier_thresholds).alias("risk_tier"),
    )


def physician_panels(
    spark: SparkSession, data_dir: str, *, first_year: int = 2008, last_year: int = 2010
) -> DataFrame:
    """Compare actual and risk-adjusted expected facility cost per physician panel and year.

    A beneficiary is attributed to the physician with the most carrier claims for them that year.
    Ties are broken by latest visit, then lowest id. Unattributed beneficiaries form a panel with a
    null id. ``expected_cost`` allocates the year's cost in proportion to the annual risk scores.
    """
    model = ClaimsModel.open(spark, data_dir).keep("staged_claims")
    claims = model.staged_claims.withColumn("payment_year", service_year())
    sort_key = "struct(-count(*), -unix_date(max(claim_thru_date)), prf_physn_npi_1)"
    visits = (
        claims.filter("claim_type = 'carrier' AND prf_physn_npi_1 != ''")
        .groupBy(*_MEMBER_YEAR_KEY, "prf_physn_npi_1")
        .agg(F.expr(f"{sort_key} AS preference"))
    )
    payments = claims.filter("claim_type != 'carrier'").select(
        *_MEMBER_YEAR_KEY, "claim_payment_amount"
    )
    utilization = union_all([visits, payments], fill=True).groupBy(*_MEMBER_YEAR_KEY)
    attributions = utilization.agg(
        F.min("preference")["prf_physn_npi_1"].alias("physician_id"),
        F.sum("claim_payment_amount").alias("paid"),
    )
    panels = materialize(
        _compute_annual_scores(
            model, _get_annual_categories(model), first_year, last_year
        )
        .join(attributions, _MEMBER_YEAR_KEY, "left")
        .groupBy("payment_year", "physician_id")
        .agg(
            F.count("*").alias("beneficiaries"),
            F.sum("total_hcc_score").alias("total_risk_score"),
            total("paid").alias("actual_cost"),
        )
    )
    cost_per_point = safe_divide(F.sum("actual_cost"), F.sum("total_risk_score")).alias(
        "cost_per_point"
    )
    # Safe to broadcast: there is only one rate per year.
    rates = F.broadcast(panels.groupBy("payment_year").agg(cost_per_point))
    expected_cost = F.col("cost_per_point") * F.col("total_risk_score")
    return panels.join(rates, "payment_year").select(
        *panels.columns,
        expected_cost.alias("expected_cost"),
        safe_divide("actual_cost", expected_cost).alias("cost_ratio"),
    )


def risk_tier_transitions(
    spark: SparkSession, data_dir: str, *, first_year: int = 2008, last_year: int = 2010
) -> DataFrame:
    """Summarise members' year-over-year transitions between risk tiers, or to 'deceased'."""
    scores = annual_risk_scores(
        spark, data_dir, first_year=first_year, last_year=last_year
    )
    year_window = Window.partitionBy("beneficiary_id").orderBy("payment_year")
    transitions = scores.select(
        F.col("payment_year").alias("from_year"),
        F.col("risk_tier").alias("from_tier"),
        F.lead("risk_tier", default="deceased").over(year_window).alias("to_tier"),
        (F.lead("total_hcc_score").over(year_window) - F.col("total_hcc_score")).alias(
            "change"
        ),
    )
    counts = (
        transitions.filter(F.col("from_year") < last_year)
        .groupBy("from_year", "from_tier", "to_tier")
        .agg(F.count("*").alias("beneficiaries"), F.sum("change").alias("change"))
    )
    from_tier_total = F.sum("beneficiaries").over(
        Window.partitionBy("from_year", "from_tier")
    )
    return counts.withColumns(
        {
            "share": safe_divide("beneficiaries", from_tier_total),
            "avg_score_change": safe_divide("change", "beneficiaries"),
        }
    ).drop("change")


def risk_threshold_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Mapping[str, TierThresholds] = SCENARIOS,
) -> DataFrame:
    """Count beneficiaries per risk tier for each threshold scenario, in a single scoring pass.

    ``moved_in`` counts the members whose tier differs from the baseline: the scenario named
    'default', or the standard thresholds if no scenario has that name.
    """
    score = F.col("total_hcc_score").cast(SCORE)
    baseline_tier = risk_tier(score, scenarios.get("default", TierThresholds()))
    scenario_tiers = (
        F.struct(
            F.lit(name).alias("scenario"),
            risk_tier(score, thresholds).alias("risk_tier"),
        )
        for name, thresholds in scenarios.items()
    )
    scores = ClaimsModel.open(spark, data_dir).patient_risk_scores
    tier_assignments = scores.select(
        baseline_tier.alias("usual_tier"), F.inline(F.array(*scenario_tiers))
    )
    all_tiers = create_local_dataframe(
        spark,
        [(None, name, tier) for name in scenarios for tier in RISK_TIERS],
        "usual_tier string, scenario string, risk_tier string",
    )
    return (
        tier_assignments.unionByName(all_tiers)
        .groupBy("scenario", "risk_tier")
        .agg(
            F.count("usual_tier").alias("beneficiaries"),
            F.count_if(F.col("usual_tier") != F.col("risk_tier")).alias("moved_in"),
        )
    )


def hcc_model_comparison(
    spark: SparkSession, data_dir: str, *, parameters: Parameters | None = None
) -> DataFrame:
    """Compare current tiers and scores with those of the crosswalk's other six risk models.

    The baseline tier and score come from the mart. The other models have no coefficients, so each
    of their categories uses the default of 1.0.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)
    other_models = [name for name in RISK_MODELS if name != CURRENT_MODEL]
    distinct_count_aggs = (
        F.size(F.collect_set(F.nullif(name, F.lit("")))).alias(name)
        for name in other_models
    )
    counts = (
        model.diagnoses_with_hcc.filter("has_hcc_match")
        .select("beneficiary_id", *other_models)
        .distinct()
        .groupBy("beneficiary_id")
        .agg(*distinct_count_aggs)
    )
    counts_by_model = model.patient_risk_scores.join(
        counts, "beneficiary_id", "left"
    ).unpivot(
        ["risk_tier", "total_hcc_score", "demographic_adjustment"],
        other_models,
        "model",
        "categories",
    )
    baseline_score = F.col("total_hcc_score").cast(SCORE)
    hcc_component = F.coalesce("categories", F.lit(0)) * DEFAULT_COEFFICIENT
    model_score = hcc_component + F.col("demographic_adjustment").cast(SCORE)
    return counts_by_model.groupBy(
        "model",
        F.col("risk_tier").alias("v28_tier"),
        risk_tier(model_score, model.parameters.tier_thresholds).alias("model_tier"),
    ).agg(
        F.count("*").alias("beneficiaries"),
        safe_divide(total(model_score - baseline_score), F.count("*")).alias(
            "avg_score_change"
        ),
    )


def hcc_recapture_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_gap_year: int = 2009,
    last_gap_year: int = 2010,
) -> DataFrame:
    """Return the HCCs coded for a living beneficiary in one year but not in the next.

    Payment is based on a single year's diagnoses, so a chronic condition only counts if recoded.
    """
    flagged_categories = _flag_recaptured_categories(
        ClaimsModel.open(spark, data_dir), first_gap_year, last_gap_year
    )
    return flagged_categories.filter("NOT recaptured").drop("recaptured")


def hcc_recapture_value(
    spark: SparkSession,
    data_dir: str,
    *,
    first_gap_year: int = 2009,
    last_gap_year: int = 2010,
) -> DataFrame:
    """Compute each HCC's annual recapture rate and the risk score impact of its gaps.

    ``score_at_stake`` is the number of gaps times the category's published coefficient for the
    gap year (1.0 if missing). Use it to prioritise categories for follow-up.
    """
    model = ClaimsModel.open(spark, data_dir)
    recapture_counts = (
        _flag_recaptured_categories(model, first_gap_year, last_gap_year)
        .groupBy("gap_year", "hcc_category")
        .agg(
            F.count("*").alias("beneficiaries"),
            F.count_if("recaptured").alias("recaptured"),
        )
    )
    coefficient = _coefficient_or_default()
    return _with_coefficient(recapture_counts, model, "gap_year").select(
        *recapture_counts.columns,
        rounded_ratio("recaptured", "beneficiaries", 4).alias("recapture_rate"),
        coefficient.alias("hcc_coefficient"),
        (coefficient * F.expr("beneficiaries - recaptured")).alias("score_at_stake"),
    )


def _flag_recaptured_categories(
    model: ClaimsModel, first_gap_year: int, last_gap_year: int
) -> DataFrame:
    """Return each living member's prior-year HCCs with a ``recaptured`` flag."""
    gap_year = F.col("gap_year")
    prior_year_hccs = (
        model.risk_diagnoses.withColumn("gap_year", service_year() + 1)
        .groupBy("beneficiary_id", "gap_year", "hcc_category")
        .agg(
            F.count_distinct("claim_pk").alias("prior_year_claims"),
            F.max("claim_thru_date").alias("last_coded_date"),
        )
    )
    year_window = Window.partitionBy("beneficiary_id", "hcc_category").orderBy(
        "gap_year"
    )
    # The join partitions the rows by beneficiary, so the window can reuse that partitioning.
    return (
        prior_year_hccs.join(model.members, "beneficiary_id")
        .withColumn(
            "recaptured", F.lead("gap_year").over(year_window).eqNullSafe(gap_year + 1)
        )
        .filter(gap_year.between(first_gap_year, last_gap_year) & alive_in(gap_year))
        .select(*prior_year_hccs.columns, "recaptured")
    )


def _with_coefficient(rows: DataFrame, model: ClaimsModel, year: str) -> DataFrame:
    """Add the highest parseable ``coefficient`` published for each row's category and year."""
    coefficients = get_published_coefficients(model.raw("hcc_coefficients")).toDF(
        "year_text", "hcc_category", "coefficient"
    )
    rows_with_year = rows.withColumn("year_text", F.col(year).cast("string"))
    return lookup_join(
        rows_with_year,
        coefficients,
        ["year_text", "hcc_category"],
        spread_by=rows.columns,
    )


def _coefficient_or_default() -> Column:
    return F.coalesce("coefficient", F.lit(DEFAULT_COEFFICIENT))


def _get_annual_categories(model: ClaimsModel) -> DataFrame:
    """Return each beneficiary's distinct HCCs per ``payment_year``, with their coefficients."""
    diagnoses = model.risk_diagnoses.withColumn("payment_year", service_year())
    categories = diagnoses.select(*_MEMBER_YEAR_KEY, "hcc_category").distinct()
    return _with_coefficient(categories, model, "payment_year")


def _compute_annual_scores(
    model: ClaimsModel,
    categories: DataFrame,
    first_year: int,
    last_year: int,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute each living member's annual score, plus any ``extra_aggs`` over their categories."""
    components = categories.groupBy(*_MEMBER_YEAR_KEY).agg(
        F.count("*").alias("categories"),
        F.count_if(F.isnull("coefficient")).alias("defaulted"),
        F.sum(_coefficient_or_default()).alias("component"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    year = F.col("payment_year")
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year), F.lit(1)))
    member_years = (
        model.members.filter("beneficiary_id IS NOT NULL")
        .withColumn("payment_year", years)
        .filter(alive_in(year))
    )
    hcc_component = F.coalesce("component", F.lit(0))
    adjustment = demographic_adjustment(year).cast(MONEY)
    return member_years.join(components, _MEMBER_YEAR_KEY, "left").select(
        *_MEMBER_YEAR_KEY,
        F.coalesce("categories", F.lit(0)).alias("unique_hcc_count"),
        F.coalesce("defaulted", F.lit(0)).alias("defaulted_hcc_count"),
        hcc_component.alias("hcc_component_score"),
        adjustment.alias("demographic_adjustment"),
        (hcc_component + adjustment).alias("total_hcc_score"),
        risk_tier(hcc_component + adjustment, model.parameters.tier_thresholds).alias(
            "risk_tier"
        ),
        *extra_aggs,
    )


def _find_category_ancestors(rules: DataFrame) -> DataFrame:
    """Return the array of superseding categories for each year and category.

    Computes the transitive closure with iterative self-joins, each doubling the maximum path length.
    """
    edges = rules.selectExpr(
        "payment_year", "hcc_category AS upper", "superseded_hcc_category AS lower"
    )
    paths, path_count = (
        materialize(edges.filter("'' NOT IN (payment_year, upper, lower)").distinct()),
        0,
    )
    while path_count < (path_count := paths.count()):
        left, right = (
            paths.withColumnRenamed(endpoint, "middle")
            for endpoint in ("lower", "upper")
        )
        extended_paths = left.join(right, ["payment_year", "middle"]).select(
            paths.columns
        )
        paths = materialize(paths.union(extended_paths).distinct())
    reversed_paths = paths.toDF("payment_year", "lower", "upper")
    acyclic_paths = paths.join(reversed_paths, paths.columns, "left_anti")
    return acyclic_paths.groupBy("payment_year", "lower").agg(F.collect_list("upper"))
