"""Allocated cost by diagnosis and by clinical category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import clinical_category, condition_code
from claimloom.functions.numbers import safe_divide
from claimloom.operators.ordering import (
    exact_percentile,
    reaches_percentile,
    build_cumulative_distribution,
    with_distribution_stats,
)
from claimloom.plans.diagnoses import summarise_facts
from claimloom.sources.parquet import short_splits
from claimloom.sources.scratch import materialize

_COST_COLUMN = "total_allocated_cost"


def rank_conditions(
    facts: DataFrame, percentile: float, *, totals: DataFrame | None = None
) -> DataFrame:
    """Rank the diagnoses in the core facts by cost and flag those at or above ``percentile``.

    Unmapped diagnoses keep their billed text, so their cardinality is unbounded and the ranking
    is distributed. See :func:`summarise_facts` for ``totals``.
    """
    groups = {"diagnosis_code": condition_code()}
    # Use small input splits because collect_set sorts each task's entire input.
    with short_splits(facts.sparkSession):
        conditions = materialize(
            summarise_facts(facts, groups, "opens_condition", totals=totals)
        )
    distribution = build_cumulative_distribution(conditions, _COST_COLUMN)
    return with_distribution_stats(
        conditions, distribution, _COST_COLUMN, ["diagnosis_code"]
    ).select(
        *conditions.columns,
        safe_divide(_COST_COLUMN, "diagnosis_rows").alias("avg_allocated_cost"),
        distribution.agg(exact_percentile(_COST_COLUMN, percentile))
        .scalar()
        .alias("high_cost_cutoff"),
        reaches_percentile(percentile).alias("is_high_cost"),
        F.col("dense_rank").cast("int").alias("cost_rank"),
    )


def summarise_categories(
    facts: DataFrame,
    *,
    totals: DataFrame | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Aggregate diagnoses, patients, claims, cost and match counts by first clinical category.

    See :func:`summarise_facts` for ``totals`` and ``members``.
    """
    categories = summarise_facts(
        facts,
        {"ccsr_category": clinical_category()},
        "opens_category",
        totals=totals,
        members=members,
        ccsr_mapped_rows="has_ccsr_match",
        hcc_mapped_rows="has_hcc_match",
    )
    return categories.select(
        "ccsr_category",
        "diagnosis_rows",
        "beneficiaries",
        "claims",
        _COST_COLUMN,
        safe_divide(_COST_COLUMN, "diagnosis_rows").alias("avg_allocated_cost"),
        "ccsr_mapped_rows",
        "hcc_mapped_rows",
    )
