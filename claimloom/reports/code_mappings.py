"""Code mapping maintenance reports: unmapped codes, ambiguous translations and release impact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.codes import ICD9_PATTERN, clean_code
from claimloom.functions.numbers import total
from claimloom.functions.text import matches_fully, or_empty, sorted_array_join
from claimloom.operators.components import component_roots
from claimloom.operators.joins import lookup_join
from claimloom.parameters import Parameters
from claimloom.plans.diagnoses import build_facts_with_distinct_flags, summarise_facts
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import score_beneficiaries
from claimloom.plans.staging import CLAIM_KEY, CURRENT_MODEL
from claimloom.plans.translation import get_usable_translations
from claimloom.session import run_concurrently
from claimloom.sources.code_files import released_table
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import read_table

NO_CATEGORY = "NONE"


def unmapped_code_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed ICD-9 codes that have no translation, with the reason, usage and cost.

    The reason is 'malformed', 'no_usable_target' (listed but not translatable) or 'not_listed'.
    """
    model = ClaimsModel.open(spark, data_dir)
    facts = build_facts_with_distinct_flags(
        model.staged_claims, model.code_lookup, opens_code=[F.col("icd9_code")]
    )
    unmapped = materialize(
        facts.filter("mapped_icd10_code IS NULL").select(
            "icd9_code",
            "diagnosis_code",
            "beneficiary_id",
            "allocated_claim_cost",
            "opens_code",
        )
    )
    variant_counts = unmapped.groupBy("icd9_code").agg(
        F.count_distinct("diagnosis_code")
    )
    summary = (
        summarise_facts(unmapped, {"icd9_code": F.col("icd9_code")}, "opens_code")
        .join(variant_counts.toDF("icd9_code", "spellings"), "icd9_code")
        .select(
            "icd9_code",
            "diagnosis_rows",
            "spellings",
            "claims",
            "beneficiaries",
            "total_allocated_cost",
        )
    )
    gem_codes = model.icd9_to_icd10_gem.select(
        clean_code("icd9_code").alias("icd9_code"), F.lit(True).alias("is_listed")
    ).distinct()
    reason = (
        F.when(~matches_fully("icd9_code", ICD9_PATTERN), "malformed")
        .when(F.col("is_listed"), "no_usable_target")
        .otherwise("not_listed")
    )
    joined = summary.join(gem_codes, "icd9_code", "left")
    return joined.select(
        "icd9_code", reason.alias("reason"), *summary.drop("icd9_code").columns
    )


def translation_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed ICD-9 codes whose risk category depends on which translation is chosen.

    The preferred translation is chosen by flags and lexical order, not on clinical grounds, so a
    medical coder should review these codes. A translation with no category has the outcome 'NONE'.
    """
    model = ClaimsModel.open(spark, data_dir)
    preferred = model.icd9_to_icd10_map.select(
        "icd9_code", "icd10_code", "is_preferred_mapping"
    )
    candidates = (
        get_usable_translations(model.icd9_to_icd10_gem)
        .select("icd9_code", "icd10_code")
        .distinct()
        .join(preferred, ["icd9_code", "icd10_code"], "left")
        .join(model.staged_hcc_mappings, "icd10_code", "left")
    )
    outcome = F.coalesce(F.nullif(CURRENT_MODEL, F.lit("")), F.lit(NO_CATEGORY))
    is_preferred = F.col("is_preferred_mapping")
    ambiguous = (
        candidates.groupBy("icd9_code")
        .agg(
            F.count("*").alias("candidate_count"),
            F.max(F.when(is_preferred, F.col("icd10_code"))).alias("icd10_code"),
            F.max(F.when(is_preferred, outcome)).alias("chosen_outcome"),
            F.collect_set(outcome).alias("outcomes"),
        )
        .filter(F.size("outcomes") > 1)
    )
    usage = _count_code_usage(model.claim_diagnoses, ambiguous.select("icd9_code"))
    return (
        ambiguous.join(usage, "icd9_code")
        .join(model.staged_icd10_codes, "icd10_code", "left")
        .select(
            "icd9_code",
            "candidate_count",
            F.col("icd10_code").alias("chosen_icd10_code"),
            F.col("icd10_description").alias("chosen_description"),
            "chosen_outcome",
            sorted_array_join(F.expr("array_remove(outcomes, chosen_outcome)")).alias(
                "other_outcomes"
            ),
            "diagnosis_rows",
            "beneficiaries",
        )
    )


def code_translation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each translatable ICD-9 code's family, with its size, diagnosis count and cost.

    A family is a connected component in the graph of usable translations. It covers the same
    conditions in both code sets, so spending can be compared across the ICD-10 transition. The
    family id is its lowest ICD-9 code.
    """
    model = ClaimsModel.open(spark, data_dir)
    edges = get_usable_translations(model.icd9_to_icd10_gem).select(
        "icd9_code", "icd10_code"
    )
    # An ICD-10 node only connects its ICD-9 source codes, so the lowest of them can represent it.
    targets = edges.groupBy("icd10_code").agg(F.min("icd9_code").alias("stand_in"))
    usage = model.diagnosis_facts.groupBy("icd9_code").agg(
        F.count("*").alias("rows"), F.sum("allocated_claim_cost").alias("cost")
    )
    roots, usage = run_concurrently(
        spark,
        [
            partial(
                component_roots,
                edges.join(targets, "icd10_code"),
                "icd9_code",
                "stand_in",
            ),
            partial(materialize, usage),
        ],
    )
    membership = (
        edges.select("icd9_code")
        .distinct()
        .join(roots.withColumnRenamed("node", "icd9_code"), "icd9_code", "left")
        .select("icd9_code", F.coalesce("root", "icd9_code").alias("family_id"))
    )
    target_counts = targets.groupBy(F.col("stand_in").alias("icd9_code")).count()
    family_stats = (
        membership.join(target_counts, "icd9_code", "left")
        .join(usage, "icd9_code", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_icd9_codes"),
            total("count").alias("family_icd10_codes"),
            total("rows").alias("family_diagnosis_rows"),
            total("cost").alias("family_allocated_cost"),
        )
    )
    return membership.join(family_stats, "family_id").select(
        "icd9_code", *family_stats.columns
    )


def crosswalk_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes the next risk crosswalk adds, removes or recategorises, with usage counts.

    Only the current model's category is compared; null and empty both mean no category.
    """
    model = ClaimsModel.open(spark, data_dir)

    def get_categories(release: ClaimsModel, name: str) -> DataFrame:
        return release.staged_hcc_mappings.select(
            "icd10_code", or_empty(CURRENT_MODEL).alias(name)
        )

    old = F.col("old_hcc_category")
    new = F.col("new_hcc_category")
    changes = materialize(
        get_categories(model, "old_hcc_category")
        .join(
            get_categories(_load_next_release(spark, data_dir), "new_hcc_category"),
            "icd10_code",
            "full",
        )
        .filter(~old.eqNullSafe(new))
    )
    diagnoses = model.diagnoses_with_ccsr.withColumnRenamed(
        "mapped_icd10_code", "icd10_code"
    )
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("recategorised")
    )
    usage = _count_code_usage(diagnoses, changes.select("icd10_code"))
    return changes.join(usage, "icd10_code", "left").select(
        "icd10_code",
        change.alias("change"),
        old,
        new,
        F.coalesce("diagnosis_rows", F.lit(0)).alias("diagnosis_rows"),
        F.coalesce("beneficiaries", F.lit(0)).alias("beneficiaries"),
    )


def crosswalk_release_impact(
    spark: SparkSession, data_dir: str, *, parameters: Parameters | None = None
) -> DataFrame:
    """Return beneficiaries whose risk categories change under the next translations and crosswalk.

    Both releases are looked up in a single pass over the claims and scored with the parameters of
    the marts in ``data_dir``.
    """
    model = ClaimsModel.open(spark, data_dir, parameters)

    def get_categories(release: ClaimsModel, name: str) -> DataFrame:
        mapping, crosswalk = release.datasets(
            ["icd9_to_icd10_map", "staged_hcc_mappings"]
        ).values()
        translated = mapping.join(
            crosswalk.filter(F.col(CURRENT_MODEL) != ""), "icd10_code"
        )
        return translated.select("icd9_code", F.col(CURRENT_MODEL).alias(name))

    category_lookup = get_categories(model, "old").join(
        get_categories(_load_next_release(spark, data_dir), "new"), "icd9_code", "full"
    )
    diagnoses = model.claim_diagnoses
    changes = materialize(
        lookup_join(
            diagnoses, category_lookup, ["icd9_code"], spread_by=CLAIM_KEY, how="inner"
        )
        .groupBy("beneficiary_id")
        .agg(
            *(F.sort_array(F.collect_set(name)).alias(name) for name in ("old", "new"))
        )
        .filter("old != new")
    )
    members = materialize(model.members.join(changes, "beneficiary_id", "left_semi"))

    def score_release(name: str) -> DataFrame:
        categories = changes.selectExpr(
            "beneficiary_id", f"explode({name}) AS hcc_category"
        )
        counts = categories.withColumn("diagnosis_rows", F.lit(1))
        scores = score_beneficiaries(
            members, counts, model.parameters, model.coefficients
        )
        return scores.selectExpr(
            "beneficiary_id",
            f"total_hcc_score AS {name}_score",
            f"risk_tier AS {name}_tier",
        )

    score_comparison = score_release("old").join(score_release("new"), "beneficiary_id")
    return score_comparison.join(changes, "beneficiary_id").select(
        "beneficiary_id",
        "old_score",
        "new_score",
        "old_tier",
        "new_tier",
        sorted_array_join(F.array_except("new", "old")).alias("gained_hccs"),
        sorted_array_join(F.array_except("old", "new")).alias("lost_hccs"),
    )


def _load_next_release(spark: SparkSession, data_dir: str) -> ClaimsModel:
    """Return a model that reads its code tables from the pending release files."""
    lines = read_table(spark, data_dir, "code_file_lines")
    return ClaimsModel(spark, partial(released_table, lines))


def _count_code_usage(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Count diagnoses and distinct beneficiaries per billed code in the single-column ``codes``."""
    matched = lookup_join(
        diagnoses, codes, codes.columns, spread_by=CLAIM_KEY, how="left_semi"
    )
    return matched.groupBy(*codes.columns).agg(
        F.count("*").alias("diagnosis_rows"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
    )
