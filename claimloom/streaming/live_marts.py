"""Streaming jobs that incrementally maintain costs, risk scores and the leakage worklist.

Each job maintains its own table of current claims. Upserting a micro-batch returns the before and
after images of the affected claims, and only that delta is applied to the results. A correction
therefore retracts the claim's previous contribution without re-aggregating any beneficiary's
history. All growing tables are bucketed, and each batch reads and writes only the affected buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.codes import clinical_category
from claimloom.functions.dates import service_month
from claimloom.functions.numbers import MONEY, total
from claimloom.functions.text import surrogate_key
from claimloom.jobs.upserts import (
    by_beneficiary,
    get_or_create_counts_table,
    read_rows_matching_keys,
    update_counts,
    upsert_claims,
)
from claimloom.operators.joins import null_safe_anti_join
from claimloom.parameters import Parameters
from claimloom.plans.diagnoses import diagnosis_facts, diagnosis_rows
from claimloom.plans.leakage import (
    POOLING_COLUMNS,
    build_category_histories,
    summarise_claim_coding,
    compare_with_history,
    is_leakage_candidate,
    merge_categories_by_claim_key,
    build_risk_category_lookup,
)
from claimloom.plans.model import ClaimsModel
from claimloom.plans.risk import risk_diagnoses, score_beneficiaries
from claimloom.plans.settings import Settings
from claimloom.plans.staging import CLAIM_KEY, CURRENT_MODEL
from claimloom.session import run_concurrently
from claimloom.sources.schemas import FACILITY_TYPES
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_claims

COST_SUMMARY_TABLE = "monthly_category_cost/summary"
RISK_SCORES_TABLE = "risk_scores/scores"
WORKLIST_TABLE = "leakage_flags/worklist"


def stream_monthly_category_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate the allocated cost of facility claims by clinical category and month."""
    group_columns = ("ccsr_category", "service_month")
    model = ClaimsModel.read(spark, data_dir)
    lookup = materialize(model.clinical_lookup.select("icd9_code", "ccsr_category_1"))
    store = TableStore(spark, output_dir)
    store.create(
        COST_SUMMARY_TABLE,
        "ccsr_category string, service_month date,"
        f" diagnosis_rows bigint, total_allocated_cost {MONEY}",
    )

    def build_cost_deltas(claims: DataFrame, sign: int) -> DataFrame:
        return diagnosis_facts(claims, lookup).select(
            clinical_category().alias("ccsr_category"),
            service_month().alias("service_month"),
            F.lit(sign).alias("diagnosis_rows"),
            (F.col("allocated_claim_cost") * sign).alias("total_allocated_cost"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        changes = upsert_claims(store, "monthly_category_cost/claims", batch_df)
        summary = (
            build_cost_deltas(changes.after, 1)
            .unionByName(build_cost_deltas(changes.before, -1))
            .unionByName(store.read(COST_SUMMARY_TABLE))
            .groupBy(*group_columns)
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("diagnosis_rows", "total_allocated_cost")
                )
            )
        )
        store.replace(COST_SUMMARY_TABLE, summary.filter("diagnosis_rows > 0"))

    claims = stream_claims(spark, data_dir, pace, FACILITY_TYPES)
    run_stream("monthly_category_cost", claims, store, process_batch, pace)
    return store.read(COST_SUMMARY_TABLE)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update each enrolled beneficiary's risk score and tier as claims arrive.

    Each beneficiary starts with a demographic score based on age and sex. Enrolment and code tables
    must not change for the lifetime of an output directory. The settings stored there are used and
    conflicting ones are rejected; if a build has changed them, all beneficiaries are rescored first.
    """
    model = ClaimsModel.read(spark, data_dir)
    store = TableStore(spark, output_dir)
    settings = Settings.recorded_in(store).overridden(
        parameters, coefficients, model.raw
    )
    settings.require_in(store)
    counts = get_or_create_counts_table(store, "risk_scores/category_counts")
    members, scores = (
        by_beneficiary(store, name)
        for name in ("risk_scores/members", RISK_SCORES_TABLE)
    )

    def compute_scores(members_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return score_beneficiaries(
            members_df, counts_df, settings.parameters, settings.coefficients
        )

    def rebuild_scores_if_stale() -> None:
        if store.notes(RISK_SCORES_TABLE).get("settings") != settings.summary:
            scores.replace(
                compute_scores(members.replace(model.members), counts.read())
            )
            store.notes(RISK_SCORES_TABLE)["settings"] = settings.summary
            if store.progress:
                store.commit()

    _, lookup = run_concurrently(
        spark,
        [
            rebuild_scores_if_stale,
            lambda: materialize(model.code_lookup.select("icd9_code", CURRENT_MODEL)),
        ],
    )

    def process_batch(batch_df: DataFrame) -> None:
        changes = upsert_claims(store, "risk_scores/claims", batch_df)
        added_df = risk_diagnoses(diagnosis_rows(changes.after), lookup)
        retracted_df = risk_diagnoses(diagnosis_rows(changes.before), lookup)
        changed_counts = update_counts(counts, added_df, retracted_df)
        inputs = (
            read_rows_matching_keys(table, changed_counts, ["beneficiary_id"])
            for table in (members, counts)
        )
        scores.upsert(materialize(compute_scores(*inputs)), ["beneficiary_id"])

    run_stream(
        "risk_scores", stream_claims(spark, data_dir, pace), store, process_batch, pace
    )
    return scores.read().select(
        "beneficiary_id", "unique_hcc_count", "total_hcc_score", "risk_tier", "top_hccs"
    )


def stream_leakage_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the worklist of potentially under-coded claims as claims arrive.

    Claims with mapped diagnoses but no HCC match are stored as candidates. A candidate is
    re-evaluated when it is corrected, or when its beneficiary gains or loses a category; its
    worklist row is then inserted, updated or deleted.
    """
    outcomes = build_risk_category_lookup(ClaimsModel.read(spark, data_dir).code_lookup)
    lookup = outcomes.selectExpr("icd9_code", f"outcome.category AS {CURRENT_MODEL}")
    store = TableStore(spark, output_dir)
    claim_ddl = (
        "claim_type string, beneficiary_id string, claim_id string, claim_pk string"
    )
    coding_ddl = "mapped_rows bigint, hcc_matched_rows bigint, categories array<string>"
    missing_hcc_ddl = "missing_hcc_count bigint, missing_hcc_categories string"
    counts = get_or_create_counts_table(store, "leakage_flags/category_counts")
    candidates = by_beneficiary(store, "leakage_flags/candidates").create(
        f"{claim_ddl}, {coding_ddl}"
    )
    worklist = by_beneficiary(store, WORKLIST_TABLE).create(
        f"{claim_ddl}, {missing_hcc_ddl}"
    )
    candidate_columns = candidates.read().columns
    worklist_columns = worklist.read().columns
    # Surrogate keys don't compress, so omit those derivable from the two IDs until the worklist write.
    non_derivable_key = F.when(~F.col("has_own_key"), F.col("claim_pk"))
    restored_key = F.coalesce("claim_pk", surrogate_key("beneficiary_id", "claim_id"))

    def process_batch(batch_df: DataFrame) -> None:
        changes = upsert_claims(store, "leakage_flags/claims", batch_df)
        updated_keys = changes.before.select(*CLAIM_KEY)
        coding_df = summarise_claim_coding(changes.after, outcomes, POOLING_COLUMNS)
        coding_df = materialize(
            coding_df.withColumn("claim_pk", non_derivable_key), dense=True
        )
        added_df = coding_df.selectExpr(
            "beneficiary_id", "explode(categories) AS hcc_category"
        ).dropna()
        retracted_df = risk_diagnoses(diagnosis_rows(changes.before), lookup)
        batch_candidates = (
            merge_categories_by_claim_key(coding_df)
            .filter(is_leakage_candidate())
            .select(candidate_columns)
        )
        new_candidates, changed_counts = run_concurrently(
            spark,
            [
                lambda: materialize(batch_candidates, dense=True),
                lambda: update_counts(counts, added_df, retracted_df),
            ],
        )
        category_changes = changed_counts.filter(
            "diagnosis_rows = 0 OR previous_rows = 0"
        )
        affected_candidates = read_rows_matching_keys(
            candidates, category_changes, CLAIM_KEY
        )
        pending_df = new_candidates.unionByName(
            null_safe_anti_join(affected_candidates, updated_keys, CLAIM_KEY)
        )
        histories = build_category_histories(
            read_rows_matching_keys(counts, coding_df, ["hcc_category"])
        )
        flagged_df = compare_with_history(pending_df, histories).filter(
            "is_potential_revenue_leakage"
        )
        stale_keys = updated_keys.unionByName(affected_candidates.select(*CLAIM_KEY))
        worklist_updates = materialize(flagged_df.select(worklist_columns), dense=True)
        worklist_updates = worklist_updates.withColumn("claim_pk", restored_key)
        run_concurrently(
            spark,
            [
                lambda: candidates.upsert(new_candidates, CLAIM_KEY, updated_keys),
                lambda: worklist.upsert(worklist_updates, CLAIM_KEY, stale_keys),
            ],
        )

    run_stream(
        "leakage_flags",
        stream_claims(spark, data_dir, pace),
        store,
        process_batch,
        pace,
    )
    return worklist.read()
