"""Enrolment history as a slowly changing dimension (SCD Type 2) for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.jobs.raw_tables import store_deliveries
from claimloom.jobs.upserts import by_beneficiary, read_rows_matching_keys
from claimloom.plans.model import ClaimsModel
from claimloom.plans.staging import ENROLMENT_ORDER
from claimloom.sources.schemas import ENROLMENT_TABLE, RAW_COLUMNS
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import read_table

ENROLMENT_HISTORY = "history/enrolment"

_ID, *_RECORD = RAW_COLUMNS[ENROLMENT_TABLE]


def enrolment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered enrolment records into the SCD Type 2 table and return the full history.

    A validity period starts when a record arrives that outranks all earlier ones in staging's
    deduplication order, and ends when the next period starts. Records that predate all deliveries
    have a null ``valid_from``. Duplicate and stale records have no effect, so applying deliveries
    is idempotent and order-independent. Only beneficiaries in the deliveries are recomputed.
    """
    store = TableStore(spark, output_dir)
    history = by_beneficiary(store, ENROLMENT_HISTORY)
    if ENROLMENT_HISTORY not in store:
        members_df = ClaimsModel.read(spark, data_dir).members
        history.replace(
            _build_validity_periods(
                members_df.withColumn("valid_from", F.lit(None).cast("timestamp"))
            )
        )

    lines_df = read_table(spark, data_dir, "claim_file_lines")
    incoming_df = (
        store_deliveries(store, lines_df, [ENROLMENT_TABLE], namespace="delivered")
        .filter("is_record AND reject_reason IS NULL")
        .selectExpr(f"{_ID} AS beneficiary_id", "received_at AS valid_from", *_RECORD)
    )
    key_columns = ["beneficiary_id", "version_no"]
    existing_df = materialize(
        read_rows_matching_keys(history, incoming_df, key_columns)
    )
    combined_df = incoming_df.unionByName(existing_df.select(incoming_df.columns))
    history.upsert(
        materialize(_build_validity_periods(combined_df)), key_columns, existing_df
    )
    store.commit()
    return history.read()


def _build_validity_periods(df: DataFrame) -> DataFrame:
    """Build validity periods, deduplicating by beneficiary and timestamp before windowing."""
    version = F.struct(*dict.fromkeys((*ENROLMENT_ORDER, *_RECORD)))
    deduped_df = df.groupBy("beneficiary_id", "valid_from").agg(
        F.max(version).alias("version")
    )
    window = Window.partitionBy("beneficiary_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    max_prior_version = F.max("version").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduped_df.withColumn("best_before", max_prior_version)
        .filter("best_before IS NULL OR version > best_before")
        .select(
            "beneficiary_id",
            F.row_number().over(window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            *(f"version.{name}" for name in _RECORD),
        )
    )
