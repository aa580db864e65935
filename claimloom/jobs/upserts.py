"""Upsert incoming rows into staged tables, for both batch and streaming jobs.

The version of a row to keep is chosen by staging's deduplication order, not by arrival time. Merges
are therefore idempotent and order-independent: the table always matches the result of staging all
rows received so far.

Each table is bucketed by a key shared by all versions of a row. A merge reads only the buckets that
the incoming rows map to, and rewrites only those with an insert or update.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import or_empty
from claimloom.operators.joins import is_broadcastable, null_safe_anti_join, lookup_join
from claimloom.operators.sieve import split_by_possible_match
from claimloom.plans.staging import (
    CLAIM_KEY,
    claim_group_key,
    get_raw_columns,
    stage_beneficiaries,
    stage_claims,
    stage_claims_with_partitioning,
)
from claimloom.sources.buckets import BucketedTable
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

_COUNT_KEY = ["beneficiary_id", "hcc_category"]
_COUNTS_SCHEMA = "beneficiary_id string, hcc_category string, diagnosis_rows bigint"


class MergeResult(NamedTuple):
    """The result of a merge, limited to rows that share a bucket key with the incoming rows.

    Attributes:
        before: the matching rows before the merge.
        after: the matching rows after the merge.
        written: the rows that were inserted or updated.
    """

    before: DataFrame
    after: DataFrame
    written: DataFrame


def claim_bucketed_table(store: TableStore, name: str) -> BucketedTable:
    """Return a table bucketed by claim group, spreading a beneficiary's claims across buckets."""
    return BucketedTable(store, name, claim_group_key())


def by_beneficiary(store: TableStore, name: str) -> BucketedTable:
    """Return a table bucketed by beneficiary ID."""
    return BucketedTable(store, name, or_empty("beneficiary_id"))


def get_or_create_counts_table(store: TableStore, name: str) -> BucketedTable:
    """Return the table for :func:`update_counts`, creating an empty one if it doesn't exist."""
    return by_beneficiary(store, name).create(_COUNTS_SCHEMA)


def overwrite_staged_claims(
    store: TableStore, name: str, claims: DataFrame
) -> DataFrame:
    """Stage combined raw claims directly into a table's buckets, overwriting existing rows."""
    table = claim_bucketed_table(store, name)
    repartition = partial(table.gather, key=claim_group_key("desynpuf_id", "clm_id"))
    return table.replace(
        stage_claims_with_partitioning(claims, repartition), is_gathered=True
    )


def upsert_claims(store: TableStore, name: str, incoming: DataFrame) -> MergeResult:
    """Upsert combined raw claims. The result covers every row in the affected claim groups."""
    if store.is_blank(name):
        written = overwrite_staged_claims(store, name, incoming)
        return MergeResult(written.limit(0), written, written)
    raw_id_exprs = ["desynpuf_id AS beneficiary_id", "clm_id AS claim_id"]
    return _upsert(
        claim_bucketed_table(store, name),
        incoming,
        stage_claims,
        CLAIM_KEY,
        raw_id_exprs,
    )


def upsert_beneficiaries(
    store: TableStore, name: str, incoming: DataFrame
) -> MergeResult:
    """Upsert raw enrolment records."""
    table = by_beneficiary(store, name)
    raw_id_exprs = ["desynpuf_id AS beneficiary_id"]
    return _upsert(
        table, incoming, stage_beneficiaries, ["beneficiary_id"], raw_id_exprs
    )


def update_counts(
    table: BucketedTable, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply added and removed diagnoses to the counts per beneficiary and risk category.

    Returns:
        The changed counts, with the new value in ``diagnosis_rows`` and the old value in
        ``previous_rows``. Only positive counts are kept in the table.
    """
    increments = added.selectExpr(*_COUNT_KEY, "1 AS sign")
    signed_rows = increments.union(removed.selectExpr(*_COUNT_KEY, "-1"))
    deltas = signed_rows.groupBy(*_COUNT_KEY).agg(F.sum("sign").alias("change"))
    deltas = materialize(deltas.filter("change != 0"))
    updated_counts = materialize(
        deltas.join(table.near(deltas), _COUNT_KEY, "left").selectExpr(
            *_COUNT_KEY,
            "coalesce(diagnosis_rows, 0) AS previous_rows",
            "coalesce(diagnosis_rows, 0) + change AS diagnosis_rows",
        )
    )
    table.upsert(
        updated_counts.filter("diagnosis_rows > 0").drop("previous_rows"),
        _COUNT_KEY,
        updated_counts,
    )
    return updated_counts


def read_rows_matching_keys(
    table: BucketedTable, keys_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Read rows, identified by ``id_columns``, whose bucket key is in the materialized ``keys_df``."""
    return _semi_join_on_key(table.near(keys_df), table.key, keys_df, id_columns)


def _semi_join_on_key(
    df: DataFrame, key: Column, keys_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    join_keys = keys_df.select(key.alias("_scope"))
    distinct_keys = join_keys.distinct()
    keyed_df = df.withColumn("_scope", key)
    if not is_broadcastable(distinct_keys):
        keyed_df, _ = split_by_possible_match(keyed_df, join_keys, ["_scope"])
    return lookup_join(
        keyed_df, distinct_keys, ["_scope"], spread_by=id_columns, how="left_semi"
    ).drop("_scope")


def _upsert(
    table: BucketedTable,
    incoming: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    id_columns: Sequence[str],
    raw_id_exprs: Sequence[str],
) -> MergeResult:
    if table.store.is_blank(table.name):
        written = table.replace(stage(incoming))
        return MergeResult(written.limit(0), written, written)

    incoming_keys = materialize(incoming.selectExpr(*raw_id_exprs), dense=True)
    before = materialize(
        read_rows_matching_keys(table, incoming_keys, id_columns), dense=True
    )
    # The last column is the final tiebreaker, so the stored row is kept over a resent duplicate.
    candidates = before.select(
        *get_raw_columns(before), F.lit(True).alias("is_stored")
    ).unionByName(incoming, allowMissingColumns=True)
    updates = stage(candidates).filter("is_stored IS NULL").select(before.columns)
    written = materialize(updates, dense=True)
    table.upsert(written, id_columns)
    return MergeResult(
        before,
        null_safe_anti_join(before, written, id_columns).unionByName(written),
        written,
    )
