"""Freshness tracking: detect stored datasets whose inputs have changed."""

from __future__ import annotations

from collections.abc import Iterable

from claimloom.sources.schemas import DELIVERED_TABLES
from claimloom.sources.store import TableStore
from claimloom.sources.tables import fingerprint_files

_INPUT_TABLES = (
    *DELIVERED_TABLES,
    "icd10_codes",
    "ccs_mappings",
    "hcc_crosswalk",
    "icd9_to_icd10_gem",
)


def fingerprint_raw_tables(source: TableStore) -> str | None:
    """Return a fingerprint of the store's raw table files, or None if there are none."""
    return fingerprint_files(
        source.spark,
        [path for name in _INPUT_TABLES for path in source.raw_paths(name)],
    )


def get_source_fingerprint(store: TableStore, table: str) -> str | None:
    """Return a table's recorded source fingerprint, or None if it is missing or marked stale."""
    return store.notes(table).get("built_from")


def mark_built(store: TableStore, table: str, fingerprint: str | None) -> None:
    """Record the fingerprint of the sources a table was built from."""
    store.notes(table)["built_from"] = fingerprint


def mark_stale(store: TableStore, tables: Iterable[str]) -> None:
    """Mark tables as stale after an upstream change by clearing their source fingerprints."""
    for table in tables:
        mark_built(store, table, None)
