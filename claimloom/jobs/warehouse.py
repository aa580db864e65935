"""Build a model's datasets and persist them in a table store."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimloom.functions.numbers import MONEY, total
from claimloom.jobs.upserts import by_beneficiary, overwrite_staged_claims
from claimloom.operators.joins import union_all
from claimloom.parameters import Parameters
from claimloom.plans.freshness import (
    get_source_fingerprint,
    mark_built,
    mark_stale,
    fingerprint_raw_tables,
)
from claimloom.plans.model import LAYERS, ClaimsModel
from claimloom.plans.settings import Settings
from claimloom.quality.suite import run_and_record_tests
from claimloom.session import run_concurrently
from claimloom.sources.store import TableStore

# Build order for the diagnosis facts and the two levels of aggregates derived from them.
_FACT_WAVES = (
    ("core_facts",),
    ("code_totals", "beneficiary_totals"),
    ("beneficiary_conditions", "mapping_coverage_by_claim_type"),
)

# Each layer's persisted datasets, in waves that depend only on earlier waves. The rest are views:
# the three claim types over ``staged_claims``, and the diagnosis-level datasets over ``core_facts``.
BUILD_WAVES_BY_LAYER = {
    "staging": (
        (
            "staged_claims",
            "staged_beneficiaries",
            "staged_icd10_codes",
            "staged_ccsr_mappings",
            "staged_hcc_mappings",
            "staged_hcc_coefficients",
        ),
    ),
    "intermediate": (("icd9_to_icd10_map",), ("code_lookup",), *_FACT_WAVES),
    "marts": (
        (
            "revenue_leakage_flags",
            "high_cost_conditions",
            "diagnosis_category_summary",
            "patient_risk_scores",
        ),
        ("risk_tier_cohorts",),
    ),
}

# Maps each persisted dataset to its table name in the store.
TABLES = {
    dataset: f"{layer}/{dataset}"
    for layer, waves in BUILD_WAVES_BY_LAYER.items()
    for wave in waves
    for dataset in wave
}

# Bucketing for the incrementally updated datasets, other than the staged claims.
_BUCKETED_TABLE_FACTORIES = {
    "staged_beneficiaries": by_beneficiary,
    "patient_risk_scores": by_beneficiary,
}

# Tables maintained only by the refresh jobs.
CATEGORY_COUNTS = "intermediate/category_counts"
MONTHLY_COST_FACTS = "intermediate/monthly_cost_facts"

# Tables downstream of each incrementally updated staged dataset.
_DOWNSTREAM_TABLES = {
    "staged_claims": [
        *(TABLES[name] for wave in (*_FACT_WAVES, LAYERS["marts"]) for name in wave),
        CATEGORY_COUNTS,
        MONTHLY_COST_FACTS,
    ],
    "staged_beneficiaries": [
        TABLES["patient_risk_scores"],
        TABLES["risk_tier_cohorts"],
    ],
}

# The column summed for each mart's control total, a quick check that two builds agree.
CONTROL_COLUMNS = {
    "patient_risk_scores": "unique_hcc_count",
    "high_cost_conditions": "total_allocated_cost",
    "diagnosis_category_summary": "total_allocated_cost",
    "risk_tier_cohorts": "beneficiary_count",
    "revenue_leakage_flags": "missing_hcc_count",
}


class Warehouse:
    """Persists a model's datasets so that downstream datasets read from the stored tables.

    Each stored dataset records a fingerprint of its raw files, and the store records the settings
    used for its marts. Unspecified settings use the recorded values, or the defaults in a new store.

    Args:
        store: the store that datasets are written to.
        source: the store containing the raw tables.
        parameters: the run's parameters.
        coefficients: the run's coefficients, in the format :meth:`Settings.overridden` expects.
        is_update: whether the run updates marts in place. An update rejects settings that differ
            from the recorded ones. A build records the new settings and marks the marts stale.
    """

    def __init__(
        self,
        store: TableStore,
        source: TableStore,
        parameters: Parameters | None = None,
        coefficients: DataFrame | None = None,
        *,
        is_update: bool = False,
    ) -> None:
        settings = Settings.recorded_in(store).overridden(
            parameters, coefficients, source.raw
        )
        if is_update:
            settings.require_in(store)
        elif store.settings != settings.summary:
            mark_stale(store, (TABLES[mart] for mart in LAYERS["marts"]))
            settings.record_in(store)
        self.store = store
        self.model = ClaimsModel.over(source, Settings.recorded_in(store))
        # An update continues from the stored claims, even if the raw tables have since changed.
        stored_fingerprint = (
            get_source_fingerprint(store, TABLES["staged_claims"])
            if is_update
            else None
        )
        self.origin = stored_fingerprint or fingerprint_raw_tables(source) or "no files"

    def build(self, dataset: str, *, bucketed: bool = False) -> DataFrame:
        """Compute a dataset and overwrite its table, with bucketing if requested and supported."""
        model, table = self.model, TABLES[dataset]
        if bucketed and dataset == "staged_claims":
            overwrite_staged_claims(
                self.store, table, model.claims_in_full(model.claim_types)
            )
        elif bucketed and dataset in _BUCKETED_TABLE_FACTORIES:
            _BUCKETED_TABLE_FACTORIES[dataset](self.store, table).replace(
                model.to_store(dataset)
            )
        else:
            self.store.replace(table, model.to_store(dataset))
        return self.changed(dataset)

    def changed(self, dataset: str) -> DataFrame:
        """Mark a stored dataset as up to date and its downstream tables as stale, then reload it."""
        mark_built(self.store, TABLES[dataset], self.origin)
        mark_stale(self.store, _DOWNSTREAM_TABLES.get(dataset, ()))
        return self.reuse(dataset)

    def reuse(self, dataset: str) -> DataFrame:
        """Load the currently stored version of a dataset into the model."""
        return self.model.use(dataset, self.store.read(TABLES[dataset]))

    def reuse_layer(self, layer: str) -> None:
        """Load a layer's up-to-date datasets from the store."""
        for dataset, table in TABLES.items():
            if table.startswith(f"{layer}/") and self.is_current(dataset):
                self.reuse(dataset)

    def is_current(self, dataset: str) -> bool:
        """Return whether the stored dataset's source fingerprint matches this run's."""
        return get_source_fingerprint(self.store, TABLES[dataset]) == self.origin

    def ensure(self, *datasets: str) -> None:
        """Load mutually independent datasets for an update, building any that are missing."""

        def load_or_build(dataset: str) -> DataFrame:
            is_stored = TABLES[dataset] in self.store
            return (
                self.reuse(dataset) if is_stored else self.build(dataset, bucketed=True)
            )

        run_concurrently(
            self.store.spark, (partial(load_or_build, dataset) for dataset in datasets)
        )

    def build_layers(self, layers: Collection[str], *, publish_each: bool) -> list[Row]:
        """Build, test and publish the given layers in order, and return the test results.

        Each layer is tested while the next one is built. Other layers are loaded from the store
        where up to date. Without ``publish_each``, everything is published at the end.
        """
        results, pending_tests = [], []

        def run_layer_tests(layer: str) -> None:
            results.extend(
                run_and_record_tests(self.store, layer, self.model, LAYERS[layer])
            )

        for layer in LAYERS:
            if layer not in layers:
                self.reuse_layer(layer)
                continue
            run_concurrently(
                self.store.spark, [partial(self._build_layer, layer), *pending_tests]
            )
            pending_tests = [partial(run_layer_tests, layer)]
            if publish_each:
                self.store.commit()
        run_concurrently(self.store.spark, pending_tests)
        self.store.commit()
        return results

    def control_totals(self) -> DataFrame:
        """Return ``dataset``, ``row_count`` and ``control_total`` for each stored mart."""
        return union_all(
            self.store.read(TABLES[mart]).agg(
                F.lit(mart).alias("dataset"),
                F.count("*").alias("row_count"),
                total(column).cast(MONEY).alias("control_total"),
            )
            for mart, column in CONTROL_COLUMNS.items()
        )

    def _build_layer(self, layer: str) -> None:
        for wave in BUILD_WAVES_BY_LAYER[layer]:
            run_concurrently(
                self.store.spark, [partial(self.build, dataset) for dataset in wave]
            )
