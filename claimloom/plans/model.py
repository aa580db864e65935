"""The dependency graph of the warehouse's datasets, from raw tables to marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import skew_safe_semi_join
from claimloom.parameters import DEFAULTS, Parameters
from claimloom.plans import cost, diagnoses, leakage, risk, staging, translation
from claimloom.plans.freshness import get_source_fingerprint, fingerprint_raw_tables
from claimloom.plans.settings import Settings
from claimloom.session import run_concurrently
from claimloom.sources.buckets import BUCKET_COLUMN
from claimloom.sources.schemas import (
    CLAIM_TABLES,
    CLAIM_TYPES,
    ENROLMENT_TABLE,
    RAW_COLUMNS,
)
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

logger = logging.getLogger(__name__)

# The published datasets by layer. Each is an attribute of ClaimsModel.
LAYERS = {
    "staging": (
        "staged_beneficiaries",
        "staged_inpatient_claims",
        "staged_outpatient_claims",
        "staged_carrier_claims",
        "staged_icd10_codes",
        "staged_ccsr_mappings",
        "staged_hcc_mappings",
        "staged_hcc_coefficients",
    ),
    "intermediate": (
        "claim_diagnoses",
        "icd9_to_icd10_map",
        "diagnoses_with_ccsr",
        "diagnoses_with_hcc",
        "beneficiary_conditions",
        "claim_cost_by_diagnosis",
        "mapping_coverage_by_claim_type",
    ),
    "marts": (
        "patient_risk_scores",
        "high_cost_conditions",
        "diagnosis_category_summary",
        "risk_tier_cohorts",
        "revenue_leakage_flags",
    ),
}


class ClaimsModel:
    """The datasets derived from one set of raw tables, each planned lazily on first access.

    Once a materialized copy of a dataset is registered, datasets planned afterwards read from that
    copy. See :mod:`claimloom.plans.datasets` and :mod:`claimloom.jobs.marts` for each dataset.

    Args:
        spark: the Spark session.
        raw: loads a raw table by name, for example ``spark.table``.
        parameters: the run's parameters.
        claim_types: the claim types whose raw tables are included.
        coefficients: the weights for :func:`~claimloom.plans.risk.score_beneficiaries`.
        raw_in_full: loads a raw table including its undeclared columns, if ``raw`` omits them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        parameters: Parameters = DEFAULTS,
        claim_types: Sequence[str] = CLAIM_TYPES,
        coefficients: DataFrame | None = None,
        raw_in_full: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.raw_in_full = raw_in_full or raw
        self.parameters = parameters
        self.claim_types = claim_types
        self.coefficients = coefficients
        self._stored: set[str] = set()

    @classmethod
    def over(
        cls,
        source: TableStore,
        settings: Settings,
        claim_types: Sequence[str] = CLAIM_TYPES,
    ) -> ClaimsModel:
        """Create a model that computes every dataset from a store's raw tables."""
        parameters = settings.parameters
        coefficients = settings.coefficients
        read_all_columns = partial(source.raw, all_columns=True)
        return cls(
            source.spark,
            source.raw,
            parameters,
            claim_types,
            coefficients,
            read_all_columns,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, parameters: Parameters | None = None
    ) -> ClaimsModel:
        """Create a model that computes every dataset from the raw tables in ``data_dir``."""
        source = TableStore(spark, data_dir)
        return cls.over(source, Settings().overridden(parameters, None, source.raw))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        parameters: Parameters | None = None,
        claim_types: Sequence[str] = CLAIM_TYPES,
    ) -> ClaimsModel:
        """Create a model that reuses the up-to-date datasets in ``data_dir`` and computes the rest.

        The saved settings apply unless ``parameters`` overrides them. Marts built with different
        parameters are ignored. Datasets whose inputs have changed are recomputed, with a warning.
        """
        store = TableStore(spark, data_dir)
        saved_settings = Settings.recorded_in(store)
        model = cls.over(
            store, saved_settings.overridden(parameters, None, store.raw), claim_types
        )
        layers = (
            LAYERS
            if model.parameters == saved_settings.parameters
            else LAYERS.keys() - {"marts"}
        )
        tables = {
            dataset: f"{layer}/{dataset}"
            for layer, dataset in (table.split("/") for table in store.names())
            if layer in layers and hasattr(cls, dataset)
        }
        if not tables:
            return model
        # Without raw tables, fall back to the source fingerprint of the staged claims.
        current_fingerprint = fingerprint_raw_tables(store) or get_source_fingerprint(
            store, "staging/staged_claims"
        )
        for dataset, table in tables.items():
            if (
                fingerprint := get_source_fingerprint(store, table)
            ) and current_fingerprint in (fingerprint, None):
                model.use(dataset, store.read(table))
            else:
                logger.warning(
                    "%s in %s is out of date and is computed anew", table, data_dir
                )
        return model

    def to_store(self, dataset: str) -> DataFrame:
        """Return a dataset in the layout used for writing.

        Staged claims keep their undeclared columns. Claims that may share a key go in the first
        files, so a scan for either subset can skip the other using file statistics. Each subset is
        clustered by beneficiary, so per-beneficiary sums are aggregated before the shuffle.
        """
        if dataset != "staged_claims":
            return getattr(self, dataset)
        claims = self.claims_in_full(self.claim_types)
        return staging.stage_claims_with_partitioning(
            claims, staging.in_beneficiary_order
        )

    def use(self, dataset: str, stored_df: DataFrame) -> DataFrame:
        """Register a materialized copy of a dataset for downstream use, and return it."""
        setattr(self, dataset, stored_df := stored_df.drop(BUCKET_COLUMN))
        self._stored.add(dataset)
        return stored_df

    def keep(self, *datasets: str) -> ClaimsModel:
        """Materialize independent datasets to scratch tables, skipping any already stored."""

        def materialize_dataset(dataset: str) -> None:
            self.use(dataset, materialize(self.to_store(dataset), dense=True))

        pending = (name for name in datasets if name not in self._stored)
        run_concurrently(
            self.spark, [partial(materialize_dataset, name) for name in pending]
        )
        return self

    def datasets(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return datasets by name, computing any scratch tables they need concurrently."""
        loaders = {name: partial(getattr, self, name) for name in names}
        return dict(zip(loaders, run_concurrently(self.spark, loaders.values())))

    def stored_claim_datasets(self) -> set[str]:
        """Return the names of published claim-level datasets that simply scan stored tables."""
        staged_types = CLAIM_TYPES if "staged_claims" in self._stored else ()
        marts = self._stored & {"revenue_leakage_flags"}
        return {f"staged_{claim_type}_claims" for claim_type in staged_types} | marts

    def table_behind(self, df: DataFrame) -> DataFrame:
        """Return the stored core facts if ``df`` is just a projection of them, otherwise ``df``."""
        if "core_facts" not in self._stored or set(df.columns) - set(
            self.core_facts.columns
        ):
            return df
        return (
            self.core_facts
            if df.sameSemantics(self.core_facts.select(df.columns))
            else df
        )

    def billed_beneficiaries(self) -> DataFrame:
        """Return distinct beneficiary ids on staged claims, including all that have a diagnosis."""
        has_totals = "beneficiary_totals" in self._stored
        source_df = self.beneficiary_totals if has_totals else self.staged_claims
        return source_df.select("beneficiary_id").distinct()

    def staged_claims_of(self, beneficiary_ids: DataFrame) -> DataFrame:
        """Return the staged claims for a materialized table of ids, using a null-safe match."""
        ids = beneficiary_ids.toDF("desynpuf_id")
        if "staged_claims" in self._stored:
            return skew_safe_semi_join(self.staged_claims, ids)
        return staging.stage_claims(skew_safe_semi_join(self.raw_claims, ids))

    def register_views(self, layers: Sequence[str] = tuple(LAYERS)) -> None:
        """Register each dataset in ``layers`` as a temporary view of the same name."""
        for layer in layers:
            for name, df in self.datasets(LAYERS[layer]).items():
                df.createOrReplaceTempView(name)

    def claims_in_full(self, claim_types: Sequence[str]) -> DataFrame:
        """Return the combined raw claims of the given types, including undeclared columns."""
        loaders = (
            partial(self.raw_in_full, CLAIM_TABLES[name]) for name in claim_types
        )
        tables = dict(zip(claim_types, run_concurrently(self.spark, loaders)))
        return staging.combine_claims(tables, extras=True)

    def _staged_in_full(self, claim_types: Sequence[str]) -> DataFrame:
        return staging.stage_claims(self.claims_in_full(claim_types))

    def _facts_marked(self, distinct_flag: str) -> DataFrame:
        if "core_facts" in self._stored:
            return self.core_facts
        return diagnoses.core_facts(self.staged_claims, self.code_lookup, distinct_flag)

    def _claims_of_type(self, claim_type: str) -> DataFrame:
        is_stored = "staged_claims" in self._stored
        claims = self.staged_claims if is_stored else self._staged_in_full([claim_type])
        return staging.select_claims_by_type(claims, claim_type)

    # Raw

    @cached_property
    def raw_claims(self) -> DataFrame:
        tables = {name: self.raw(CLAIM_TABLES[name]) for name in self.claim_types}
        return staging.combine_claims(tables)

    @cached_property
    def raw_enrolment(self) -> DataFrame:
        return self.raw(ENROLMENT_TABLE).select(*RAW_COLUMNS[ENROLMENT_TABLE])

    @cached_property
    def icd9_to_icd10_gem(self) -> DataFrame:
        return self.raw("icd9_to_icd10_gem")

    # Staging

    @cached_property
    def staged_beneficiaries(self) -> DataFrame:
        return staging.stage_beneficiaries(self.raw_in_full(ENROLMENT_TABLE))

    @cached_property
    def members(self) -> DataFrame:
        """The staged beneficiaries without undeclared columns, which could collide in a join."""
        if "staged_beneficiaries" not in self._stored:
            return staging.stage_beneficiaries(self.raw_enrolment)
        columns = (*staging.MEMBER_COLUMNS, *RAW_COLUMNS[ENROLMENT_TABLE])
        return self.staged_beneficiaries.selectExpr(*columns)

    @cached_property
    def staged_claims(self) -> DataFrame:
        return staging.stage_claims(self.raw_claims)

    @cached_property
    def staged_inpatient_claims(self) -> DataFrame:
        return self._claims_of_type("inpatient")

    @cached_property
    def staged_outpatient_claims(self) -> DataFrame:
        return self._claims_of_type("outpatient")

    @cached_property
    def staged_carrier_claims(self) -> DataFrame:
        return self._claims_of_type("carrier")

    @cached_property
    def staged_icd10_codes(self) -> DataFrame:
        return staging.stage_icd10_codes(self.raw("icd10_codes"))

    @cached_property
    def staged_ccsr_mappings(self) -> DataFrame:
        return staging.stage_ccsr_mappings(self.raw("ccs_mappings"))

    @cached_property
    def staged_hcc_mappings(self) -> DataFrame:
        return staging.stage_hcc_mappings(self.raw("hcc_crosswalk"))

    @cached_property
    def staged_hcc_coefficients(self) -> DataFrame:
        return staging.build_placeholder_coefficients(self.staged_hcc_mappings)

    # Intermediate

    @cached_property
    def icd9_to_icd10_map(self) -> DataFrame:
        return translation.select_best_translations(self.icd9_to_icd10_gem)

    @cached_property
    def clinical_lookup(self) -> DataFrame:
        return translation.clinical_lookup(
            self.icd9_to_icd10_map, self.staged_ccsr_mappings
        )

    @cached_property
    def code_lookup(self) -> DataFrame:
        return translation.with_risk_categories(
            self.clinical_lookup, self.staged_hcc_mappings
        )

    @cached_property
    def _settled_claims(self) -> DataFrame:
        return staging.refine_unique_key_flag(self.staged_claims)

    @cached_property
    def core_facts(self) -> DataFrame:
        if "staged_claims" in self._stored:
            return diagnoses.build_core_facts_low_shuffle(
                self._settled_claims, self.code_lookup
            )
        return diagnoses.core_facts(self.staged_claims, self.code_lookup)

    @cached_property
    def code_totals(self) -> DataFrame:
        return diagnoses.code_totals(self.core_facts)

    @cached_property
    def beneficiary_totals(self) -> DataFrame:
        return diagnoses.beneficiary_totals(self._facts_marked("opens_claim"))

    @cached_property
    def claim_diagnoses(self) -> DataFrame:
        if "core_facts" in self._stored:
            return self.core_facts.selectExpr(*diagnoses.ROW_COLUMNS)
        return diagnoses.diagnosis_rows(self.staged_claims)

    @cached_property
    def diagnoses_with_ccsr(self) -> DataFrame:
        return diagnoses.classify_diagnoses(self.claim_diagnoses, self.clinical_lookup)

    @cached_property
    def diagnoses_with_hcc(self) -> DataFrame:
        return diagnoses.classify_diagnoses(self.claim_diagnoses, self.code_lookup)

    @cached_property
    def risk_diagnoses(self) -> DataFrame:
        return risk.risk_diagnoses(self.claim_diagnoses, self.code_lookup)

    @cached_property
    def risk_counts(self) -> DataFrame:
        return risk.count_diagnoses_by_category(self.risk_diagnoses)

    @cached_property
    def diagnosis_facts(self) -> DataFrame:
        if "core_facts" in self._stored:
            allocated = self.core_facts.selectExpr(
                *diagnoses.ROW_COLUMNS, *diagnoses.SHARE_COLUMNS
            )
            return diagnoses.classify_diagnoses(allocated, self.code_lookup)
        return diagnoses.diagnosis_facts(self.staged_claims, self.code_lookup)

    @cached_property
    def claim_cost_by_diagnosis(self) -> DataFrame:
        facts = (
            self.core_facts if "core_facts" in self._stored else self.diagnosis_facts
        )
        return facts.selectExpr(*diagnoses.COST_COLUMNS)

    @cached_property
    def beneficiary_conditions(self) -> DataFrame:
        return diagnoses.build_condition_profiles(self.beneficiary_totals)

    @cached_property
    def mapping_coverage_by_claim_type(self) -> DataFrame:
        if "core_facts" in self._stored:
            return diagnoses.compute_mapping_coverage(self.code_totals, is_summed=True)
        return diagnoses.compute_mapping_coverage(self.diagnoses_with_hcc)

    # Marts

    @cached_property
    def patient_risk_scores(self) -> DataFrame:
        counts = self.risk_counts
        return risk.score_beneficiaries(
            self.members, counts, self.parameters, self.coefficients
        )

    @cached_property
    def high_cost_conditions(self) -> DataFrame:
        facts = self._facts_marked("opens_condition")
        totals = self.code_totals if "core_facts" in self._stored else None
        return cost.rank_conditions(
            facts, self.parameters.high_cost_percentile, totals=totals
        )

    @cached_property
    def diagnosis_category_summary(self) -> DataFrame:
        facts = self._facts_marked("opens_category")
        totals = self.code_totals if "core_facts" in self._stored else None
        has_totals = "beneficiary_totals" in self._stored
        members = (
            diagnoses.get_category_members(self.beneficiary_totals)
            if has_totals
            else None
        )
        return cost.summarise_categories(facts, totals=totals, members=members)

    @cached_property
    def risk_tier_cohorts(self) -> DataFrame:
        return risk.summarise_cohorts(self.patient_risk_scores)

    @cached_property
    def revenue_leakage_flags(self) -> DataFrame:
        claims = (
            self._settled_claims
            if "staged_claims" in self._stored
            else self.staged_claims
        )
        return leakage.flag_claims(claims, self.code_lookup, leakage.CLAIM_DATES)
