"""Parameters and coefficients shared by all marts in a directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.parameters import DEFAULTS, Parameters, TierThresholds
from claimloom.plans.risk import get_published_coefficients
from claimloom.sources.store import TableStore

COEFFICIENTS_TABLE = "settings/coefficients"


@dataclass(frozen=True, eq=False)
class Settings:
    """Run parameters and an optional table of ``hcc_coefficient`` per ``hcc_category``."""

    parameters: Parameters = DEFAULTS
    coefficients: DataFrame | None = None

    @classmethod
    def recorded_in(cls, store: TableStore) -> Settings:
        """Load the settings of a store's marts, or return the defaults if none are saved."""
        if not store.settings:
            return cls()
        values = dict(store.settings["parameters"])
        values["tier_thresholds"] = TierThresholds(**values["tier_thresholds"])
        values["as_of_date"] = date.fromisoformat(values["as_of_date"])
        coefficients = (
            store.read(COEFFICIENTS_TABLE) if store.settings["coefficients"] else None
        )
        return cls(Parameters(**values), coefficients)

    def overridden(
        self,
        parameters: Parameters | None,
        coefficients: DataFrame | None,
        read_raw: Callable[[str], DataFrame],
    ) -> Settings:
        """Return a copy of these settings with a run's overrides applied.

        If the parameters specify a payment year, ``coefficients`` is treated as a multi-year table
        of published coefficients. If the year is new and no table is given, the raw
        ``hcc_coefficients`` table is used.
        """
        parameters = parameters or self.parameters
        year = parameters.payment_year
        if coefficients is None and year == self.parameters.payment_year:
            return Settings(parameters, self.coefficients)
        if year is not None:
            table = (
                read_raw("hcc_coefficients") if coefficients is None else coefficients
            )
            coefficients = get_published_coefficients(table).filter(
                F.col("payment_year") == str(year)
            )
        if coefficients is not None:
            coefficients = coefficients.select("hcc_category", "hcc_coefficient")
        return Settings(parameters, coefficients)

    @cached_property
    def summary(self) -> dict[str, Any]:
        """The parameters as JSON values, and a digest of the coefficients."""
        digest = None
        if self.coefficients is not None:
            row_hash = F.xxhash64(
                "hcc_category", F.col("hcc_coefficient").cast("double")
            )
            digest = self.coefficients.agg(F.hex(F.bit_xor(row_hash))).first()[0]
        as_of = {"as_of_date": self.parameters.as_of_date.isoformat()}
        return {"parameters": asdict(self.parameters) | as_of, "coefficients": digest}

    def record_in(self, store: TableStore) -> None:
        """Save these settings to the store, effective from its next commit."""
        if store.settings != self.summary and self.coefficients is not None:
            store.replace(COEFFICIENTS_TABLE, self.coefficients)
        store.settings = self.summary

    def require_in(self, store: TableStore) -> None:
        """Check that these settings are compatible with the store, then save them.

        An incremental update must not mix scores computed with different settings in one table.

        Raises:
            ValueError: if the store already has different settings.
        """
        if store.settings not in ({}, self.summary):
            raise ValueError(
                f"{store.root} is scored with {store.settings}, not {self.summary};"
                " leave the settings out, or rebuild the marts with the new ones"
            )
        self.record_in(store)
