"""Run parameters of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class TierThresholds:
    """Exclusive upper score bounds for the low, medium and high risk tiers."""

    low: float = 0.5
    medium: float = 1.5
    high: float = 3.0

    def __post_init__(self) -> None:
        if not self.low <= self.medium <= self.high:
            raise ValueError(f"tier thresholds must not decrease: {self}")


@dataclass(frozen=True)
class Parameters:
    """Settings that, together with the input tables, determine the marts and their test results.

    Attributes:
        tier_thresholds: upper bounds of the risk tiers.
        high_cost_percentile: diagnoses at or above this cost percentile are high-cost.
        as_of_date: reference date for calculating ages. It is fixed so that runs are reproducible.
        reconciliation_tolerance: maximum fraction of the paid amount that cost allocation may lose.
        payment_year: the year whose published coefficients weight the risk categories, if any.
    """

    tier_thresholds: TierThresholds = TierThresholds()
    high_cost_percentile: float = 0.90
    as_of_date: date = date(2010, 12, 31)
    reconciliation_tolerance: float = 0.05
    payment_year: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.high_cost_percentile <= 1:
            raise ValueError(
                f"a percentile lies from 0 to 1, not {self.high_cost_percentile}"
            )


DEFAULTS = Parameters()
