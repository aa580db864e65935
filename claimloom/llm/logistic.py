"""Conversions between probabilities and log-odds."""

from __future__ import annotations

import math

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: float) -> float:
    """Return the log-odds of a probability strictly between 0 and 1."""
    return math.log(probability / (1 - probability))
