"""Array literals built as a single constant, since ``lit`` creates one expression per element."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array_literal(values: ArrayLike) -> Column:
    """Build an array literal from a vector or matrix of doubles."""
    array = np.asarray(values, dtype=float)
    data_type = "array<" * array.ndim + "double" + ">" * array.ndim
    return F.from_json(F.lit(json.dumps(array.tolist())), data_type)


def names(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
