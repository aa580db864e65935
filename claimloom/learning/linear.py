"""Ridge regression on sparse binary terms, and helpers to sum model parameters by index."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.constants import double_array_literal
from claimloom.operators.item_sets import count_co_occurrences, with_item_indices

INTERCEPT = "intercept"

# The solver stops when the residual norm falls to this fraction of its initial value.
_SOLVER_TOLERANCE = 1e-13


class Term(NamedTuple):
    """A term of a linear model, with the number of observations that contain it."""

    name: str
    observations: int
    coefficient: float


class RidgeModel(NamedTuple):
    """A linear model over binary terms. The first term, if any, is the intercept."""

    terms: list[Term]

    def predict(
        self, df: DataFrame, terms_column: str, output_column: str
    ) -> DataFrame:
        """Add a prediction computed from an array column of terms, ignoring unknown terms."""
        intercept, *feature_terms = self.terms or [Term(INTERCEPT, 0, 0.0)]
        encoded_df = with_item_indices(
            df, terms_column, [term.name for term in feature_terms], "_terms"
        )
        coefficient_sum = sum_at_indices(
            double_array_literal([term.coefficient for term in feature_terms]), "_terms"
        )
        return encoded_df.withColumn(
            output_column, intercept.coefficient + coefficient_sum
        ).drop("_terms")


def fit_ridge(
    observations: DataFrame, terms_column: str, target_column: str, penalty: float
) -> RidgeModel:
    """Fit a model that minimizes the squared errors plus ``penalty`` times the squared coefficients.

    Spark aggregates the sparse normal equations, which have entries only for co-occurring terms.
    They are solved by conjugate gradient, so there is no fixed limit on the number of terms. An
    unpenalized intercept is added.

    Args:
        observations: the materialized training data.
        terms_column: the array column listing each row's distinct active terms.
        target_column: the column to predict.
        penalty: the L2 regularization strength.
    """
    # Null represents the intercept and sorts first.
    term = F.explode(F.array_append(terms_column, F.lit(None).cast("string"))).alias(
        "term"
    )
    exploded_df = observations.select(
        term, F.col(target_column).cast("decimal(38,12)").alias("label")
    )
    term_stats = (
        exploded_df.groupBy("term")
        .agg(F.count("*"), F.sum("label").cast("double"))
        .toArrow()
    )
    if not len(term_stats):
        return RidgeModel([])
    names, counts, label_sums = term_stats.sort_by("term", null_placement="at_start")
    names = names.to_pylist()[1:]
    counts = counts.to_numpy()

    pairs = count_co_occurrences(
        with_item_indices(observations, terms_column, names, "_terms"), "_terms"
    ).toArrow()
    left_indices, right_indices, pair_counts = pairs.sort_by(
        [("item", "ascending"), ("other", "ascending")]
    )
    rows = np.concatenate([np.zeros(len(names), int), left_indices.to_numpy() + 1])
    columns = np.concatenate([np.arange(len(names)) + 1, right_indices.to_numpy() + 1])
    off_diagonal = np.concatenate([counts[1:], pair_counts.to_numpy()])
    diagonal = counts + penalty * (np.arange(len(counts)) > 0)

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(rows, off_diagonal * vector[columns], len(vector))
        return (
            diagonal * vector
            + upper
            + np.bincount(columns, off_diagonal * vector[rows], len(vector))
        )

    weights = _solve_conjugate_gradient(matvec, diagonal, label_sums.to_numpy())
    return RidgeModel(
        list(map(Term, [INTERCEPT, *names], counts.tolist(), weights.tolist()))
    )


def sum_at_indices(values: Column, indices: Column | str) -> Column:
    """Sum an array's values at the given indices."""
    return F.aggregate(indices, F.lit(0.0), lambda acc, index: acc + values[index])


def sum_matrix_rows(matrix: Column, indices: Column | str, initial: Column) -> Column:
    """Add the matrix rows at the given indices to an initial vector."""
    return F.aggregate(
        indices,
        initial,
        lambda acc, index: F.zip_with(acc, matrix[index], lambda a, b: a + b),
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system using a diagonal (Jacobi) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _SOLVER_TOLERANCE**2 * initial_norm_sq:
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution
