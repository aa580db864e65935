"""Document quality classification using a Bradley-Terry ranking model.

A document's strength is a linear function of its features. The probability that one document is
preferred to another is the sigmoid of their strength difference, and the weights are fitted on
preference pairs. Strengths only define a ranking, so the decision threshold is a quantile of the
corpus-wide strength distribution.

Feature tables have ``doc_id`` and ``features``; see ``text_statistics.extract_text_features``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import sample_by_label, get_valid_labels
from claimloom.llm.logistic import logit, sigmoid
from claimloom.llm.text_statistics import extract_text_features
from claimloom.llm.words import lengths_to_offsets
from claimloom.sources.scratch import materialize

MAX_EXAMPLES = 40_000
MAX_PAIRS = 100_000

# Quantiles are accurate to this bin width. Features lie in [0, 1], which bounds the bin count.
_STRENGTH_BIN_WIDTH = 2**-8
_NEWTON_STEPS = 50
_PAIRS_PER_EXAMPLE = 10


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on the labelled documents and score every row, including empty texts.

    Null labels, conflicting labels and labels for unknown documents are ignored. Unless both
    classes are present, all texts get the same score: they fail if labels exist and are all 0, and
    pass otherwise. Identical texts get the same score, and duplicate rows are each scored.

    Rows with a null id are dropped, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: the documents to score.
        labels: rows of ``doc_id`` and ``label`` (1 for high quality, 0 for low quality).
        drop_share: the strength quantile used as the decision threshold. Defaults to the quantile
            that misclassifies the fewest labelled rows.
        pass_mark: the score assigned to a document at that quantile.
        max_examples: the maximum number of labelled documents sampled to build pairs.
        max_pairs: the maximum number of pairs used to fit the weights.

    Returns:
        ``doc_id``, ``strength`` and ``score``, which increases with strength from 0 to 1.
    """
    features = extract_text_features(docs)
    valid_labels = materialize(get_valid_labels(labels, features))
    preferences = preferences_from_labels(valid_labels, max_examples, max_pairs)
    strengths = with_strength(
        features, fit_bradley_terry(features, preferences, max_pairs)
    )
    histogram = StrengthHistogram.of(strengths, valid_labels)
    cutoff = histogram.quantile(
        histogram.best_drop_share() if drop_share is None else drop_share
    )
    odds_against = F.exp(cutoff - logit(pass_mark) - F.col("strength"))
    return strengths.withColumn("score", 1 / (1 + odds_against))


def preferences_from_labels(
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> DataFrame:
    """Randomly pair positive (``winner``) and negative (``loser``) ids from a bounded sample."""
    samples = (
        sample_by_label(labels, label, max_examples // 2, seed) for label in (1, 0)
    )
    pos_ids, neg_ids = (
        df.toArrow()["doc_id"].to_numpy().astype(np.int64) for df in samples
    )
    n_pairs = min(
        max_pairs,
        _PAIRS_PER_EXAMPLE * (len(pos_ids) + len(neg_ids)),
        len(pos_ids) * len(neg_ids),
    )
    losers = np.random.default_rng(seed).permutation(np.resize(neg_ids, n_pairs))
    pairs = pa.table({"winner": np.resize(pos_ids, n_pairs), "loser": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_bradley_terry(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = 0.01,
) -> list[float]:
    """Fit weights that minimise logistic loss on the feature differences of preference pairs.

    Pairs that reference an unknown document are ignored; if none remain, the result is empty.
    Rows with the same id are deduplicated by taking the maximum feature array.

    Args:
        features: the document features.
        preferences: rows of ``winner`` and ``loser`` document ids.
        max_pairs: the maximum size of the deterministic sample of pairs used for fitting.
        ridge: the L2 penalty, which keeps the weights finite when the pairs are separable.
    """
    pairs = preferences.select("winner", "loser")
    pairs = materialize(pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs))
    doc_ids = pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    vectors = (
        features.join(F.broadcast(doc_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("features"))
    )
    joined = pairs.join(vectors.toDF("winner", "better"), "winner")
    joined = joined.join(vectors.toDF("loser", "worse"), "loser")
    feature_diff = F.zip_with("better", "worse", lambda x, y: x - y)
    pair_diffs = joined.select("winner", "loser", feature_diff.alias("lead")).toArrow()
    if not len(pair_diffs):
        return []
    sorted_diffs = pair_diffs.sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    )["lead"]
    differences = (
        sorted_diffs.combine_chunks().flatten().to_numpy().reshape(len(pair_diffs), -1)
    )
    return _minimise_loss(differences.astype(float), ridge).tolist()


def with_strength(features: DataFrame, weights: list[float]) -> DataFrame:
    """Return each row's ``doc_id`` and ``strength``, the weighted sum of its features."""
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return features.select("doc_id", sum(terms, F.lit(0.0)).alias("strength"))


@dataclass(frozen=True)
class StrengthHistogram:
    """Candidate decision thresholds over the corpus-wide strength distribution.

    Attributes:
        cuts: ascending thresholds: below all rows, midway between consecutive non-empty bins,
            and above all rows.
        gaps: the distance between the bins on either side of each threshold.
        shares: the fraction of all rows below each threshold.
        mistakes: the number of labelled rows misclassified at each threshold.
    """

    cuts: np.ndarray
    gaps: np.ndarray
    shares: np.ndarray
    mistakes: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame, labels: DataFrame) -> StrengthHistogram:
        """Build the histogram from total, positive and negative row counts per strength bin."""
        bin_counts = (
            strengths.join(labels, "doc_id", "left")
            .groupBy(F.floor(F.col("strength") / _STRENGTH_BIN_WIDTH).alias("step"))
            .agg(
                F.count("*"),
                F.count_if(F.col("label") == 1),
                F.count_if(F.col("label") == 0),
            )
        )
        bins, n_rows, n_pos, n_neg = (
            col.to_numpy() for col in bin_counts.toArrow().sort_by("step")
        )
        centres = (bins + 0.5) * _STRENGTH_BIN_WIDTH
        padded = np.array(
            [min(centres, default=0) - 2, *centres, max(centres, default=0) + 2]
        )
        return cls(
            cuts=(padded[:-1] + padded[1:]) / 2,
            gaps=np.diff(padded),
            shares=lengths_to_offsets(n_rows) / max(n_rows.sum(), 1),
            mistakes=lengths_to_offsets(n_pos)
            + n_neg.sum()
            - lengths_to_offsets(n_neg),
        )

    def quantile(self, fraction: float) -> float:
        """Return the highest threshold with at most ``fraction`` of rows below. Ties aren't split."""
        return float(
            self.cuts[max(np.searchsorted(self.shares, fraction, "right") - 1, 0)]
        )

    def best_drop_share(self) -> float:
        """Return the drop fraction with the fewest errors, breaking ties by the widest margin."""
        best_indices = np.flatnonzero(self.mistakes == self.mistakes.min())
        return float(self.shares[best_indices[self.gaps[best_indices].argmax()]])


def _minimise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise L2-regularised logistic loss by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-differences @ weights)
        hessian = differences.T * (error_probs * (1 - error_probs)) @ differences
        neg_gradient = error_probs @ differences - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights
