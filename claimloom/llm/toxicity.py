"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-feature learning rates let it learn a rare insult from few examples, and L1
regularization leaves nearly all weights at exactly zero. Only non-zero weights are stored and
broadcast, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import (
    sample_by_label,
    select_document_texts,
    get_valid_labels,
    text_or_empty,
)
from claimloom.llm.logistic import logit, sigmoid
from claimloom.llm.words import (
    chunk_bounds,
    flatten_non_empty_words,
    hash_pairs,
    hash_words,
    split_words,
    text_chunks,
)
from claimloom.sources.scratch import materialize

# Unigrams and word pairs each get 2**_BUCKET_BITS hash buckets, so they never collide with each
# other. One more bucket holds the intercept. This caps a model at 64 MiB; most are a few kilobytes.
_BUCKET_BITS = 22
_INTERCEPT_BUCKET = 2 << _BUCKET_BITS

# Distances between the words of a pair: bigrams, and skip-grams over one and two words.
_PAIR_DISTANCES = (1, 2, 3)
# A feature's value saturates at one occurrence per this many words. Pairs are scaled by half.
_DENSE_WORDS = 100
_PAIR_VALUE = 0.5
# Prior fraction of toxic documents, weighted as one pseudo-observation.
_PRIOR_SHARE = 0.1


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-Proximal training.

    Attributes:
        alpha: scale of the per-feature learning rates.
        beta: smoothing term that damps the learning rate while the accumulated gradient is small.
        l1: L1 penalty; a weight stays zero until its accumulated gradient exceeds this.
        l2: L2 (ridge) penalty.
        epochs: number of passes over the training sample.
        max_examples: maximum size of the training sample; each class gets up to half.
        seed: random seed for sampling and ordering the examples.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 2.5
    l2: float = 0.0
    epochs: int = 2
    max_examples: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: hash buckets, their non-zero ``weights``, and the prior log-odds."""

    buckets: np.ndarray
    weights: np.ndarray
    prior: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train the classifier from rows of ``doc_id`` and ``label`` (1 if toxic, otherwise 0).

    Null, conflicting and unmatched labels are ignored. Documents that share an id are deduplicated
    to the maximum text. With no labels, every text scores 0.1.

    FTRL is sequential, so a bounded sample is streamed through a single task in a seeded order.
    Sampling favours the minority class, and the model's prior corrects for that.
    """
    texts = select_document_texts(docs)
    valid_labels = materialize(get_valid_labels(labels, texts))
    counts = dict(valid_labels.groupBy("label").count().collect())
    n_toxic = counts.get(1, 0)
    n_clean = counts.get(0, 0)
    class_limit = settings.max_examples // 2

    samples = [
        sample_by_label(valid_labels, label, class_limit, settings.seed)
        for label in (0, 1)
    ]
    examples = (
        texts.join(F.broadcast(samples[0].unionByName(samples[1])), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
        .repartition(1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
        .sortWithinPartitions(
            "epoch", F.xxhash64("epoch", "doc_id", F.lit(settings.seed))
        )
    )
    train = partial(
        _train_ftrl,
        settings,
        _prior_log_odds(min(n_toxic, class_limit), min(n_clean, class_limit)),
    )
    weight_table = examples.mapInArrow(train, "bucket int, weight float").toArrow()
    buckets, weights = (column.to_numpy() for column in weight_table.columns)
    return ToxicityModel(buckets, weights, _prior_log_odds(n_toxic, n_clean))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Duplicate rows are each scored, and identical texts get the same score. Rows with a null id are
    dropped. Empty texts are scored, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and an empty input gives an empty result.
    """
    return select_document_texts(docs).select(
        "doc_id", _score(docs, model).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows with a non-null id and a score below the threshold, preserving all columns."""
    return docs.filter(F.col("doc_id").isNotNull()).filter(
        _score(docs, model) < threshold
    )


def _prior_log_odds(n_toxic: int, n_clean: int) -> float:
    return logit((n_toxic + _PRIOR_SHARE) / (n_toxic + n_clean + 1))


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.buckets, model.weights, model.prior)
    )

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        buckets, weights, prior = broadcast_model.value
        bucket_mask = np.zeros(_INTERCEPT_BUCKET + 1, bool)
        bucket_mask[buckets] = True
        log_odds = np.full(len(texts), prior)
        for bounds in chunk_bounds(texts):
            features = _extract_features(texts[bounds], bucket_mask)
            terms = (
                weights[np.searchsorted(buckets, features.buckets)] * features.values
            )
            log_odds[bounds] += np.bincount(
                features.owners, terms, bounds.stop - bounds.start
            )
        return pa.array(sigmoid(log_odds))

    return predict_toxicity(F.make_valid_utf8(text_or_empty()))


class _Features(NamedTuple):
    """A sparse (COO) feature matrix with one row per text, sorted by row index (``owners``)."""

    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> _Features:
    """Extract hashed features from the texts, optionally restricted to ``bucket_mask``.

    Tokens are lowercased runs of letters and digits. Values scale with the square root of the
    length-normalized term frequency, so scattered words don't dominate a very long text's score.
    """
    raw_tokens = split_words(texts)
    encoded = raw_tokens.flat.dictionary_encode()
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    tokens = flatten_non_empty_words(subtokens.take(encoded.indices))
    text_indices = raw_tokens.owners[tokens.owners]
    hashes = hash_words(tokens.flat)

    def pack_coords(row_indices: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        selector = slice(None) if bucket_mask is None else bucket_mask[buckets]
        return row_indices[selector] << 32 | buckets[selector]

    def to_bucket(hash_values: np.ndarray) -> np.ndarray:
        return (hash_values >> (64 - _BUCKET_BITS)).view(np.int64)

    coords = [
        pack_coords(np.arange(len(texts)), np.full(len(texts), _INTERCEPT_BUCKET))
    ]
    coords.append(pack_coords(text_indices, to_bucket(hashes)))
    for distance in _PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = hash_pairs(hashes[:-distance] + distance, hashes[distance:])[
            same_text
        ]
        coords.append(
            pack_coords(
                text_indices[distance:][same_text],
                to_bucket(pair_hashes) + (1 << _BUCKET_BITS),
            )
        )

    unique_coords, counts = np.unique(np.concatenate(coords), return_counts=True)
    row_indices, buckets = np.divmod(unique_coords, 1 << 32)
    lengths = np.bincount(text_indices, minlength=len(texts)).clip(min=_DENSE_WORDS)
    values = np.sqrt((counts * _DENSE_WORDS / lengths[row_indices]).clip(max=1))
    values[buckets >= 1 << _BUCKET_BITS] *= _PAIR_VALUE
    values[buckets == _INTERCEPT_BUCKET] = 1
    return _Features(row_indices, buckets, values.astype(np.float32))


def _train_ftrl(
    settings: FtrlSettings, prior: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL update per example, then yield the non-zero weights.

    Each bucket has two accumulators, named as in the paper. ``n`` is the sum of squared gradients,
    which sets the learning rate. ``z`` is the sum of gradients minus the proximal term that keeps a
    weight near its previous values.
    """
    z_state, n_state = np.zeros((2, _INTERCEPT_BUCKET + 1), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        return (z.clip(-settings.l1, settings.l1) - z) / denominator

    for chunk in text_chunks(batches):
        features = _extract_features(chunk["text"])
        offsets = np.searchsorted(features.owners, np.arange(len(chunk) + 1))
        for label, start, stop in zip(chunk["label"].to_pylist(), offsets, offsets[1:]):
            buckets = features.buckets[start:stop]
            values = features.values[start:stop]
            z, n_old = z_state[buckets], n_state[buckets]
            weights = compute_weights(z, n_old)
            gradient = (sigmoid(prior + (weights * values).sum()) - label) * values
            n_state[buckets] = n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha
            z_state[buckets] = z + gradient - sigma * weights

    nonzero = np.flatnonzero((z_state > settings.l1) | (z_state < -settings.l1)).astype(
        np.int32
    )
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "weight": compute_weights(z_state[nonzero], n_state[nonzero]),
        }
    )
