"""Test the count filter's error bounds and compare n-gram scores with a reference model."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from claimloom.llm import count_segments, language_model, reports
from claimloom.llm.count_segments import Segments, pack_filter, read_filter
from claimloom.llm.language_model import score_texts, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    lower,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, index_by_key

END_TOKEN = None


def extract_ngrams(text, length):
    tokens = [END_TOKEN, *split_words(lower(text)), END_TOKEN]
    return [
        tuple(tokens[max(end - length, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def quantise_count(count):
    bin_edges = sorted({math.ceil(1.5**power) for power in range(50)})
    return next(
        (low + high - 1) / 2
        for low, high in zip(bin_edges, bin_edges[1:])
        if count < high
    )


class ReferenceModel:
    """N-gram model with absolute discounting over quantised counts and no filter or hashing."""

    def __init__(self, texts, order):
        exact_counts = Counter(
            ngram
            for length in range(1, order + 1)
            for text in texts
            for ngram in extract_ngrams(text, length)
            if len(ngram) == length
        )
        self.counts = Counter(
            {n: quantise_count(c) if n[1:] else c for n, c in exact_counts.items()}
        )
        self.followers = Counter(ngram[:-1] for ngram in exact_counts)
        self.mass = (
            sum(count + 0.5 for ngram, count in exact_counts.items() if not ngram[1:])
            + 0.5
        )

    def count(self, ngram):
        lower_order_counts = (
            (self.count(ngram[:-1]), self.count(ngram[1:])) if ngram[1:] else ()
        )
        return min([self.counts[ngram], *lower_order_counts])

    def chance(self, ngram):
        if not ngram[1:]:
            return (self.counts[ngram] + 0.5) / self.mass
        backoff_prob = self.chance(ngram[1:])
        context_count = self.count(ngram[:-1])
        if not context_count:
            return backoff_prob
        num_successors = min(quantise_count(self.followers[ngram[:-1]]), context_count)
        return min(
            (max(self.count(ngram) - 0.75, 0) + 0.75 * num_successors * backoff_prob)
            / context_count,
            1,
        )

    def score(self, text, length):
        ngram_counts = Counter(extract_ngrams(text, length))
        return sum(
            count * math.log10(self.chance(ngram))
            for ngram, count in ngram_counts.items()
        )


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    present_keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.7, len(present_keys)).clip(max=10**8)
    count_filter = Segments.single(pack_filter(present_keys, counts))
    actual = read_filter(count_filter, present_keys)
    expected = np.array([quantise_count(count) for count in counts])
    assert (actual >= expected).all() and (actual > expected).mean() < 0.015
    assert (read_filter(count_filter, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_match_reference_model(spark, monkeypatch, order):
    # Oversize the filter to avoid false positives; low limits force multiple segments and partial counts.
    monkeypatch.setattr(count_segments, "BITS_PER_INSERTION", 400)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SEGMENT", 100_000)
    monkeypatch.setattr(language_model, "TALLY_ENTRIES", 50)
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40, 200) for _ in range(60))]
    train_rows = [*enumerate(texts[:50]), (20, texts[20])]
    reference_model = ReferenceModel([text for _, text in train_rows], order)
    model = train_language_model(
        make_dataframe(spark, [*train_rows, (None, "no id")]), order
    )

    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(split_words(text)) + 1,
            "n_known": sum(
                ngram in reference_model.counts for ngram in extract_ngrams(text, 1)
            ),
            "base_score": reference_model.score(text, 1),
            "score": reference_model.score(text, order),
        }
        for doc_id, text in enumerate(texts)
    ]
    docs = make_dataframe(spark, enumerate(texts))
    assert model.tables.segments > 1
    assert_same_rows(score_texts(docs, model), expected)
    assert_same_rows(score_texts(docs, model, max_broadcast_bytes=0), expected)


@pytest.mark.parametrize("limit", [2**20, 0])
def test_model_trained_on_empty_corpus_assigns_probability_one(spark, limit):
    model = train_language_model(make_dataframe(spark, []))
    scores = score_texts(
        make_dataframe(spark, [(1, "some words")] * 2), model, max_broadcast_bytes=limit
    )
    assert scores.collect() == [(1, 3, 0, 0.0, 0.0)] * 2


def test_bigrams_outperform_unigrams_on_held_out_documents(spark, sample_dir):
    rows = index_by_key(
        reports.language_model_scores(spark, sample_dir), "doc_id"
    ).values()
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.9 * sum(
        row["base_score"] for row in held_out
    )
    train_token_count = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {train_token_count}
