"""Test the accuracy of the toxicity and quality classifiers on held-out documents."""

from random import Random

import numpy as np
import pytest

from claimloom.llm import quality, reports
from claimloom.llm.toxicity import (
    FtrlSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from claimloom.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import index_by_key

LABELS_SCHEMA = "doc_id long, label int"
# Labels that are null, conflicting, or have no matching document.
UNUSABLE_LABELS = [(-1, None), (-2, 0), (-2, 1), (None, 1), (10**9, 1)]
EDGE_CASE_ROWS = [
    *((-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-4, "Word"),
    (None, "no id"),
]


def generate_toxicity_corpus(num_docs):
    """Yield labelled synthetic texts. Toxic ones contain 'grobble' or the skip-gram 'zib _ zab'."""
    rng = Random(7)
    templates = ["GROBBLE!", "zib {} zab", "zab {} zib", "zab {} {} zib", "", ""]
    for doc_id in range(num_docs):
        phrase = (
            templates[doc_id % 6]
            .format(rng.random(), generate_text(rng, 1))
            .replace("0.", "")
        )
        yield doc_id, f"{generate_text(rng, 30)} {phrase} {generate_text(rng, 30)}", int(
            doc_id % 6 < 2
        )


def test_toxicity_model_learns_sparse_weights_from_unigrams_and_skip_grams(spark):
    corpus = list(generate_toxicity_corpus(900))
    docs = make_dataframe(spark, [*(row[:2] for row in corpus), *EDGE_CASE_ROWS])
    labels = make_dataframe(
        spark, [*(row[::2] for row in corpus[:720]), *UNUSABLE_LABELS], LABELS_SCHEMA
    )
    settings = FtrlSettings(max_examples=600)
    model = train_toxicity_model(docs, labels, settings)

    rows = score_toxicity(docs, model).collect()
    scores = dict(rows)
    assert len(rows) == len(corpus) + len(EDGE_CASE_ROWS) - 1
    assert all(
        (scores[doc_id] >= 0.3) == is_toxic for doc_id, _, is_toxic in corpus[720:]
    )
    assert all(0 <= scores[doc_id] < 0.3 for doc_id, _ in EDGE_CASE_ROWS[:-1])
    assert len(model.weights) < 200

    retrained_model = train_toxicity_model(
        docs.repartition(3), labels.repartition(5), settings
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(score < 0.3 for _, score in rows)


def test_classifiers_default_to_non_toxic_and_high_quality_without_labels(spark):
    docs = make_dataframe(spark, EDGE_CASE_ROWS)
    labels = make_dataframe(spark, UNUSABLE_LABELS, LABELS_SCHEMA)
    scores = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert [score for _, score in scores] == pytest.approx(
        [0.1] * (len(EDGE_CASE_ROWS) - 1)
    )
    [score] = {row.score for row in quality.classify_quality(docs, labels).collect()}
    assert score > 0.5


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(8)
    true_weights = np.array([3.0, -2.0, 0.0])
    vectors = rng.random((300, 3))
    pairs = rng.integers(300, size=(20_000, 2))
    margins = (vectors[pairs[:, 0]] - vectors[pairs[:, 1]]) @ true_weights
    should_swap = rng.logistic(size=len(pairs)) > margins
    pairs[should_swap] = pairs[should_swap, ::-1]
    features = create_local_dataframe(
        spark, enumerate(vectors), "doc_id long, features array<double>"
    )
    preferences = make_dataframe(
        spark, [*pairs, (None, 1), (1, 999)], "winner long, loser long"
    )
    assert quality.fit_bradley_terry(features, preferences) == pytest.approx(
        true_weights, abs=0.15
    )


@pytest.mark.parametrize("drop_share", [None, 0.5])
def test_quality_threshold_uses_learned_or_configured_quantile(spark, drop_share):
    rng = Random(9)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:30] * 12,
    ]
    texts = [
        [*corruptions, *[str] * 7][i % 10](generate_text(rng, 30 + i % 90))
        for i in range(400)
    ]
    docs = make_dataframe(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    labels = [
        *((doc_id, int(doc_id % 10 > 2)) for doc_id in range(200)),
        *UNUSABLE_LABELS,
    ]
    rows = quality.classify_quality(
        docs,
        make_dataframe(spark, labels, LABELS_SCHEMA),
        drop_share=drop_share,
        pass_mark=0.3,
        max_examples=100,
    ).collect()

    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) - 1
    assert all(0 <= row.score <= 1 for row in rows)
    if drop_share is None:
        assert all(
            (row.score >= 0.3) == (row.doc_id % 10 > 2)
            for row in rows
            if row.doc_id >= 0
        )
    else:
        assert sum(row.score < 0.3 for row in rows) == pytest.approx(
            len(rows) / 2, abs=3
        )


@pytest.mark.parametrize(
    ("report", "label", "accuracy"),
    [
        (reports.toxicity_scores, "toxic", 0.93),
        (reports.quality_scores, "quality", 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, report, label, accuracy
):
    predictions = index_by_key(report(spark, sample_dir), "doc_id")
    labels = {
        row["doc_id"]: row[label] for row in read_sample_rows(sample_dir, "labels")
    }
    is_correct = [
        predictions[doc_id]["predicted"] == labels[doc_id]
        for doc_id in labels
        if predictions[doc_id]["held_out"]
    ]
    assert np.mean(is_correct) >= accuracy

    flipped_labels = [
        (doc_id, value ^ predictions[doc_id]["held_out"])
        for doc_id, value in labels.items()
    ]
    make_dataframe(spark, flipped_labels, f"doc_id long, {label} int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert index_by_key(report(spark, str(tmp_path)), "doc_id") == predictions
