"""Test source targets against hand-computed water-filling and verify that the mix meets them."""

from collections import Counter
from random import Random

import pytest

from claimloom.llm import mixing, recipe
from claimloom.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, split_words

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def compute_source_targets(spark, sizes, weights, **options):
    size_rows = [
        (doc_id, source, size) for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan = mixing.plan_mix(
        create_local_dataframe(
            spark, size_rows, "doc_id long, source string, size long"
        ),
        create_local_dataframe(spark, weights, "source string, weight double"),
        **options,
    )
    return dict(plan.select("key.source", "target").collect())


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Initially only 'a' exceeds its cap. Redistributing its excess pushes 'b' over its cap too.
    sizes = {"a": 10, "b": 200, "c": 400, None: 390}
    weights = [("a", 6.0), ("b", 3.0), ("c", 1.0), ("c", 1.0), (None, 1.0)]
    targets = compute_source_targets(
        spark, sizes, weights, total_share=1.5, max_epochs=2
    )
    assert targets == pytest.approx({"a": 20, "b": 400, "c": 720, None: 360})


def test_targets_are_capped_when_budget_is_unreachable(spark):
    sizes = {"a": 10, "empty": 0, "unweighted": 50, "nan": 5}
    weights = [("a", 1.0), ("empty", 1.0), ("nan", float("nan")), ("absent", 9.0)]
    targets = compute_source_targets(
        spark, sizes, weights, total_share=3, max_epochs=2.5
    )
    assert targets == {"a": 25, "empty": 0, "unweighted": 0, "nan": 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["src10", None, "src2", "", "Z", "é", "src2"]
    docs = make_dataframe(
        spark, [(0, "", source) for source in sources], DOCUMENTS_WITH_SOURCE_SCHEMA
    )
    weights = dict(mixing.assign_round_robin_weights(docs, (3, 1, 2)).collect())
    assert weights == {"": 3, "Z": 1, "src10": 2, "src2": 3, "é": 1, None: 2}


@pytest.mark.usefixtures("nothing_is_small")
def test_mix_meets_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    sources = ["hot"] * 400 + ["a", "b", "c", None] * 60
    rows = [
        (doc_id, "w " * int(400 ** rng.random()), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    rows += [rows[0], (None, "no id", "a")]
    docs = make_dataframe(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    plan = recipe.build_mix_plan(mixing.count_document_words(docs))
    mixed_df = mixing.mix_documents(docs, plan)

    assert mixed_df.columns == docs.columns
    row_counts = Counter(row[:3] for row in mixed_df.collect())
    words_by_source = Counter()
    for (_, text, source), count in row_counts.items():
        words_by_source[source] += count * len(split_words(text))
    assert words_by_source == pytest.approx(
        dict(plan.select("key.source", "target").collect()), rel=0.01
    )
    assert all(count <= 2 * rows.count(row) for row, count in row_counts.items())
    assert rows[-1] not in row_counts
    repartitioned_plan = recipe.build_mix_plan(
        mixing.count_document_words(docs.repartition(3))
    )
    assert (
        Counter(
            row[:3] for row in mixing.mix_documents(docs, repartitioned_plan).collect()
        )
        == row_counts
    )


def test_document_size_is_word_count_of_full_text(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    sizes = mixing.count_document_words(
        make_dataframe(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    ).select("doc_id", "size")
    assert dict(sizes.collect()) == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
