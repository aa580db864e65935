"""Test top-k inner product search against a brute-force reference."""

import math
from operator import mul
from random import Random

import pytest

from claimloom.llm.top_k_search import quantise, top_inner_products
from tests.llm.support import make_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INT64_MAX = 2**63 - 1


def reference_search(vectors, query_ids, k, skip_own=True):
    hits = []
    for query_id in query_ids:
        products = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = {
            vec_id: max(-INT64_MAX, min(product, INT64_MAX))
            for vec_id, product in products.items()
        }
        candidate_ids = (
            vec_id for vec_id in vectors if vec_id != query_id or not skip_own
        )
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(hits)


def test_quantise_drops_invalid_vectors_and_rounds_down(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (3, [1e300]),
        (None, [1.0]),
        (4, None),
    ]
    rows += [(5, [1.0, invalid]) for invalid in (None, math.nan, math.inf, -math.inf)]
    quantised_df = quantise(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA), 256)
    assert sorted(quantised_df.collect()) == [(1, [128, -1]), (2, []), (3, [INT64_MAX])]


@pytest.mark.parametrize(
    ("tile_components", "k", "skip_own"),
    [(10**6, 5, True), (40, 5, True), (150, 300, False)],
)
def test_search_matches_brute_force_with_ties_and_ragged_vectors(
    spark, tile_components, k, skip_own
):
    rng = Random(11)
    vectors = {
        vec_id: rng.choices(range(-2, 3), k=rng.choice([0, 3, 4, 4]))
        for vec_id in range(90)
    }
    vectors |= dict.fromkeys(range(-45, 0), [2, 2, 2, 2])
    vectors_df = make_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    options = {"skip_own": skip_own, "tile_components": tile_components, "fan_in": 3}
    hits_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options
    )
    assert sorted(hits_df.collect()) == reference_search(
        vectors, range(-45, 90, 5), k, skip_own
    )


@pytest.mark.parametrize(
    "vectors",
    [
        {
            0: [2**30, 1],
            1: [2**30, 1],
            2: [2**30, 2],
            3: [INT64_MAX, 0],
            4: [-INT64_MAX - 1, 0],
        },
        {0: [1]},
    ],
    ids=["beyond doubles", "alone"],
)
def test_search_handles_extreme_values_and_single_vector(spark, vectors):
    vectors_df = make_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    hits_df = top_inner_products(vectors_df, vectors_df, 5, tile_components=1)
    assert sorted(hits_df.collect()) == reference_search(vectors, vectors, 5)
