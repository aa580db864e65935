"""Tests for generic operators against brute-force results, on small- and large-table code paths."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from claimloom.operators.components import component_roots
from claimloom.operators.dedupe import get_max_row_per_key, get_min_row_per_key
from claimloom.operators.joins import (
    keyless_salt_columns,
    null_safe_semi_join,
    null_safe_anti_join,
    lookup_array_elements,
    skew_safe_semi_join,
    salted_join,
)
from claimloom.operators.ordering import (
    top_n_per_group,
    exact_percentile,
    with_row_index,
    get_percentile_threshold,
    build_cumulative_distribution,
)
from claimloom.operators.similarity import compute_num_bands, find_similar_sets
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows, index_by_key


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(create_local_dataframe(spark, rows, schema))


def test_deduplication_treats_nulls_as_least_preferred(table):
    rows = [
        (None, "b", "1"),
        (None, "a", "2"),
        ("k", "z", None),
        ("k", None, ""),
        ("k", "y", ""),
    ]
    df = table(rows * 2, "id string, other string, first string")
    assert set(get_max_row_per_key(df, ["id"], ["first"]).collect()) == {
        rows[1],
        rows[4],
    }
    assert set(get_min_row_per_key(df, "id", ["first"]).collect()) == {rows[0], rows[4]}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, how):
    keys = ["hot"] * 200 + [None] * 50 + ["unmatched"] * 50 + ["rare"]
    facts_df = table(enumerate(keys), "id int, key string")
    lookup_df = table(
        [("hot", 1), ("hot", 2), ("rare", 3), (None, 4)], "key string, value int"
    )
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], spread_by=["id"], how=how, rows_per_shard=10
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("content", ["id", "'the same'"])
def test_salted_join_distributes_hot_key_across_partitions(spark, table, content):
    facts_df = spark.range(2000, numPartitions=50).selectExpr(
        f"{content} AS content", "'hot' AS key"
    )
    salt_columns = keyless_salt_columns(facts_df)
    joined_df = salted_join(
        facts_df, table([("hot",)], "key string"), ["key"], spread_by=salt_columns
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 2000 / 3


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_join_with_inaccurate_key_counts_is_correct_and_reduces_skew(table):
    facts_df = table(
        enumerate(["hot"] * 900 + ["uncounted"] * 50 + [None]), "id int, key string"
    )
    lookup_df = table([("hot", 1), ("uncounted", 2)], "key string, value int")
    counts_df = table(
        [("hot", 2000), (None, 500), ("absent", 70)], "key string, count long"
    )
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], spread_by=["id"], how="left", counts=counts_df
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 900 / 3


def test_null_safe_joins_match_null_keys(table):
    left_df = table([(None,), ("",), ("a",)], "id string")
    right_df = table([(None,)] * 2, "id string")
    assert null_safe_semi_join(left_df, right_df, ["id"]).collect() == [(None,)]
    assert sorted(null_safe_anti_join(left_df, right_df, ["id"]).collect()) == [
        ("",),
        ("a",),
    ]


@pytest.mark.usefixtures("either_size")
def test_array_lookup_maps_elements_and_drops_unmatched(table):
    df = table(
        [(1, ["a", "x", "a"]), (2, []), (None, ["b", None])],
        "id int, keys array<string>",
    )
    lookup_df = table([("a", 10), ("b", 20)], "key string, value int")
    actual_df = lookup_array_elements(
        df, "keys", lookup_df, max_length=3, row_key=["id"]
    )
    assert dict(actual_df.collect()) == {1: [10, 10], 2: [], None: [20]}


@pytest.mark.usefixtures("either_size")
def test_cumulative_distribution_gives_exact_ranks_sums_and_percentiles(table):
    rng = Random(3)
    sparse_values = [
        Decimal(rng.randrange(-(10**9), 10**10)) / 10**6 for _ in range(200)
    ]
    dense_values = [1000 + Decimal(i) / 10**6 for i in range(50)]
    groups = {
        "many": sorted([*sparse_values, *dense_values, *[Decimal(0)] * 120]),
        "one": [Decimal(5)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    distribution_df = build_cumulative_distribution(
        table(rows, "name string, cost decimal(38,6)"), "cost", by=["name"]
    )

    def build_expected_row(name, cost):
        values = groups[name]
        return {
            "name": name,
            "cost": cost,
            "dense_rank": len({value for value in values if value >= cost}),
            "first_position": values.index(cost),
            "last_position": values.index(cost) + values.count(cost) - 1,
            "group_rows": len(values),
            "sum_at_or_above": sum(value for value in values if value >= cost),
            "group_sum": sum(values),
        }

    assert index_by_key(distribution_df, "name", "cost") == {
        row: build_expected_row(*row) for row in rows
    }
    quantiles = [0, 0.2, 0.5, 0.9, 1]
    actual_df = distribution_df.groupBy("name").agg(
        *(exact_percentile("cost", q) for q in quantiles)
    )
    for name, *percentiles in actual_df.collect():
        assert percentiles == pytest.approx(
            np.quantile(np.array(groups[name], float), quantiles)
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_closely_spaced_values_are_ranked_across_partitions(spark):
    distribution_df = build_cumulative_distribution(
        spark.range(4000).selectExpr("0.5D + id * 1e-12 AS chance"), "chance"
    )
    partition_sizes = Counter(
        row[0]
        for row in distribution_df.selectExpr("spark_partition_id()", "*").collect()
    )
    assert len(partition_sizes) > 2 and max(partition_sizes.values()) < 4000 * 0.6


@pytest.mark.usefixtures("either_size")
def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(3000, numPartitions=7).selectExpr("-id AS value")
    actual = with_row_index(df, ["value"], "place").collect()
    assert sorted(actual) == [(index - 2999, index) for index in range(3000)]


def test_percentile_threshold_includes_exact_boundary_value(table):
    # In double precision, 0.28 * 25 is slightly greater than 7.
    assert (
        get_percentile_threshold(
            table([(value,) for value in range(26)], "x int"), "x", 0.28
        )
        == 7
    )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(4000).selectExpr("id", "id % 2 AS parity")
    actual = top_n_per_group(df, ["parity"], ["id"], limit, "place").collect()
    assert sorted(actual) == [(i, i % 2, i // 2 + 1) for i in range(2 * limit)]


@pytest.mark.usefixtures("either_size")
def test_connected_components_of_shuffled_chain_star_and_self_loop(table):
    chain = Random(5).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (300, 300),
    ] * 2
    roots = component_roots(table(edges, "a int, b int"), "a", "b").collect()
    star = [(node, 100) for node in (*range(101, 160), 199)]
    assert sorted(roots) == [(node, 0) for node in range(1, 24)] + star


@pytest.mark.usefixtures("either_size")
def test_similar_sets_match_brute_force_jaccard(table):
    rng = Random(7)
    sets = {}
    for cluster in range(12):
        items = rng.sample(range(300), 20)
        for variant in range(5):
            sets[f"{cluster}-{variant}"] = set(items[rng.randrange(7) :])
    sets |= {f"copy-{i}": sets["0-0"] for i in range(6)} | {"x": {1, 2}, "y": {1, 2}}
    rows = [(name, item) for name, items in sets.items() for item in items]
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(4, 5)
    }
    actual = find_similar_sets(
        table(rows * 2, "name string, item int"), 0.8, min_size=3
    ).collect()
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("threshold", "width"), list(product([0.3, 0.8, 1], [1, 6, 12]))
)
def test_lsh_band_count_bounds_false_negative_rate_at_threshold(threshold, width):
    assert (1 - threshold**width) ** compute_num_bands(threshold, width) <= 0.002


@pytest.mark.usefixtures("either_size")
def test_skew_safe_semi_join_returns_same_rows_at_any_size(table):
    df = table(
        [("hot", 1)] * 90 + [(None, 2), ("", 3), ("other", 4)], "id string, value int"
    )
    actual_df = skew_safe_semi_join(df, table([("hot",), (None,)], "id string"))
    assert Counter(actual_df.collect()) == {("hot", 1): 90, (None, 2): 1}
