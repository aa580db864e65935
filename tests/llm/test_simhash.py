"""Test SimHash fingerprints and connected components against brute-force references."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from claimloom.llm import hamming_tiles, reports
from claimloom.llm.simhash import drop_near_duplicates, simhash_components
from claimloom.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    lower,
    generate_text,
    read_sample_rows,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size):
    tokens = split_words(lower(text))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    shingles = (
        " ".join(tokens[start : start + shingle_size]).encode() for start in starts
    )
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = (
        sum(count for digest, count in hash_counts.items() if digest >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, count in enumerate(bit_counts)
        if 2 * count > hash_counts.total()
    )


def label_components_by_min_node(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(fingerprints, radius):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return label_components_by_min_node(fingerprints, edges)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("section", [2, 10_000])
@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 7), (4, 10_000), (7, 40), (0, 40)]
)
def test_tiled_components_match_brute_force(
    spark, monkeypatch, radius, tile_size, section
):
    monkeypatch.setattr(hamming_tiles, "SECTION_SIZE", section)
    monkeypatch.setattr(hamming_tiles, "_BLOCK", 3)
    monkeypatch.setattr(hamming_tiles, "_PARTNERS", 16)
    monkeypatch.setattr(hamming_tiles, "_TILES_PER_TASK", 5)
    rng, fingerprints = Random(3), set()
    # Build chains where each step has a Hamming distance of either radius or radius + 1.
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(120))]:
        for _ in range(6):
            fingerprints.add(bits)
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2))
            )
    fingerprints_by_id = dict(enumerate(fingerprints))
    rows = [
        (node_id, to_signed_int64(bits)) for node_id, bits in fingerprints_by_id.items()
    ]
    fingerprints_df = create_local_dataframe(spark, rows, "id long, fingerprint long")
    edges = hamming_tiles.find_hamming_edges(
        fingerprints_df, radius, tile_size
    ).collect()
    assert label_components_by_min_node(
        fingerprints_by_id, edges
    ) == reference_components(fingerprints_by_id, radius)


def test_section_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(hamming_tiles, "SECTION_SIZE", 100)
    for count in (3200, 3200 * 16):
        fingerprints_df = spark.range(count).selectExpr(
            "id", "xxhash64(id) AS fingerprint"
        )
        sizes = dict(
            hamming_tiles._assign_blocking_keys(fingerprints_df, 4)
            .groupBy("section")
            .count()
            .collect()
        )
        assert sum(sizes.values()) == 5 * count
        assert max(sizes.values()) < 150


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    fingerprints = [
        to_signed_int64(1 << i | 1 << j) for i, j in combinations(range(64), 2)
    ]
    fingerprints_df = create_local_dataframe(
        spark, enumerate(fingerprints), "id long, fingerprint long"
    )
    edges = hamming_tiles.find_hamming_edges(fingerprints_df, 4).collect()
    assert len(edges) < 2 * len(fingerprints)
    assert set(
        label_components_by_min_node(range(len(fingerprints)), edges).values()
    ) == {0}


def test_deduplicates_edge_case_repeated_and_edited_texts(spark):
    original = generate_text(Random(4), 900)
    variants = [
        original.upper(),
        original + " more",
        "new " + original,
        generate_text(Random(5), 900),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, original, *variants], start=-2))
    docs_df = make_dataframe(spark, [*texts.items(), (6, original), (None, original)])
    components_df = simhash_components(docs_df, shingle_words=4, max_distance=4)

    fingerprints = {
        doc_id: reference_fingerprint(text, 4) for doc_id, text in texts.items()
    }
    component_ids = reference_components(fingerprints, 4)
    assert sorted(components_df.collect()) == [
        (n, to_signed_int64(fingerprints[n]), component_ids[n]) for n in texts
    ]
    deduplicated_df = drop_near_duplicates(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -2,
        1,
        2,
        3,
        4,
        5,
        6,
        10,
    ]


def test_near_duplicates_report_matches_brute_force_on_sample(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"], 4) for row in docs
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_components(fingerprints, 4).items()
    ]
    assert sorted(reports.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
