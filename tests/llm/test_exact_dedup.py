"""Test the Patricia trie against a dictionary and exact deduplication against brute force."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.corpus import ascii_lower
from claimloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from claimloom.llm.patricia import DuplicateGroup, PatriciaTrie
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, lower


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.text("ab\0", min_size=1, max_size=6), st.integers())))
def test_trie_matches_reference_dictionary(entries):
    trie = PatriciaTrie()
    for text, doc_id in entries:
        trie.insert(text.encode(), doc_id, 1, doc_id % 3)
    spilled = dict(
        entry for subtree in list(trie.subtree_bytes) for entry in trie.spill(subtree)
    )

    ids_by_text = {
        text: [doc_id for other, doc_id in entries if other == text]
        for text, _ in entries
    }
    assert spilled == {
        text.encode(): DuplicateGroup(
            min(doc_ids), len(doc_ids), {doc_id % 3 for doc_id in doc_ids}
        )
        for text, doc_ids in ids_by_text.items()
    }
    assert not trie.subtree_bytes


def test_trie_stores_common_prefix_once():
    trie = PatriciaTrie()
    for doc_id in range(20):
        trie.insert(b"x" * 100_000 + str(doc_id).encode(), doc_id, 1, 0)
    assert trie.subtree_bytes.total() < 150_000


@pytest.mark.parametrize(("keep", "trie_bytes"), [("smallest", 2**25), ("largest", 0)])
def test_duplicate_groups_match_brute_force_with_and_without_spills(
    spark, keep, trie_bytes
):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *["Hot", "hot"] * 100,
    ]
    texts += ["".join(rng.choices("aB", k=rng.randrange(9))) for _ in range(300)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (2**63 - 1, "hot"), (-(2**63), "hot"), *[(7, "own")] * 3]
    docs = make_dataframe(spark, [*rows, (None, "hot")])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        result_df = find_exact_duplicates(
            docs, normalise=ascii_lower, keep=keep, trie_bytes=trie_bytes
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    ids_by_text = {}
    select_keep_id = {"smallest": min, "largest": max}[keep]
    for doc_id, text in rows:
        ids_by_text.setdefault(lower(text), []).append(doc_id)
    assert sorted(result_df.collect()) == sorted(
        (doc_id, select_keep_id(doc_ids), len(doc_ids), sha256(text.encode()).digest())
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs, find_exact_duplicates(docs))
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "a"),
        (3, "A"),
        (4, None),
    ]
