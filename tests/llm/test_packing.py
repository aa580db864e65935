"""Test the cutting-stock solver against known optima and verify that packing is lossless."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import recipe, reports, tokens
from claimloom.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from claimloom.llm.packing import assemble_sequences, pack_pieces
from claimloom.llm.tokens import Vocabulary, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    read_sample_rows,
)

SEGMENTS_SCHEMA = "doc_id long, start long, length long"


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.read())
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def test_solver_finds_optimum_for_textbook_cutting_stock_problem():
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(widths, demand, 100)[1].sum() == pytest.approx(452.25)
    assert sum(bins for _, bins in solve_cutting_stock(widths, demand, 100)) == 453


def test_solver_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins.
    widths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert sum(bins for _, bins in solve_cutting_stock(widths, demand, 100)) == 9000


@pytest.mark.parametrize("most", [1, 5, 10**3, 10**10])
def test_cutting_plan_satisfies_demand_exactly(most):
    rng = np.random.default_rng(most)
    widths = np.unique(rng.integers(1, 129, 90))
    demand = rng.integers(1, most + 1, len(widths))
    plan = solve_cutting_stock(widths, demand, 128)
    assert np.array_equal(sum(pattern * bins for pattern, bins in plan), demand)
    assert all(0 < pattern @ widths <= 128 and bins > 0 for pattern, bins in plan)
    assert (
        sum(bins for _, bins in plan)
        <= solve_relaxation(widths, demand, 128)[1].sum() + 3
    )


@pytest.mark.parametrize(
    "vocabulary", [recipe.VOCABULARY, Vocabulary("byte_bpe_50k.json", 50256)]
)
def test_packed_sequences_round_trip_all_token_ids(spark, vocabulary):
    rng = Random(10)
    max_length = 601
    pad_id = 2**32 - 1
    edge_case_text = "IT'S 's e ́ é ΟΔΟΣ 12,5   <|endoftext|>x \x85"
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        *(generate_text(rng, rng.randrange(150)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (20, texts[20])]
    pieces = tokenize_into_pieces(
        make_dataframe(spark, [*rows, (None, "no id")]), vocabulary, max_length
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, max_length), max_length, pad_id
    ).collect()

    actual_pieces = Counter()
    for sequence in sequences:
        token_ids, length = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.n_tokens,
        )
        assert token_ids[length:] == [pad_id] * (
            0 if length.bit_count() == 1 else max_length - length
        )
        end_offsets = [*(piece.offset for piece in sequence.pieces[1:]), length]
        for piece, end in zip(sequence.pieces, end_offsets):
            actual_pieces[
                piece.doc_id, piece.start, *token_ids[piece.offset : end]
            ] += 1
    token_ids = reference_token_ids(vocabulary, texts)
    assert actual_pieces == Counter(
        (doc_id, start, *token_ids[doc_id][start : start + max_length])
        for doc_id, _ in rows
        for start in range(0, len(token_ids[doc_id]), max_length)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_packing_is_independent_of_partitioning(spark):
    pieces = make_dataframe(
        spark, [(i, 0, 1 + i * i % 64) for i in range(300)], SEGMENTS_SCHEMA
    )
    first_df, second_df = (
        pack_pieces(df, 64) for df in (pieces, pieces.repartition(3))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


@pytest.mark.parametrize("length", [None, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(make_dataframe(spark, [(1, 0, length)], SEGMENTS_SCHEMA), 64)


@pytest.mark.parametrize(
    "texts",
    [None, ["one two three " * 367] * 400, ["", "a", "a b"] * 3072],
    ids=["the sample", "one awkward length", "tiny texts"],
)
def test_packs_entire_corpus_with_low_padding_overhead(
    spark, sample_dir, tmp_path, texts
):
    if texts:
        make_dataframe(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
    input_dir = str(tmp_path) if texts else sample_dir
    docs = read_sample_rows(input_dir, "documents")
    encoded = reference_token_ids(recipe.VOCABULARY, (row["text"] for row in docs))
    token_ids_by_doc = {
        row["doc_id"]: np.array(ids, "<u4") for row, ids in zip(docs, encoded)
    }
    pieces = reports.packed_pieces(spark, input_dir).collect()
    sequence_lengths = Counter()
    doc_offsets = Counter()
    for piece in sorted(pieces):
        assert piece.start == doc_offsets[piece.doc_id]
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(map(len, encoded))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )


@pytest.mark.parametrize("items", [300, 1000])
def test_solver_is_stable_with_many_low_demand_widths(items):
    lengths = np.random.default_rng(items).lognormal(5, 1, items).astype(int) % 512 + 1
    widths, demand = np.unique(lengths, return_counts=True)
    patterns, pattern_counts = solve_relaxation(widths, demand, 512)
    assert pattern_counts @ patterns == pytest.approx(demand, abs=0.1)
    assert pattern_counts.sum() == pytest.approx(lengths.sum() / 512, rel=0.005)


def test_per_word_encoding_matches_full_text_encoding_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 500)
    encoder = tokens._Encoder(recipe.VOCABULARY.read())
    alphabet = st.sampled_from("aB's1 \n.\u0301\u0323\u1100\u1161") | st.characters(
        codec="utf-8"
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(st.text(alphabet), min_size=1))
    def assert_encodings_match(texts):
        assert encoder.by_word(pa.array(texts)) == encoder.whole(pa.array(texts))

    assert_encodings_match()
