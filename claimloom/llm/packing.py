"""Packing document pieces into training sequences with little padding.

Spark computes a small histogram of piece lengths, and a cutting-stock solver turns it into packing
patterns. Pieces are then assigned to each pattern's sequences by rank, so each task processes only
its own range of pieces and the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.cutting_stock import (
    histogram_to_arrays,
    solve_cutting_stock,
    plan_width_splits,
)
from claimloom.llm.tokens import ID_BYTES
from claimloom.operators.ordering import with_row_index
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import create_local_dataframe

# The solver groups pieces by width: the length rounded up to this many significant bits. Rounding
# adds under 1% to any piece and gives 640 distinct widths for sequences of 2,048 tokens.
WIDTH_BITS = 8

_SLOTS_SCHEMA = (
    "width long, first_rank long, end_rank long, first_sequence long, sequences long"
)


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int,
    *,
    max_padding: float | None = None,
    slim: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal width are ranked by hash. Duplicate pieces are all packed, into different
    sequences where the patterns allow. Empty input produces empty output.

    Args:
        pieces: rows with ``doc_id``, ``start`` and ``length``, e.g. from
            ``tokens.tokenize_into_pieces``. Other columns are preserved, but existing
            ``sequence_id`` and ``offset`` columns are replaced.
        sequence_length: maximum number of tokens per sequence.
        max_padding: if packing whole pieces would exceed this padding fraction, pieces with lengths
            that pack poorly are split further. This requires their ``ids`` and recomputes
            ``pieces``.
        slim: transform applied to the final pieces before they are materialized and shuffled, e.g.
            to replace their ids with a checksum.

    Raises:
        ValueError: if a length is not between 1 and ``sequence_length``, inclusive.
    """
    materialized, histogram = _materialize_with_width_histogram(
        slim(pieces), sequence_length
    )
    if max_padding and (
        splits := plan_width_splits(histogram, sequence_length, max_padding)
    ):
        materialized, histogram = _materialize_with_width_histogram(
            slim(_split_pieces(pieces, splits, sequence_length)), sequence_length
        )
    slots = create_local_dataframe(
        pieces.sparkSession, _allocate_slots(histogram, sequence_length), _SLOTS_SCHEMA
    )

    piece_hash = F.xxhash64("piece.doc_id", "piece.start").alias("draw")
    sort_keys = ["width", "draw", "length", "number"]
    ranked = with_row_index(
        materialized.select("number", "width", "piece.length", piece_hash),
        sort_keys,
        "rank",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    assignments = (
        ranked.join(F.broadcast(slots), "width")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return materialized.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into training sequences.

    Each sequence is padded to ``sequence_length`` unless its unpadded length is a power of two.

    Returns:
        ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding), and ``pieces``: the ``offset``,
        ``doc_id`` and ``start`` of each piece, from which an attention mask can be derived.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.call_function(
            "rpad", ids, (padded_length * ID_BYTES).cast("int"), padding
        ).alias("ids"),
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _width(length: Column, sequence_length: int) -> Column:
    """Round ``length`` up to its packing width, or return null if it is out of range."""
    excess_bits = F.greatest(F.length(F.bin(length)) - WIDTH_BITS, F.lit(0))
    step = F.pow(2, excess_bits).cast("long")
    width = F.least(F.ceil(length / step) * step, F.lit(sequence_length))
    return F.when(length.between(1, sequence_length), width).alias("width")


def _materialize_with_width_histogram(
    pieces: DataFrame, sequence_length: int
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize each ``piece`` with a unique ``number`` and its ``width``, and count by width."""
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("number"),
            _width(F.col("length"), sequence_length),
            F.struct("*").alias("piece"),
        )
    )
    histogram = dict(materialized.groupBy("width").count().collect())
    if None in histogram:
        raise ValueError(
            f"the length of every piece must be from 1 to {sequence_length}"
        )
    return materialized, histogram


def _split_pieces(
    pieces: DataFrame, splits: dict[int, list[int]], sequence_length: int
) -> DataFrame:
    split_rows = [
        (width, offset, part_length)
        for width, part_lengths in splits.items()
        for offset, part_length in zip(
            accumulate(part_lengths, initial=0), part_lengths
        )
    ]
    # Safe to broadcast: the size is bounded by the number of widths and the sequence length.
    split_lookup = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, split_rows, "width long, skip int, part int"
        )
    )
    pieces_with_width = pieces.select(
        _width(F.col("length"), sequence_length), F.struct("*").alias("piece")
    )
    parts = pieces_with_width.join(split_lookup, "width", "left").fillna(
        {"skip": 0, "part": sequence_length}
    )
    piece = (
        F.col("piece")
        .withField("start", F.expr("piece.start + skip"))
        .withField("length", F.expr("least(part, piece.length - skip)"))
        .withField(
            "ids",
            F.expr(f"substr(piece.ids, skip * {ID_BYTES} + 1, part * {ID_BYTES})"),
        )
    )
    return (
        parts.filter("skip < piece.length")
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def _allocate_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return the range of piece ranks assigned to each pattern's sequences, per width.

    There are roughly as many patterns as widths, and bin capacity bounds the widths per pattern.
    """
    widths, demand = histogram_to_arrays(histogram)
    next_ranks = np.cumsum(demand) - demand
    next_sequence = 0
    slots = []
    for pattern, n_sequences in solve_cutting_stock(widths, demand, capacity):
        for index in np.flatnonzero(pattern):
            first_rank = next_ranks[index]
            next_ranks[index] += pattern[index] * n_sequences
            slots.append(
                (
                    widths[index],
                    first_rank,
                    next_ranks[index],
                    next_sequence,
                    n_sequences,
                )
            )
        next_sequence += n_sequences
    return slots
