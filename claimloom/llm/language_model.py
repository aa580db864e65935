"""An n-gram language model whose counts lie in a log-frequency Bloom filter.

Tokens are the words of a text with A-Z in lower case, and then one end token, which is also the
history of a first word. Every n-gram of the corpus is counted; none is pruned. Words and n-grams
are known by 64-bit hashes.

Probabilities are smoothed by interpolated absolute discounting, down to the add-half unigram
model. The unigram counts are exact. The counts of longer n-grams, and how many different tokens
follow each history, are quantised and come from membership tests on the filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.corpus import identified_texts, store_and_free
from claimloom.llm.count_segments import (
    as_cells,
    by_shard,
    from_cells,
    pack_exact,
    pack_filter,
    read_exact,
    read_filter,
    split_by_segment,
)
from claimloom.llm.count_tables import (
    MAX_BROADCAST_BYTES,
    CountTables,
    Finish,
    deal_shards,
    map_with_counts,
)
from claimloom.llm.words import (
    hash_pairs,
    hash_words,
    offsets_of,
    release_idle_memory,
    split_words,
    text_chunks,
)

# Each table gets a segment per this much training text, which bounds the task that builds it.
TEXT_BYTES_PER_SEGMENT = 2**22
# A task adds up its partial counts whenever it has gathered this many more.
TALLY_ENTRIES = 2**20
_BATCHES_PER_TALLY = 32

_WORDS, _NGRAMS, _FOLLOWERS = range(3)
_END = 0

# A row is either a shard's tally of partial counts or its finished ``payload``.
_TALLY = ("keys", "histories", "counts")
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "size", "n_keys", "total"], pa.int64())
    | dict.fromkeys([*_TALLY, "payload"], pa.binary())
)
_SHARD_ROWS = from_arrow_schema(_SHARD_SCHEMA)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """The counts of a corpus's n-grams up to an ``order``, and its numbers of tokens."""

    order: int
    tables: CountTables
    train_tokens: int
    vocabulary_size: int


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens, two or more. Repeated rows count each time.

    Tasks add up their counts before the shuffle, which is by the hash of the whole n-gram, so
    neither a common n-gram nor a common history burdens one task.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = identified_texts(docs).select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = text_bytes // TEXT_BYTES_PER_SEGMENT + 1

    def build(tallies: DataFrame) -> DataFrame:
        shards = deal_shards(tallies.select("shard", *_TALLY)).sortWithinPartitions(
            "shard"
        )
        return store_and_free(
            shards.mapInArrow(partial(_build_shards, segments), _SHARD_ROWS)
        )

    counted = build(
        texts.mapInArrow(partial(_tally_texts, order, segments), _SHARD_ROWS)
    )
    followers = build(counted.where("size IS NULL"))
    rows = counted.where("size IS NOT NULL").unionByName(followers).drop(*_TALLY)
    tokens, words = (
        rows.where(F.col("shard") < segments).groupBy().sum("total", "n_keys").first()
    )
    tables = CountTables(rows, segments, [read_exact, read_filter, read_filter])
    return LanguageModel(order, tables, tokens or 0, words or 0)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    discount: float = 0.75,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score every row by itself. An empty text is its end token alone.

    A model that has seen no text gives every token the probability 1.
    Rows without an id are left out, a null text is empty, and long texts are read whole. Other
    columns have no effect, and a table without rows gives none.

    Args:
        docs: the documents.
        model: what :func:`train_language_model` returned.
        discount: how much of each n-gram's count goes to shorter histories; over 0, at most 1.
        max_broadcast_bytes: the largest model that is broadcast. A larger one is asked by shuffle.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10
        probability under the unigram model, ``base_score``, and under the whole one, ``score``.
    """
    if not 0 < discount <= 1:
        raise ValueError("discount must be over 0 and at most 1")
    mass = model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    ask = partial(_ask, model.order, mass, discount)
    return map_with_counts(
        identified_texts(docs), model.tables, ask, _SCORES, max_broadcast_bytes
    )


class _Tokens(NamedTuple):
    """The tokens of some texts: each one's text and place in it, and the n-grams that it ends."""

    owners: np.ndarray
    places: np.ndarray
    ngrams: np.ndarray

    def ends_ngram(self, length: int) -> np.ndarray:
        """Which tokens have enough before them, the start included, for an n-gram of a length."""
        return self.places >= length - 2


def _tokens(texts: pa.Array, order: int) -> _Tokens:
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts)) + 1
    ngrams = np.full((order, lengths.sum()), _END, np.uint64)
    ngrams[0, np.arange(len(words.owners)) + words.owners] = hash_words(words.flat)
    for length in range(2, order + 1):
        ngrams[length - 1] = hash_pairs(
            np.roll(ngrams[length - 2], 1) + length, ngrams[0]
        )
    owners = np.repeat(np.arange(len(texts)), lengths)
    return _Tokens(owners, np.arange(len(owners)) - offsets_of(lengths)[owners], ngrams)


def _tally(keys: np.ndarray, histories: np.ndarray | None = None) -> np.ndarray:
    """Three rows: the distinct keys in ascending order, the history of each, and its count."""
    histories = np.zeros_like(keys) if histories is None else histories
    return _add_up([np.stack([keys, histories, np.ones_like(keys)])]).copy()


def _add_up(tallies: list[np.ndarray]) -> np.ndarray:
    """One tally of several. The list is emptied, so that its memory is free for the result."""
    entries = np.concatenate(tallies, axis=1)
    tallies.clear()
    order = np.argsort(entries[0])
    for row in entries:
        row[:] = row[order]
    keys, _, counts = entries
    firsts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts[firsts] = np.add.reduceat(counts, firsts)
    for row in entries:
        row[: len(firsts)] = row[firsts]
    return entries[:, : len(firsts)]


def _shard_rows(**columns: Sequence) -> pa.RecordBatch:
    """A batch of ``_SHARD_SCHEMA`` in which the other columns are null."""
    nulls = {
        field.name: pa.nulls(len(columns["shard"]), field.type)
        for field in _SHARD_SCHEMA
    }
    return pa.record_batch(nulls | columns, schema=_SHARD_SCHEMA)


def _tally_rows(
    table: int, tally: np.ndarray, segments: int
) -> Iterator[pa.RecordBatch]:
    """A table's tally, cut into one row for each segment, in several small batches."""
    found, offsets = split_by_segment(tally[0], segments)
    step = len(found) // _BATCHES_PER_TALLY + 1
    for start in range(0, len(found), step):
        bounds = offsets[start : start + step + 1]
        cells = {name: as_cells(values, bounds) for name, values in zip(_TALLY, tally)}
        yield _shard_rows(shard=table * segments + found[start : start + step], **cells)


def _tally_texts(
    order: int, segments: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_idle_memory()
    pending = {_WORDS: [], _NGRAMS: []}
    for chunk in text_chunks(batches):
        tokens = _tokens(chunk["text"], order)
        pending[_WORDS].append(_tally(tokens.ngrams[0]))
        for length in range(2, order + 1):
            whole = tokens.ends_ngram(length)
            histories = np.roll(tokens.ngrams[length - 2], 1)
            pending[_NGRAMS].append(
                _tally(tokens.ngrams[length - 1][whole], histories[whole])
            )
        for table, tallies in pending.items():
            if sum(tally.shape[1] for tally in tallies) >= TALLY_ENTRIES:
                yield from _tally_rows(table, _add_up(tallies), segments)
    for table, tallies in pending.items():
        if tallies:
            yield from _tally_rows(table, _add_up(tallies), segments)


def _build_shards(
    segments: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each shard's payload, from tallies sorted by shard. N-grams also tally their histories."""
    for shard, slices in by_shard(batches):
        tallies, gathered = [], 0
        for rows in slices:
            tallies.append(np.stack([from_cells(rows[name]) for name in _TALLY]))
            gathered += tallies[-1].shape[1]
            if gathered >= TALLY_ENTRIES:
                tallies, gathered = [_add_up(tallies)], 0
        keys, histories, counts = _add_up(tallies)
        payload = (pack_exact if shard // segments == _WORDS else pack_filter)(
            keys, counts
        )
        totals = {
            "size": [len(payload)],
            "n_keys": [len(keys)],
            "total": [int(counts.sum())],
        }
        yield _shard_rows(shard=[shard], payload=[payload], **totals)
        if shard // segments == _NGRAMS:
            yield from _tally_rows(_FOLLOWERS, _tally(histories), segments)


def _ask(
    order: int, mass: float, discount: float, chunk: pa.RecordBatch
) -> tuple[Sequence[np.ndarray], Finish]:
    tokens = _tokens(chunk["text"], order)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.flatnonzero(tokens.places == 0))

    def finish(counts: Sequence[np.ndarray]) -> pa.RecordBatch:
        unigram = (counts[_WORDS] + 0.5) / mass
        scores = {
            "n_tokens": np.bincount(tokens.owners),
            "n_known": per_text(counts[_WORDS] > 0),
            "base_score": per_text(np.log10(unigram)),
            "score": per_text(np.log10(_smoothed(tokens, counts, unigram, discount))),
        }
        return pa.record_batch({"doc_id": chunk["doc_id"]} | scores)

    return [
        tokens.ngrams[0],
        tokens.ngrams[1:].ravel(),
        tokens.ngrams[:-1].ravel(),
    ], finish


def _smoothed(
    tokens: _Tokens, counts: Sequence[np.ndarray], chance: np.ndarray, discount: float
) -> np.ndarray:
    """Each token's probability, refined from its unigram ``chance`` by ever longer histories.

    An n-gram is no more frequent than its history or its tail, which corrects many of the filter's
    false positives.
    """
    shorter = counts[_WORDS]
    ngrams, followers = (
        counts[table].reshape(-1, len(chance)) for table in (_NGRAMS, _FOLLOWERS)
    )
    for length, (count, kinds) in enumerate(zip(ngrams, followers), start=2):
        history = np.roll(shorter, 1) * tokens.ends_ngram(length)
        count = np.minimum(count, np.minimum(history, shorter))
        kinds = np.roll(kinds, 1).clip(1, history.clip(min=1))
        mass = (count - discount).clip(min=0) + discount * kinds * chance
        chance = np.divide(mass, history, out=chance.copy(), where=history > 0).clip(
            max=1
        )
        shorter = count
    return chance
