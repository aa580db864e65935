"""Vectorized tokenization and hashing of Arrow batches, for use inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Chunk size limits, which bound a task's memory use regardless of Spark's batch size.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**12


class Words(NamedTuple):
    """Words from several texts in order (``flat``), with each word's text index (``owners``)."""

    flat: pa.Array
    owners: np.ndarray


def chunk_bounds(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices for size-limited chunks of whole texts. An oversized text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying :func:`chunk_bounds` to their ``text`` column."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def release_idle_memory() -> None:
    """Release memory left over from a worker's earlier tasks, ahead of a large allocation."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return flatten_non_empty_words(pc.ascii_split_whitespace(texts))


def flatten_non_empty_words(word_lists: pa.ListArray) -> Words:
    """Flatten lists of strings, dropping empty strings."""
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return Words(
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Like :func:`hash_strings`, but hash each distinct string once. Suits repetitive input."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values bijectively, using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix_bits(first * 0x9E3779B97F4A7C15 + second)
