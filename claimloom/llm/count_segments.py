"""Binary encodings for counts of 64-bit keys: exact, or quantised in a log-frequency Bloom filter.

A table is range-partitioned by key into segments, each built by one task. The filter follows Talbot
and Osborne, "Smoothed Bloom filter language models" (2007): a key whose count reaches level j is
inserted j times, once per level, and a lookup probes successive levels until the first miss.
A key's level is never underestimated and rarely overestimated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.words import hash_pairs

# Together, these give a false positive rate of just under 1% per membership test.
BITS_PER_INSERTION = 10
BLOOM_HASH_COUNT = 5

# Level lower bounds grow by a factor of 1.5: 1, 2, 3, 4, 6, 8, 12 and so on.
_LEVEL_STARTS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
_LEVEL_MIDPOINTS = np.concatenate(
    [[0], (_LEVEL_STARTS[:-1] + _LEVEL_STARTS[1:] - 1) / 2]
)

_EXACT_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("count", "<u8")])


class Segments(NamedTuple):
    """A table's concatenated segments and the byte offsets of their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def single(cls, payload: bytes) -> Segments:
        """Wrap a single segment. Lookups of its keys give the same results as the full table."""
        return cls(np.frombuffer(payload, np.uint8), np.array([0, len(payload)]))


def get_segment_indices(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Return each key's segment index, using equal-width key ranges."""
    return ((keys >> 32) * num_segments >> 32).astype(np.int64)


def split_by_segment(
    keys: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct segment indices of ascending keys and their offsets into ``keys``."""
    segment_indices, starts = np.unique(
        get_segment_indices(keys, num_segments), return_index=True
    )
    return segment_indices, np.append(starts, len(keys))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets into a binary value that Spark needn't parse."""
    byte_offsets = ((offsets - offsets[0]) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values[offsets[0] : offsets[-1]]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(binary_array: pa.Array, dtype: type = np.uint64) -> np.ndarray:
    """Unpack the output of :func:`to_binary_array` into one flat array."""
    list_array = pa.ListArray.from_arrays([0, len(binary_array)], binary_array)
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", binary_array.type))[0].as_buffer(),
        dtype,
    )


def group_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each ``shard`` with its batch slices. The input must be sorted by ``shard``."""

    def iter_shard_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return groupby(iter_shard_slices(), lambda rows: rows["shard"][0].as_py())


def pack_exact(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize distinct, ascending keys and their exact counts into a segment."""
    return np.rec.fromarrays([keys, counts], dtype=_EXACT_ENTRY_DTYPE).tobytes()


def read_exact(table: Segments, keys: np.ndarray) -> np.ndarray:
    """Return each key's count from :func:`pack_exact` segments, or 0 if it is absent."""
    entries = table.data.view(_EXACT_ENTRY_DTYPE)
    if not len(entries):
        return np.zeros(len(keys))
    candidates = entries[
        np.searchsorted(entries["key"], keys).clip(max=len(entries) - 1)
    ]
    return np.where(candidates["key"] == keys, candidates["count"], 0.0)


def pack_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a log-frequency Bloom filter segment sized for the given distinct keys."""
    levels = np.searchsorted(_LEVEL_STARTS, counts.astype(np.int64), "right")
    bits = np.zeros((int(levels.sum()) * BITS_PER_INSERTION // 1024 + 1) * 1024, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_filter(table: Segments, keys: np.ndarray) -> np.ndarray:
    """Return each key's level midpoint from :func:`pack_filter` segments, or 0 if it is absent."""
    segment_indices = get_segment_indices(keys, len(table.offsets) - 1)
    starts = table.offsets[segment_indices]
    num_bits = (8 * np.diff(table.offsets)).astype(np.uint64)[segment_indices]
    counts = np.zeros(len(keys))
    active_indices = np.flatnonzero(num_bits)
    for level in range(1, len(_LEVEL_MIDPOINTS)):
        if not len(active_indices):
            break
        is_member = np.ones(len(active_indices), np.uint8)
        first_byte = starts[active_indices]
        for positions in _bit_positions(
            keys[active_indices], level, num_bits[active_indices]
        ):
            bit_offsets = (positions & 7).astype(np.uint8)
            is_member &= table.data[first_byte + (positions >> 3)] >> bit_offsets
        active_indices = active_indices[is_member.view(bool)]
        counts[active_indices] = _LEVEL_MIDPOINTS[level]
    return counts


def _bit_positions(
    keys: np.ndarray, level: int, num_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield each key's bit positions within its segment for one level, using double hashing."""
    hashes = hash_pairs(keys, level)
    step = (hashes << 32) | (hashes >> 32)
    for _ in range(BLOOM_HASH_COUNT):
        yield ((hashes >> 32) * num_bits >> 32).view(np.int64)
        hashes += step
