"""Near-duplicate detection that groups documents by the Hamming distance of their SimHashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import select_document_texts, filter_documents_by_id
from claimloom.llm.hamming_tiles import TILE_SIZE, find_hamming_edges
from claimloom.llm.words import (
    Words,
    hash_strings,
    lengths_to_offsets,
    split_words,
    text_chunks,
)
from claimloom.operators.components import component_roots
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 2**18
# Lookup table from byte value to per-bit votes: +1 if the bit is set, -1 otherwise.
_BIT_VOTES_BY_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)


def simhash_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each ``doc_id``, as a long.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's shingles. A shingle
    is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text
    forms a single shingle, and a text with no words has fingerprint 0. Rows with the same id are
    deduplicated by taking the minimum fingerprint.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    rows = select_document_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )
    return rows.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int,
    max_distance: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's minimum id).

    Two documents share an edge if their :func:`simhash_fingerprints` differ in at most
    ``max_distance`` bits, and every edge is found. Fingerprints are deduplicated first, so
    duplicates add no search cost. All texts with no words belong to the same component.

    Rows with a null id are dropped, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words))
    grouped = fingerprints.groupBy("fingerprint")
    nodes = materialize(
        grouped.agg(F.min("doc_id").alias("id"), F.count("*").alias("members"))
    )
    edges = find_hamming_edges(nodes.drop("members"), max_distance, tile_size)
    roots = component_roots(edges, "id", "other_id").withColumnRenamed("node", "id")
    duplicates = nodes.join(roots, "id", "left").filter(
        "members > 1 OR root IS NOT NULL"
    )
    lookup = materialize(
        duplicates.select("fingerprint", F.coalesce("root", "id").alias("leader"))
    )
    return lookup_join(
        fingerprints, lookup, ["fingerprint"], spread_by=["doc_id"]
    ).select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row per component, the document with the minimum id, preserving all columns."""
    return filter_documents_by_id(docs, components.filter("doc_id = component_id"))


def _fingerprint_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        fingerprints = _compute_fingerprints(chunk["text"], width)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "fingerprint": fingerprints})


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """Compute SimHashes, using a histogram of each hash byte to sum votes eight bits at a time."""
    bit_votes = np.zeros((len(texts), 8, 8))
    for shingles in _iter_shingle_batches(
        split_words(pc.ascii_lower(texts)), len(texts), width
    ):
        hashes = hash_strings(shingles.flat, SHINGLE_SEED).view(np.uint8).reshape(-1, 8)
        bin_offsets = shingles.owners * 256
        for byte_index in range(8):
            histogram = np.bincount(
                bin_offsets + hashes[:, byte_index], minlength=len(texts) * 256
            )
            bit_votes[:, byte_index] += histogram.reshape(-1, 256) @ _BIT_VOTES_BY_BYTE
    return np.packbits(bit_votes > 0).view(np.int64)


def _iter_shingle_batches(words: Words, n_texts: int, width: int) -> Iterator[Words]:
    """Yield all shingles of the texts in batches of bounded size."""
    space = pa.scalar(" ", words.flat.type)
    lengths = np.bincount(words.owners, minlength=n_texts)
    is_short = (lengths > 0) & (lengths < width)
    short_words = words.flat.filter(is_short[words.owners])
    short_texts = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths[is_short]), short_words
    )
    yield Words(pc.binary_join(short_texts, space), np.flatnonzero(is_short))

    n_windows = len(words.owners) - width + 1
    for start in range(0, n_windows, _SHINGLE_BATCH_SIZE):
        batch_size = min(_SHINGLE_BATCH_SIZE, n_windows - start)
        slices = (
            words.flat.slice(start + offset, batch_size) for offset in range(width)
        )
        text_indices = words.owners[start : start + batch_size]
        in_same_text = text_indices == words.owners[start + width - 1 :][:batch_size]
        yield Words(
            pc.binary_join_element_wise(*slices, space).filter(in_same_text),
            text_indices[in_same_text],
        )
