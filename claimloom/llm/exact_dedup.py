"""Exact deduplication by inserting full texts into Patricia tries.

Texts are partitioned by length and content hash. Each partition inserts their bytes into a trie
whose terminal nodes hold the canonical (smallest) id. Tries are built on both sides of a single
shuffle, and bound their memory use by spilling subtrees:

- Map tasks deduplicate locally first, so each emits a text only a few times, even one that makes up
  a third of the corpus. When the trie is full, its largest subtree is spilled to the shuffle.
- Reduce tasks receive texts sorted by subtree. Pending subtrees stay in Spark's sort files, and
  completed ones are flushed to the output.

Each trie key is prefixed with one byte of the text's hash. This gives 256 subtrees of roughly equal
size, even if all texts share a prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import select_document_texts, filter_documents_by_id
from claimloom.llm.patricia import PatriciaTrie
from claimloom.llm.words import text_chunks
from claimloom.sources.scratch import materialize

MAX_TRIE_BYTES = 32 * 2**20

# A row is one document or, if ``copies`` is set, a duplicate group seen in partition ``origin``.
_SPARK_SCHEMA = "id long, origin int, digest binary, copies long, key binary"
_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "origin": pa.int32(),
        "digest": pa.binary(),
        "copies": pa.int64(),
        "key": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Map each row to the canonical document among those with identical text.

    Every occurrence of a repeated row counts toward the group size and gets the same result.
    Rows with a null id are dropped, null text is treated as empty, and text is never truncated.
    Other columns are ignored, and empty input produces empty output.

    Args:
        docs: the input documents.
        normalise: an optional transformation applied to the texts before comparison.
        keep: which id to keep from each duplicate group.
        trie_bytes: the maximum size of a map task's trie, in bytes.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, and ``digest``: the SHA-256 of the compared text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def apply_keep_order(col_name: str) -> Column:
        # Bitwise NOT reverses the id order, can't overflow, and is its own inverse.
        return F.bitwise_not(col_name) if keep == "largest" else F.col(col_name)

    texts = select_document_texts(docs).select(
        apply_keep_order("doc_id").alias("id"),
        F.spark_partition_id().alias("origin"),
        (normalise(F.col("text")) if normalise else F.col("text"))
        .cast("binary")
        .alias("text"),
    )
    content_hash = F.xxhash64(F.length("key"), "digest")
    document_hash = F.xxhash64("id", "origin")
    rows = materialize(
        texts.mapInArrow(
            partial(_deduplicate_within_partition, trie_bytes), _SPARK_SCHEMA
        )
        .repartition(
            F.when(F.col("copies").isNull(), document_hash).otherwise(content_hash)
        )
        .sortWithinPartitions(F.substring("key", 1, 1).asc_nulls_first())
        .mapInArrow(_assign_canonical_ids, _SPARK_SCHEMA)
        .drop("key")
    )
    members = rows.filter("copies IS NULL").select(
        apply_keep_order("id").alias("doc_id"), "origin", "digest"
    )
    groups = rows.filter("copies IS NOT NULL").select(
        apply_keep_order("id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        "origin",
        "digest",
    )
    # ``origin`` salts the join key, so a large group is spread as evenly as it was in the input.
    joined = members.join(groups, ["digest", "origin"])
    return joined.select("doc_id", "keep_id", "group_size", "digest")


def drop_exact_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`find_exact_duplicates`."""
    return filter_documents_by_id(docs, duplicates.filter("doc_id = keep_id"))


def _deduplicate_within_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row without text per document, and a row with text per spilled trie entry."""
    trie = PatriciaTrie()
    for chunk in text_chunks(batches):
        members = []
        for doc_id, origin, text in zip(*chunk.to_pydict().values()):
            digest = sha256(text).digest()
            trie.insert(digest[:1] + text, doc_id, 1, origin)
            members.append({"id": doc_id, "origin": origin, "digest": digest})
        yield pa.RecordBatch.from_pylist(members, _ARROW_SCHEMA)
        while trie.subtree_bytes.total() > limit:
            [(largest_subtree, _)] = trie.subtree_bytes.most_common(1)
            yield _spill(trie, [largest_subtree], with_keys=True)
    for subtree in list(trie.subtree_bytes):
        yield _spill(trie, [subtree], with_keys=True)


def _assign_canonical_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass document rows through, and emit each group's canonical id and size once per origin."""
    trie = PatriciaTrie()
    for batch in batches:
        num_documents = batch["key"].null_count
        yield batch[:num_documents].cast(_ARROW_SCHEMA)
        groups = batch[num_documents:]
        group_columns = groups.select(["id", "copies", "origin"]).to_pydict().values()
        for key, smallest_id, copies, origin in zip(groups["key"], *group_columns):
            trie.insert(key.as_py(), smallest_id, copies, origin)
        yield _spill(trie, sorted(trie.subtree_bytes)[:-1], with_keys=False)
    yield _spill(trie, list(trie.subtree_bytes), with_keys=False)


def _spill(
    trie: PatriciaTrie, subtrees: Iterable[int], *, with_keys: bool
) -> pa.RecordBatch:
    rows = []
    for subtree in subtrees:
        for key, group in trie.spill(subtree):
            group_row = {
                "id": group.smallest_id,
                "digest": sha256(memoryview(key)[1:]).digest(),
                "copies": group.copies,
                "key": key if with_keys else None,
            }
            rows.extend(group_row | {"origin": origin} for origin in group.origins)
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
