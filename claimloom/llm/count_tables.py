"""Materialized count tables and distributed count lookups for chunks of text.

Tables within the size limit are broadcast, and the texts are read once without a shuffle. Larger
tables stay distributed: each chunk of texts (a ``run``) sends its distinct keys to their segments
and receives the counts. Lookups are split into a few passes, so only one pass's shuffle data is on
disk at a time. Both strategies return the same counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.llm.corpus import materialize_with_shuffle_cleanup
from claimloom.llm.count_segments import (
    Segments,
    to_binary_array,
    group_batches_by_shard,
    from_binary_array,
    split_by_segment,
)
from claimloom.llm.words import lengths_to_offsets, release_idle_memory, text_chunks
from claimloom.operators.joins import union_all
from claimloom.session import get_shuffle_partitions
from claimloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = 192 * 2**20
_OFFSET_BYTES = 8
# Each pass rescans the tables. The number of passes is fixed, so the total work stays linear.
LOOKUP_PASSES = 4

# Looks up the counts of keys in a table.
CountReader = Callable[[Segments, np.ndarray], np.ndarray]
# Builds result rows from the counts looked up in each table.
ResultBuilder = Callable[[Sequence[np.ndarray]], pa.RecordBatch]
# Returns a chunk's lookup keys for each table, and a callback that consumes their counts.
LookupPlanner = Callable[[pa.RecordBatch], tuple[Sequence[np.ndarray], ResultBuilder]]


@dataclass(frozen=True)
class CountTables:
    """A set of count tables, each partitioned into the same number of segments.

    Attributes:
        rows: a materialized DataFrame with the ``payload`` and ``size`` of each non-empty segment.
            Its ``shard`` is ``table_index * segments + segment_index``.
        segments: the number of segments per table.
        readers: the lookup function for each table.
    """

    rows: DataFrame
    segments: int
    readers: Sequence[CountReader]


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Assign ``shard`` values to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )


def map_with_counts(
    texts: DataFrame,
    tables: CountTables,
    ask: LookupPlanner,
    schema: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Map chunks of ``text`` rows to rows of ``schema``, using the counts that ``ask`` requests."""
    payload_bytes = tables.rows.agg(F.sum("size")).first()[0] or 0
    total_bytes = payload_bytes + _OFFSET_BYTES * len(tables.readers) * tables.segments
    strategy = (
        _map_with_broadcast if total_bytes <= max_broadcast_bytes else _map_with_shuffle
    )
    return strategy(texts, tables, ask, schema)


def _map_with_broadcast(
    texts: DataFrame, tables: CountTables, ask: LookupPlanner, schema: str
) -> DataFrame:
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        _collect_segments(tables)
    )
    readers = tables.readers

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_idle_memory()
        local_tables = [Segments(*table) for table in broadcast_tables.value]
        for chunk in text_chunks(batches):
            keys_by_table, build_result = ask(chunk)
            counts = []
            for reader, table, keys in zip(readers, local_tables, keys_by_table):
                unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
                counts.append(reader(table, unique_keys)[inverse_indices])
            yield build_result(counts)

    return texts.mapInArrow(look_up_counts, schema)


def _collect_segments(tables: CountTables) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each table's :class:`Segments` fields, filling them in place to avoid a copy."""
    sizes = np.zeros((len(tables.readers), tables.segments), np.int64)
    for shard, size in tables.rows.select("shard", "size").collect():
        sizes[divmod(shard, tables.segments)] = size
    buffers = [
        (np.empty(segment_sizes.sum(), np.uint8), lengths_to_offsets(segment_sizes))
        for segment_sizes in sizes
    ]
    for shard, payload in tables.rows.select("shard", "payload").toLocalIterator():
        table_index, segment_index = divmod(shard, tables.segments)
        data, offsets = buffers[table_index]
        data[offsets[segment_index] : offsets[segment_index + 1]] = np.frombuffer(
            payload, np.uint8
        )
    return buffers


def _map_with_shuffle(
    texts: DataFrame, tables: CountTables, ask: LookupPlanner, schema: str
) -> DataFrame:
    num_segments = tables.segments
    readers = tables.readers
    text_schema = to_arrow_schema(texts.schema)

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                {"texts": [chunk.cast(text_schema).serialize().to_pybytes()]}
            )

    def plan_lookups(
        serialized_chunk: pa.BinaryScalar,
    ) -> tuple[Sequence[np.ndarray], ResultBuilder]:
        return ask(pa.ipc.read_record_batch(serialized_chunk.as_py(), text_schema))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, serialized_chunk in zip(batch["run"], batch["texts"]):
                for table_index, keys in enumerate(plan_lookups(serialized_chunk)[0]):
                    unique_keys, _ = np.unique(keys, return_counts=True)
                    segment_indices, offsets = split_by_segment(
                        unique_keys, num_segments
                    )
                    packed_keys = to_binary_array(unique_keys, offsets)
                    columns = [
                        table_index * num_segments + segment_indices,
                        pa.repeat(chunk_id, len(segment_indices)),
                        packed_keys,
                    ]
                    yield pa.record_batch(columns, ["shard", "run", "keys"])

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, slices in group_batches_by_shard(batches):
            reader = readers[shard // num_segments]
            segment = None
            for rows in slices:
                segment = segment or Segments.single(rows["payload"][0].as_py() or b"")
                requests = rows.filter(rows["run"].is_valid())
                keys = from_binary_array(requests["keys"])
                offsets = (
                    lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy())
                    // keys.itemsize
                )
                counts = to_binary_array(reader(segment, keys), offsets)
                yield requests.select(["shard", "run"]).append_column("counts", counts)

    def build_chunk_result(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys_by_table, build_result = plan_lookups(chunk["texts"][0])
        remaining_counts = from_binary_array(
            responses.sort_by("shard")["counts"].combine_chunks(), np.float64
        )
        counts = []
        for keys in keys_by_table:
            unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
            counts.append(remaining_counts[inverse_indices])
            remaining_counts = remaining_counts[len(unique_keys) :]
        return pa.Table.from_batches([build_result(counts)])

    def run_lookup_pass(pass_chunks: DataFrame) -> DataFrame:
        requests = pass_chunks.mapInArrow(
            build_requests, "shard long, run long, keys binary"
        )
        payloads = tables.rows.select("shard", "payload")
        responses = (
            repartition_by_shard(
                requests.unionByName(payloads, allowMissingColumns=True)
            )
            .sortWithinPartitions("shard", F.asc_nulls_first("run"))
            .mapInArrow(look_up_counts, "shard long, run long, counts binary")
        )
        cogrouped = pass_chunks.groupBy("run").cogroup(responses.groupBy("run"))
        return materialize_with_shuffle_cleanup(
            cogrouped.applyInArrow(build_chunk_result, schema)
        )

    serialized_chunks = texts.mapInArrow(serialize_chunks, "texts binary")
    chunks = materialize(
        serialized_chunks.withColumn("run", F.monotonically_increasing_id())
    )
    assigned_pass = F.pmod(F.xxhash64("run"), F.lit(LOOKUP_PASSES))
    return union_all(
        run_lookup_pass(chunks.where(assigned_pass == pass_index))
        for pass_index in range(LOOKUP_PASSES)
    )
