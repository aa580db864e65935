"""Run a streaming query against a table store with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.staging import combine_claims
from claimloom.session import session_settings
from claimloom.sources.schemas import CLAIM_TABLES, CLAIM_TYPES
from claimloom.sources.scratch import short_lived_scratch
from claimloom.sources.store import TableStore
from claimloom.sources.tables import stream_table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count requires an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per table in each micro-batch. Unlimited if unset.
        poll_seconds: Processing-time trigger interval; the query runs until stopped. If unset,
            the query processes all available data and terminates.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def stream_claims(
    spark: SparkSession,
    data_dir: str,
    trigger: Pace,
    claim_types: Sequence[str] = CLAIM_TYPES,
) -> DataFrame:
    """Read the raw claim tables and combine them into a single streaming DataFrame."""
    streams = {
        claim_type: stream_table(
            spark, data_dir, CLAIM_TABLES[claim_type], trigger.files_per_batch
        )
        for claim_type in claim_types
    }
    return combine_claims(streams)


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], object],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Run the stream, calling ``process_batch`` on each micro-batch to update the store's tables.

    The batch ID is committed together with the table changes. If the job stops before the commit,
    Spark replays the batch against unchanged tables; if it stops after, the replay is skipped.
    """

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get(name, -1):
            # Upstream stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with short_lived_scratch(store.spark):
            process_batch(batch_df)
        store.progress[name] = batch_id
        store.commit()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch_idempotently)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
    )
    if trigger.poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB instead of the on-heap state store for queries started in this context."""
    return session_settings(spark, _ROCKSDB_STATE_CONF)
