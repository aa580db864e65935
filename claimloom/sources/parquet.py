"""Write large, claim-level Parquet tables with low disk usage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"

# Claims are over ten times larger in memory than on disk, so larger splits spill during a sort.
SPLIT_SIZE = "32m"

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()


def write_zstd_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet with Zstandard, which halves the size of hex keys and IDs Snappy can't compress."""
    # Higher compression levels find coincidental matches in hex digits and produce larger files.
    writer = df.write.option("parquet.compression.codec.zstd.level", 1)
    with short_splits(df.sparkSession):
        writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Reduce the input split size while any write is running, unless the session sets it explicitly."""
    with _lock:
        should_override = (
            spark in _running_writes
            or spark.conf.get(SPLIT_SIZE_CONF_KEY, None) is None
        )
        if should_override:
            spark.conf.set(SPLIT_SIZE_CONF_KEY, SPLIT_SIZE)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(SPLIT_SIZE_CONF_KEY)
