"""DataFrame size estimates based on input file sizes, without running a Spark job.

The estimates are only valid for DataFrames that hold no more data than their input files.
Materialize an aggregate of a large table first, so that its true size is known.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame

from claimloom.sources.filesystem import file_size

# Target Parquet bytes per sort task. Claims data is over ten times larger in memory.
SORTED_BYTES_PER_TASK = 4 * 2**20
# A partition may grow to this multiple of the target to stay within the shuffle bypass threshold.
_MAX_PARTITION_SIZE_FACTOR = 4


def is_within_size_limit(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame is file-backed and its files total at most ``max_bytes``."""
    files = rows.inputFiles()
    sizes = (file_size(rows.sparkSession.sparkContext, file) for file in files)
    return bool(files) and all(
        running_total <= max_bytes for running_total in accumulate(sizes)
    )


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to sort the rows in memory, with at least one per core.

    Above Spark's bypass merge threshold, shuffle map tasks buffer their whole input split. The
    estimate therefore exceeds it only when the sort partitions would otherwise be about as large.
    """
    sc = rows.sparkSession.sparkContext
    total_bytes = sum(file_size(sc, file) for file in rows.inputFiles())
    target_count = ceil(total_bytes / SORTED_BYTES_PER_TASK)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        sc.defaultParallelism,
        min(target_count, bypass_threshold),
        ceil(target_count / _MAX_PARTITION_SIZE_FACTOR),
    )
