"""Read and write text files as numbered lines, the input format of the file parsers."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.sources.filesystem import (
    list_names,
    archive_and_replace,
    temporary_folder,
)
from claimloom.sources.scratch import materialize


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively as ``file_path`` and ``modified_at``, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    return files_df.select(
        "_metadata.file_path", F.col("modificationTime").alias("modified_at")
    )


def read_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Read the UTF-8 files in a materialized listing as numbered lines with their file's metadata.

    Large files are read in splits. IDs are consecutive within a split, so a line's number is its
    position in the split plus the line count of the file's preceding splits.

    Returns:
        The columns of ``files_df``, plus ``line_no``, ``line`` and the file's ``first_line``.
    """
    uris = (unquote(path) for (path,) in files_df.select("file_path").collect())
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri) for uri in uris]
    lines_df = materialize(
        files_df.sparkSession.read.text(escaped_paths).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    split_stats = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"),
        F.max("id").alias("last_id"),
        F.min_by("line", "id").alias("first_line"),
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split")
    split_offsets = split_stats.select(
        "file_path",
        "split",
        (F.sum("lines").over(cumulative_window) - F.col("last_id")).alias("shift"),
        F.first("first_line").over(cumulative_window).alias("first_line"),
    )
    split_metadata = materialize(split_offsets.join(files_df, "file_path"))
    joined_df = lookup_join(
        lines_df, split_metadata, ["file_path", "split"], spread_by=["id"]
    )
    return joined_df.selectExpr(
        *files_df.columns, "id + shift AS line_no", "line", "first_line"
    )


def write_whole_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write rows of ``path``, ``line_no`` and ``line`` as one UTF-8 file per path in ``output_dir``.

    Files are written in parallel to a temporary directory, then renamed into place so that partial
    files are never visible. An existing file at the same path is archived to ``_retired``.
    """
    context = lines_df.sparkSession.sparkContext
    keyed_df = lines_df.withColumn("file", F.md5("path"))
    with temporary_folder(context, output_dir, "_draft") as temp_dir:
        sorted_df = keyed_df.repartition("file").sortWithinPartitions("file", "line_no")
        sorted_df.select("file", "line").write.partitionBy("file").options(
            maxRecordsPerFile=0, compression="none"
        ).text(f"{temp_dir}/files")
        for file_key, path in (
            keyed_df.select("file", "path").distinct().toLocalIterator()
        ):
            partition_dir = f"{temp_dir}/files/file={file_key}"
            (part_file,) = list_names(context, partition_dir)
            archive_and_replace(
                context,
                f"{partition_dir}/{part_file}",
                f"{output_dir}/{path}",
                output_dir,
            )
