"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.filesystem import make_temporary_folder, temporary_folder
from claimloom.sources.parquet import write_zstd_parquet

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    Local sessions fall back to a temporary directory. On a cluster, it must be configured.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(
        make_temporary_folder(context, tempfile.gettempdir(), "claimloom")
    )
    return context.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a job that was not given an output directory."""
    return f"{get_shared_folder(spark)}/claimloom-output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, dense: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    The table lasts until the application or the enclosing :func:`short_lived_scratch` block exits.
    This truncates lineage and survives executor loss. Unlike a checkpoint, the copy is columnar and
    has a known size, so downstream steps can prune it and decide whether to broadcast it.
    ``dense`` enables stronger compression, which is worthwhile for tables with one row per claim.
    """
    spark = rows.sparkSession
    scratch_dir = _scoped_scratch_folder.get() or _get_scratch_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    if dense:
        write_zstd_parquet(rows, path)
    else:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in a streaming job."""
    with temporary_folder(
        spark.sparkContext, get_shared_folder(spark), "claimloom-batch"
    ) as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


@cache
def _get_scratch_folder(context: SparkContext, parent: str) -> str:
    return make_temporary_folder(context, parent, "claimloom-scratch")
