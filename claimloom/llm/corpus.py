"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.session import session_settings
from claimloom.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    With Spark's default, each task holds several copies of 64 MB of text, off-heap and in Python.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately.

    Otherwise the files occupy executor disk space until garbage collection triggers their cleanup.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and null-filled ``text`` from rows with an id, and cap Arrow batch size."""
    limit_arrow_batches(docs.sparkSession)
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # On ASCII text, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a row belongs to a fold, based on the CRC-32 of its ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def filter_documents_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each document whose ``doc_id`` is in ``doc_ids``.

    Rows are deduplicated by id, keeping the text that sorts last. Duplicates are merged before the
    only shuffle of the texts, which the join then reuses.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    deduplicated = rows.withColumn("version", row_number).filter("version = 1")
    return deduplicated.join(
        doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select("row.*")


def get_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per labelled ``doc_id`` in ``docs``, dropping conflicts."""
    int_labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    consistent_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.min("label").alias("least"))
        .filter("label = least")
    )
    return consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).drop("least")


def sample_by_label(labels: DataFrame, label: int, limit: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of at most ``limit`` rows with the given label."""
    matching_rows = labels.filter(F.col("label") == label)
    return matching_rows.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        limit
    )
