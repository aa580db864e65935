"""Line-level deduplication across documents, using only DataFrame functions.

Lines are shuffled as 128-bit hashes and positions. Document text is shuffled at most once, to join
it with the positions to drop, and not at all if those are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import WHITE_SPACE, ascii_lower, select_document_texts
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, *, min_documents: int, min_length: int, spare_last: bool = True
) -> DataFrame:
    """Drop lines that occur in many documents, preserving the order of the remaining lines.

    Text is split on line feeds, and an empty text counts as one empty line. The deduplication key
    is the line, trimmed of ASCII whitespace and ASCII-lowercased. Rows with the same id count as
    one document, but each gets the result for its own text.

    Rows with a null id are dropped, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: the input documents.
        min_documents: minimum document frequency for a key to be dropped.
        min_length: minimum length, in code points, for a key to be dropped.
        spare_last: whether to keep a common line in the highest-id document that contains it.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` before dropping, and ``n_dropped``.
    """
    row_keys = ["doc_id", "text_hash"]
    texts = select_document_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    lines = materialize(
        texts.select(
            *row_keys, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            *row_keys,
            "position",
            F.unhex(F.md5(ascii_lower(F.col("line")))).alias("key"),
        )
    )
    common_keys = materialize(
        lines.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    lines_to_drop = lookup_join(
        lines, common_keys, ["key"], spread_by=["doc_id", "position"], how="inner"
    )
    if spare_last:
        lines_to_drop = lines_to_drop.filter("doc_id != last_id")
    positions_to_drop = materialize(
        lines_to_drop.groupBy(*row_keys).agg(F.collect_set("position").alias("dropped"))
    )

    annotated_docs = lookup_join(
        texts, positions_to_drop, row_keys, spread_by=[F.spark_partition_id()]
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    remaining_lines = F.transform(
        remaining_positions, lambda position: F.get("lines", position)
    )
    return annotated_docs.select(
        "doc_id",
        F.array_join(remaining_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
