"""Pipeline that converts raw documents into packed training sequences.

Toxic documents are removed first, followed by exact and near duplicates. The remaining documents
are resampled to the target source weights and packed. Each stage receives the full output of the
previous stage, and every stage except the last preserves the input columns.

In every stage, rows with a null ID are dropped, null text is treated as empty, a null source is a
valid source, and text is never truncated. Extra columns have no effect regardless of their names,
and empty input produces empty output. From the second stage on, rows with the same ID are treated
as one document until the mixing stage upsamples it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import recipe
from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.mixing import mix_documents, count_document_words
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.toxicity import drop_toxic
from claimloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and null-ID rows, using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(
        docs, recipe.build_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null and empty text are equal."""
    return drop_exact_duplicates(docs, recipe.group_exact_duplicates(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, recipe.group_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the mix plan, preserving its ID."""
    return mix_documents(docs, recipe.build_mix_plan(count_document_words(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, packing repeated rows separately."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to shared storage."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
