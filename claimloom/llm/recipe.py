"""Corpus preparation settings shared by the reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.corpus import ascii_lower, in_fold
from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.mixing import plan_mix, assign_round_robin_weights
from claimloom.llm.packing import pack_pieces
from claimloom.llm.simhash import simhash_components
from claimloom.llm.tokens import Vocabulary, tokenize_into_pieces
from claimloom.llm.toxicity import ToxicityModel, train_toxicity_model
from claimloom.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, drops_white_space=True)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    """Read one column of the ``labels`` table as ``label``, excluding holdout documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_holdout).select("doc_id", F.col(label_col).alias("label"))


def is_toxicity_holdout() -> Column:
    """Return a predicate for the one fold in four that is held out from toxicity training."""
    return in_fold(2, folds=4)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled training documents in ``data_dir``."""
    labels = read_training_labels(spark, data_dir, "toxic", is_toxicity_holdout())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest id as the one to keep."""
    return find_exact_duplicates(docs, normalise=ascii_lower, keep="largest")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Find connected components by SimHash (four-word shingles, Hamming distance at most 4)."""
    return simhash_components(docs, shingle_words=4, max_distance=4)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with round-robin source weights 3, 1, 2 and up to 2 epochs."""
    return plan_mix(
        sizes,
        assign_round_robin_weights(sizes, (3, 1, 2)),
        total_share=1.5,
        max_epochs=2,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with its token ids replaced by their CRC-32."""
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_pieces(
        tokenize_into_pieces(docs, VOCABULARY, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
        max_padding=0.02,
        slim=lambda pieces: pieces.select(columns),
    )
