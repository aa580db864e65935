"""Reports that run each corpus operator on a full table and return row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import recipe
from claimloom.llm.corpus import in_fold
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.language_model import score_texts, train_language_model
from claimloom.llm.line_dedup import drop_common_lines
from claimloom.llm.mixing import count_copies, count_document_words
from claimloom.llm.quality import classify_quality
from claimloom.llm.recipe import read_corpus_table
from claimloom.llm.top_k_search import quantise, top_inner_products
from claimloom.llm.toxicity import score_toxicity

QUALITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the mix, with its source's size and target."""
    sizes = count_document_words(read_corpus_table(spark, data_dir, "documents"))
    return count_copies(sizes, recipe.build_mix_plan(sizes)).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "copies * row.size AS taken",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold(1, folds=5)
    model = train_language_model(docs.filter(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum id in its near-duplicate group."""
    components = recipe.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained id and the size of each document's exact-duplicate group."""
    return recipe.group_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, recipe.build_toxicity_model(spark, data_dir))
    return _with_prediction(
        scores, recipe.is_toxicity_holdout(), recipe.TOXICITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of every document piece in the packed 2,048-token sequences."""
    return recipe.build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, folds=5)
    labels = recipe.read_training_labels(spark, data_dir, "quality", is_holdout)
    return _with_prediction(
        classify_quality(docs, labels, pass_mark=QUALITY_THRESHOLD),
        is_holdout,
        QUALITY_THRESHOLD,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of every web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating long lines shared by three or more documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduped = drop_common_lines(docs, min_documents=3, min_length=20)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by quantised inner product for each id divisible by 50."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def _with_prediction(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
