"""Queries that run each operator with production settings on a corpus directory's full tables (see ``datasets``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.llm import recipes
from reelyard.llm.datasets import load, resolve_tokenizer_path
from reelyard.llm.exact_dedup import mark_exact_duplicates
from reelyard.llm.jaccard_join import cluster_near_duplicates
from reelyard.llm.labelled import assign_fold
from reelyard.llm.nearest_neighbours import nearest_neighbours
from reelyard.llm.sentence_pieces import encode_documents
from reelyard.llm.substring_dedup import remove_repeated_passages
from reelyard.llm.token_store import write_tokens
from reelyard.llm.toxicity import fit_toxicity
from reelyard.session import new_scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, holding out a fifth of the labels from training."""
    docs = load(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    model = fit_toxicity(
        docs, recipes.load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _build_predictions(docs, held_out, model.score(), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = load(spark, data_dir, "documents")
    model = recipes.train_quality_model(spark, data_dir)
    return _build_predictions(
        docs, recipes.is_quality_holdout(), model.score(), recipes.MIN_QUALITY
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return cluster_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4, min_similarity=0.85
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return remove_repeated_passages(load(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact duplicates and flag the one to keep."""
    return mark_exact_duplicates(load(spark, data_dir, "documents"))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_documents(
        load(spark, data_dir, "documents"), recipes.load_piece_model(tokenizer_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    return (
        recipes.build_source_mixture(load(spark, data_dir, "documents"))
        .allocation()
        .drop("budget")
    )


def packed_token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, and read back each one's position, length and checksum."""
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir).read_text(
        encoding="utf-8"
    )
    store = write_tokens(
        load(spark, data_dir, "documents"),
        new_scratch_path(spark),
        tokenizer,
        end_id=2,
        by_word=True,
    )
    return store.documents(with_ids=False)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
