"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.llm.datasets import load, resolve_tokenizer_path
from reelyard.llm.labelled import assign_fold
from reelyard.llm.mixing import SourceMixture, cyclic_weights
from reelyard.llm.piece_model import PieceModel, parse_model
from reelyard.llm.quality import QualityModel, fit_quality

MIN_QUALITY = 0.7


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Load ``(doc_id, label)`` from ``label_col`` of the corpus's labels table, excluding held-out documents."""
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def is_quality_holdout() -> Column:
    return assign_fold(4) == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = load_training_labels(spark, data_dir, "quality", is_quality_holdout())
    return fit_quality(load(spark, data_dir, "documents"), labels)


def build_source_mixture(docs: DataFrame) -> SourceMixture:
    """Build a mix with the same word count as ``docs``, round-robin source weights of 5, 2, 1, and at most 3 epochs."""
    return SourceMixture(
        docs, cyclic_weights(docs, (5, 2, 1)), budgets=[1.0], max_epochs=3
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return parse_model(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    )
