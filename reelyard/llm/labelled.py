"""Sample labelled documents and assign folds for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from reelyard.llm.texts import select_ids_and_texts
from reelyard.session import materialize

MAX_TRAINING_ROWS = 200_000


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold for held-out testing: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return ``(text, label)`` for a sample of at most ``max_rows`` ids from ``labels``, a ``(doc_id, label)`` table.

    The ids with the lowest hashes are sampled. The sample is bounded, so it is broadcast to avoid shuffling texts.
    Labels other than 0 and 1 are ignored, and an id with both labels is treated as 1.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    # Downsample first so that the final top-k, which runs in a single task, stays small for any partition count.
    downsampled = doc_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * max_rows
    )
    sampled_labels = materialize(
        downsampled.orderBy(hash_fraction, "doc_id").limit(max_rows)
    )
    return (
        select_ids_and_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
