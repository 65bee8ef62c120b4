"""Helpers for evaluating a classifier against held-out labels."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from pathlib import Path
from statistics import mean

import pandas as pd
from pyspark.sql import Row


def compute_held_out_recalls(
    scores: Sequence[Row], data_dir: str, label_column: str, folds: int, held_out: int
) -> list[float]:
    """Return the recall for label 0 and for label 1 on the held-out documents."""
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        for row in scores
    )
    true_labels = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")[
        label_column
    ]
    label_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    return [
        mean(predicted == label for actual, predicted in label_pairs if actual == label)
        for label in (0, 1)
    ]


def with_held_out_labels_flipped(
    scores: Sequence[Row], data_dir: str, output_dir: Path
) -> str:
    """Create a corpus with the same documents and every held-out label flipped, and return its path."""
    labels_df = pd.read_parquet(f"{data_dir}/labels.parquet")
    is_held_out = labels_df["doc_id"].isin(
        [row.doc_id for row in scores if row.held_out]
    )
    labels_df.loc[is_held_out, ["quality", "toxic"]] = (
        1 - labels_df.loc[is_held_out, ["quality", "toxic"]]
    )
    labels_df.to_parquet(output_dir / "labels.parquet")
    (output_dir / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    return str(output_dir)
