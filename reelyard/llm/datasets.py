"""Load Parquet datasets from a corpus directory and locate tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelyard.paths import escape_glob


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory.

    - ``documents``: ``doc_id``, ``text``, ``source`` and any other columns
    - ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors do not need access to it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
