"""Tests for the CLI and for executor-side dependencies."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from reelyard.llm import recipes
from reelyard.llm.__main__ import main
from reelyard.llm.sentence_pieces import Encoder
from reelyard.session import get_shared_folder


def test_cli_writes_query_output_and_leaves_shared_folder_unchanged(
    spark, data_dir, tmp_path
):
    paths_before = set(Path(get_shared_folder(spark)).glob("*"))
    main(["exact_copies", "--data", data_dir, "--out", str(tmp_path / "out")])
    output_df, input_df = (
        spark.read.parquet(path)
        for path in (str(tmp_path / "out"), f"{data_dir}/documents.parquet")
    )
    assert output_df.count() == input_df.count()
    assert set(Path(get_shared_folder(spark)).glob("*")) == paths_before


def test_pickled_models_run_without_library_installed(spark, data_dir, tmp_path):
    functions = [
        recipes.train_quality_model(spark, data_dir).score_texts,
        Encoder(recipes.load_piece_model()),
    ]
    script = "import pickle, sys; functions, texts = pickle.load(sys.stdin.buffer); [f(texts) for f in functions]"
    payload = cloudpickle.dumps((functions, pa.array(["a text"])))
    env = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, env=env, check=True
    )
