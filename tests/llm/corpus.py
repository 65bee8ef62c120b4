"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    " padded  twice \n",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße e\u0301",
    "no\u00a0break\u2003em\x1cfile\x00null",
    "日本語のテキスト 🙂🙃 𝔘𝔫𝔦",
    '<s> <|endoftext|> \\N "quoted" it\'s',
    "!!! ... 12345 ???",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "place",
    "score",
    "size",
    "draw",
    "group",
    "label",
    "copies",
    "text_sha256",
    "_salt",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random pronounceable words, varied enough to avoid accidental duplicate n-grams."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_df(spark, list(rows), schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, label int")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
