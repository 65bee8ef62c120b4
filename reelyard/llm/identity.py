"""Deduplicate and filter rows by id, using a Bloom filter so that only possible matches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct

from reelyard.operators.prefilter import bloom_anti_join, bloom_semi_join
from reelyard.operators.ranking import top_n_per_group
from reelyard.session import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are dropped."""
    packed = _pack_rows(docs.filter(col("doc_id").isNotNull()))
    duplicate_ids = materialize(
        packed.groupBy("doc_id").count().filter(col("count") > 1)
    )
    candidates = bloom_semi_join(packed, duplicate_ids, "doc_id")
    deduplicated = top_n_per_group(
        candidates, ["doc_id"], [desc_nulls_last("row.text")], 1
    ).drop("place")
    return (
        bloom_anti_join(packed, duplicate_ids, "doc_id")
        .union(deduplicated)
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``."""
    packed = _pack_rows(docs)
    ids = materialize(excluded.select("doc_id"))
    false_positives = bloom_semi_join(packed, ids, "doc_id").join(
        ids, "doc_id", "left_anti"
    )
    return bloom_anti_join(packed, ids, "doc_id").union(false_positives).select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid column name collisions."""
    return docs.select("doc_id", struct("*").alias("row"))
