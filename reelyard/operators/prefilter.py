"""Bloom filter pre-filtering that drops most non-matching rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words: large enough for a false positive rate of about 10% at ten million keys.
_WORDS = 1 << 20


def bloom_semi_join(fact_df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return all rows of ``fact_df`` whose ``join_key`` occurs in ``keys_df``, plus some false positives.

    The keys are added to a blocked Bloom filter. It has at most ``_WORDS`` rows regardless of the
    number of keys, so it can always be broadcast.
    """
    return _bloom_join(fact_df, keys_df, join_key, "left_semi")


def bloom_anti_join(fact_df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``fact_df`` that ``bloom_semi_join`` filters out."""
    return _bloom_join(fact_df, keys_df, join_key, "left_anti")


def _bloom_join(
    fact_df: DataFrame, keys_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    key_hash = xxhash64(col(join_key).cast("long"))

    def bit_mask(shift: int) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("long"),
            pmod(shiftright(key_hash, shift), 64).cast("int"),
        )

    word_index = pmod(key_hash, _WORDS)
    mask = bit_mask(32).bitwiseOR(bit_mask(48))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return fact_df.join(broadcast(bloom_df), might_contain, how)
