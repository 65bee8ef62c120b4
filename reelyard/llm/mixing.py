"""Mix sources to target weights using hash-threshold sampling. Uses only built-in functions and never sorts documents.

Each document has a deterministic sampling hash of its id, the ``draw`` column. A source upsampled to 2.4 times its word
count emits every document twice, plus a third copy of those whose hash is below a threshold. The threshold is found
with a histogram of word counts bucketed by hash prefix: only the bucket that exhausts the budget is split on the next
bits, until it holds one document. Hashes are independent of the budget, so a smaller mix is a subset of any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelyard.operators.ranking import global_rank
from reelyard.operators.skew import join_skewed
from reelyard.session import materialize

_DRAW_BITS = 60
_BITS_PER_LEVEL = 10


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    ranked = global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


class SourceMixture:
    """Compute the number of copies of each document in the mix for each budget. ``docs`` needs a ``source`` column.

    A budget is a multiple of the total word count of ``docs``. It is allocated to sources by ``weights``, a table of
    ``(source, weight)``. Each target is capped at ``max_epochs`` times its source's word count, and the excess is
    redistributed by weight. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a separate source. Sources with no positive weight or no words contribute nothing. Null
    and empty texts have size 0. Rows with the same id all count and are sampled together; rows with a null id are
    hashed by text. Empty input yields an empty mix. Sampling depends on ``seed``, not on partitioning or row order.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of 0 or more, and at least one epoch"
            )
        doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), doc_key), 64 - _DRAW_BITS
        ).alias("draw")
        self._docs = docs
        self._sizes = materialize(
            docs.select("doc_id", _source_key(), self._draw, word_count().alias("size"))
        )
        targets = _compute_targets(
            self._sizes,
            weights,
            sorted({float(budget) for budget in budgets}),
            max_epochs,
        )
        self._quotas = _with_thresholds(targets, self._sizes)

    def allocation(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, budget)`` per row and budget, sizes in words."""
        allocated = join_skewed(self._sizes, self._quotas, "source_key").withColumn(
            "copies", _copy_count()
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return allocated.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "budget"
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the rows of ``docs``, each repeated by its copy count in the mix for ``budget``."""
        keyed_docs = self._docs.select(
            _source_key(), self._draw, struct("*").alias("row")
        )
        quotas = self._quotas.filter(col("budget") == budget)
        joined = join_skewed(keyed_docs, quotas, "source_key", sample_from=self._sizes)
        return joined.select(
            "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
        ).select("row.*")


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _copy_count() -> Column:
    return col("epochs") + (col("draw") < col("threshold")).cast("long")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` per source and budget, split into full ``epochs`` and a remainder of ``missing`` words."""
    weight = col("weight").cast("double")
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    word_cap = col("source_size") * max_epochs
    target_structs = [
        struct(
            lit(budget).alias("budget"),
            least(
                col("weight") * _words_per_weight(sources, word_cap, budget), word_cap
            ).alias("target"),
        )
        for budget in budgets
    ]
    targets = sources.select(
        "source_key", "source_size", inline(array(*target_structs))
    )
    target_words = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    return targets.withColumns(
        {
            "epochs": call_function("div", target_words, size),
            "missing": target_words % size,
        }
    )


def _words_per_weight(sources: DataFrame, word_cap: Column, budget: float) -> float:
    """Use water-filling to find the words per unit weight at which capped and uncapped sources sum to the budget."""
    rate = 0.0
    while True:
        capped = col("weight") * rate > word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, word_cap).otherwise(0)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` below which a source's documents supply its ``missing`` words."""
    join_keys = ["source_key", "budget"]
    resolved = []
    boundaries = targets.filter(col("missing") > 0).select(
        *join_keys, "missing", lit(0).alias("bucket")
    )
    for shift in range(_DRAW_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        refined = materialize(_refine_boundaries(boundaries, sizes, shift))
        is_resolved = col("lowest") == col("highest")
        round_up = (2 * col("missing") > col("words")).cast("long")
        resolved.append(
            refined.filter(is_resolved).select(
                *join_keys, (col("lowest") + round_up).alias("threshold")
            )
        )
        boundaries = refined.filter(~is_resolved).select(*boundaries.columns)
        if boundaries.isEmpty():
            break
    return materialize(
        targets.join(reduce(DataFrame.union, resolved), join_keys, "left").fillna(
            {"threshold": 0}
        )
    )


def _refine_boundaries(
    boundaries: DataFrame, sizes: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the cumulative word count first exceeds ``missing``."""
    candidates = join_skewed(
        sizes.filter(col("size") > 0), boundaries, "source_key"
    ).filter(shiftright("draw", shift + _BITS_PER_LEVEL) == col("bucket"))
    histogram = candidates.groupBy(
        "source_key", "budget", "missing", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    ) - col("words")
    remaining = histogram.withColumn("missing", col("missing") - preceding_words)
    return remaining.filter((col("missing") >= 0) & (col("missing") < col("words")))
