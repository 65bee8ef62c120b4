"""Iterative value propagation over the bipartite user-film rating graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelyard.operators.blocks import block_count, propagate_in_blocks
from reelyard.operators.skew import HotKeys, join_skewed
from reelyard.session import (
    run_in_parallel,
    materialize,
    settings,
    get_shuffle_partitions,
)

USER = "user_id"
FILM = "movie_id"

_SIDES = (USER, FILM)
_STEPS_PER_CHECKPOINT = 5


class RatingGraph:
    """Bipartite graph of users and films. The edges are scanned repeatedly, so they should be materialized."""

    def __init__(self, edges: DataFrame):
        self.edges = edges
        self._layouts: dict[str, tuple[HotKeys, DataFrame]] = {}

    def to_films(self, user_values: DataFrame) -> GroupedData:
        """Join user values to the edges and group by film."""
        return self._attach(user_values, USER).groupBy(FILM)

    def to_users(self, film_values: DataFrame) -> GroupedData:
        """Join film values to the edges and group by user."""
        return self._attach(film_values, FILM).groupBy(USER)

    def _attach(self, values: DataFrame, join_key: str) -> DataFrame:
        if not self._layouts:
            return join_skewed(self.edges, values, join_key)
        hot_keys, edges = self._layouts[join_key]
        return edges.join(
            hot_keys.replicate(values).hint("merge"), hot_keys.join_columns
        )

    def propagate(
        self, films: DataFrame, dampings: Sequence[float], times: int
    ) -> DataFrame:
        """Run ``times`` iterations and return each film's ``value_i`` for the i-th entry of ``dampings``.

        The edges must have ``weight`` and ``base``. ``films`` must have ``value_i``, ``base_i`` and ``factor_i``
        for exactly the films in the edges. Each iteration sums over the user's or the film's edges::

            user's value = sum(base + weight * film's value) / (sum(weight) + damping)
            film's value = base_i + factor_i * sum(weight * user's value)

        Iterations run on packed blocks, falling back to salted rows if a user's edges do not fit in one block.
        """
        indices = range(len(dampings))
        initial_values = films.select(FILM, *(f"value_{i}" for i in indices))
        if times < 1:
            return initial_values
        if num_blocks := block_count(self.edges):
            return propagate_in_blocks(self.edges, films, dampings, times, num_blocks)

        weighted_sums = [F.sum(col("weight") * col(f"value_{i}")) for i in indices]
        user_exprs = [
            ((F.sum("base") + weighted_sums[i]) / (F.sum("weight") + dampings[i]))
            for i in indices
        ]
        film_exprs = [f"base_{i} + factor_{i} * sum_{i} AS value_{i}" for i in indices]

        def update_film_values(film_values: DataFrame) -> DataFrame:
            user_values = self.to_users(film_values).agg(
                *(user_exprs[i].alias(f"value_{i}") for i in indices)
            )
            film_sums = self.to_films(user_values).agg(
                *(weighted_sums[i].alias(f"sum_{i}") for i in indices)
            )
            return film_sums.join(films, FILM).selectExpr(FILM, *film_exprs)

        return self.iterate(initial_values, update_film_values, times)

    def iterate(
        self, state: DataFrame, step: Callable[[DataFrame], DataFrame], times: int
    ) -> DataFrame:
        """Apply ``step`` for ``times`` iterations, checkpointing the state periodically and at the end."""
        with self._laid_out():
            for iteration in range(1, times + 1):
                state = step(state)
                if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == times:
                    state = materialize(state)
        return state

    @contextmanager
    def _laid_out(self) -> Iterator[None]:
        """Cache two copies of the edges, partitioned and sorted by user and by film, with hot keys salted.

        Each iteration then shuffles only partial sums, never the edges.
        """
        spark = self.edges.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        # Every iteration has the same plan, so adaptive replanning would only disrupt the partitioning.
        # A stable class name lets the generated code be compiled and JIT-warmed once.
        iteration_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.codegen.useIdInClassName": "false",
        }
        hot_keys_per_side = run_in_parallel(
            spark, lambda join_key: HotKeys.find(self.edges, join_key), _SIDES
        )
        with settings(spark, iteration_conf):
            for join_key, hot_keys in zip(_SIDES, hot_keys_per_side):
                salted_df = hot_keys.spread(self.edges).repartition(
                    num_partitions, *hot_keys.join_columns
                )
                self._layouts[join_key] = (
                    hot_keys,
                    salted_df.sortWithinPartitions(*hot_keys.join_columns).cache(),
                )
            try:
                yield
            finally:
                for _, edges in self._layouts.values():
                    edges.unpersist()
                self._layouts = {}
