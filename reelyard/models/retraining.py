"""Retrain the rating model on each delivery of the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelyard.lake import Lake, NotStoredError
from reelyard.models.offsets import aggregate_pair_totals
from reelyard.models.rating_model import (
    DEFAULT_DAMPING,
    MODEL_NAME,
    ModelRegistry,
    fit_models,
    split_examples,
)
from reelyard.operators.genre_ratings import mean_rating, rating_total_aggregates
from reelyard.operators.propagation import FILM, USER
from reelyard.plans.message_log import MessageLog
from reelyard.session import materialize, compute_partition_count, create_small_df
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sinks.tables import LOAD_NO, AppendTable
from reelyard.sources.datasets import SCHEMAS

_EXAMPLE_TABLE = f"{MODEL_NAME}_examples"
_EXAMPLE_SCHEMA = f"{USER} bigint, {FILM} bigint, rating_sum double, rating_count bigint, first_delivery int"
_DECISION_SCHEMA = (
    "new_messages bigint, validation_pairs bigint, incumbent_rmse double, challenger_rmse double, "
    "promoted boolean, model_version int"
)

# Validation holdout: a percentage of all pairs for the initial model, and of new pairs for a challenger.
_FIRST_VALIDATION_PERCENT = 1
_VALIDATION_PERCENT = 20


class ModelRetrainer:
    """Merges each delivery into the stored training examples and trains a challenger model on them.

    The challenger is promoted if its RMSE is lower than the incumbent's on a holdout of the new
    user-film pairs, which neither model was trained on. Every decision is logged to a table.
    """

    def __init__(self, lake: Lake):
        self.shelf = ModelRegistry(lake)
        self._lake = lake
        self._spark = lake.spark
        self._decisions = AppendTable(lake, f"{MODEL_NAME}_decisions", _DECISION_SCHEMA)
        self._messages: MessageLog | None = None
        self._examples: KeyedTable | None = None
        if self._is_seeded():
            self._open_tables()

    def decisions(self) -> DataFrame:
        """Return the decision log in delivery order, with both models' RMSE and the resulting active version."""
        decision_log = self._decisions.read().withColumnRenamed(LOAD_NO, "delivery_no")
        return decision_log.select(
            "delivery_no", *self._decisions.schema.names
        ).orderBy("delivery_no")

    def seed(self, ratings: DataFrame) -> None:
        """Store the historical ratings as delivery 0 and train an initial model, skipping steps already done."""
        if not self._is_seeded():
            self._open_tables(
                buckets=compute_partition_count(self._spark, ratings.count())
            )
            self._merge(ratings, delivery_no=0)
        self._open_tables()
        if not self.shelf.version:
            self.shelf.promote(
                *fit_models(
                    *self._split(0, _FIRST_VALIDATION_PERCENT), [DEFAULT_DAMPING]
                )
            )

    def apply(self, delivery: DataFrame) -> None:
        """Ingest a delivery and evaluate a challenger, including deliveries left pending by an interrupted run."""
        if not self._is_seeded():
            raise NotStoredError(
                "retraining must be seeded before deliveries are applied"
            )
        self._open_tables()
        incumbent = self.shelf.in_use()
        last_evaluated_delivery = self._decisions.loads.latest()
        delivery_no = self._messages.record(delivery)
        self._merge(self._messages.since(self._examples.version - 1), delivery_no)

        training, validation = self._split(
            last_evaluated_delivery + 1, _VALIDATION_PERCENT
        )
        [challenger] = fit_models(training, validation, [incumbent.damping])
        incumbent_rmse = incumbent.rmse(validation)
        challenger_rmse = challenger.held_out_rmse
        should_promote = incumbent_rmse is not None and challenger_rmse < incumbent_rmse
        if should_promote:
            self.shelf.promote(challenger)
        row_counts = (
            self._messages.since(last_evaluated_delivery).count(),
            validation.count(),
        )
        decision = (
            *row_counts,
            incumbent_rmse,
            challenger_rmse,
            should_promote,
            self.shelf.version,
        )
        self._decisions.append(
            create_small_df(self._spark, [decision], _DECISION_SCHEMA), delivery_no
        )

    def _is_seeded(self) -> bool:
        return KeyedTable.is_stored(self._lake, _EXAMPLE_TABLE)

    def _open_tables(self, buckets: int | None = None) -> None:
        """Open the tables lazily, once the size of the seed data is known.

        Each bucket must fit in one task, and the bucket count cannot be changed later.
        """
        if self._examples is None:
            lake = self._lake
            self._messages = MessageLog(
                lake, f"{MODEL_NAME}_messages", SCHEMAS["rating_updates"], buckets
            )
            self._examples = KeyedTable(
                lake,
                _EXAMPLE_TABLE,
                _EXAMPLE_SCHEMA,
                [USER, FILM],
                bucketed=True,
                buckets=buckets,
            )

    def _merge(self, ratings: DataFrame, delivery_no: int) -> None:
        new_examples = aggregate_pair_totals(ratings).withColumn(
            "first_delivery", lit(delivery_no)
        )
        first_delivery = F.min("first_delivery").alias("first_delivery")
        merged = (
            self._examples.with_stored(new_examples)
            .groupBy(USER, FILM)
            .agg(*rating_total_aggregates(), first_delivery)
        )
        self._examples.upsert(merged, version=delivery_no + 1)

    def _split(
        self, from_delivery: int, validation_percent: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return training and validation sets, sampling validation from pairs first seen at or after ``from_delivery``."""
        is_sampled = pmod(xxhash64(USER, FILM), lit(100)) < validation_percent
        examples = self._examples.read().withColumn("actual", mean_rating())
        training, validation = split_examples(
            examples, is_sampled & (col("first_delivery") >= from_delivery)
        )
        return training, materialize(validation)
