"""Training, tuning and persistence for the model that predicts a user's rating of a film."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, struct, zeroifnull

from reelyard.lake import Lake, NotStoredError
from reelyard.models.offsets import Damping, OffsetFitter, filter_valid_ratings
from reelyard.operators.films import clip_to_scale
from reelyard.operators.propagation import FILM, USER
from reelyard.operators.skew import join_skewed
from reelyard.paths import LakePath
from reelyard.session import materialize, create_small_df
from reelyard.sinks.tables import LoadDirectory

MODEL_NAME = "rating_model"
DEFAULT_DAMPING = Damping(film=3, user=3)
DAMPING_GRID = tuple(
    Damping(film, user) for film, user in product((1, 3, 10), repeat=2)
)


@dataclass(frozen=True)
class RatingModel:
    """A fitted baseline model: the global mean, per-film and per-user offsets, and the held-out RMSE."""

    mean: float
    damping: Damping
    film_offsets: DataFrame
    user_offsets: DataFrame
    held_out_rmse: float | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to ``(user_id, movie_id)`` pairs. Unknown ids get an offset of zero."""
        joined = _with_offsets(pairs, self.film_offsets, self.user_offsets)
        return joined.select(
            *pairs.columns,
            _predict_rating(self.mean, "film_offset", "user_offset").alias("predicted"),
        )

    def rmse(self, examples: DataFrame) -> float | None:
        """Return the root mean squared error on ``examples``, or None if it is empty."""
        return self.predict(examples).agg(_rmse(col("predicted"))).first()[0]

    def save(self, model_dir: LakePath) -> None:
        self.film_offsets.write.parquet(str(model_dir / "films"))
        self.user_offsets.write.parquet(str(model_dir / "users"))
        metadata = {
            "mean": self.mean,
            "damping": asdict(self.damping),
            "held_out_rmse": self.held_out_rmse,
        }
        (model_dir / "model.json").write_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: LakePath) -> RatingModel:
        metadata = json.loads((model_dir / "model.json").read_text())
        film_offsets = spark.read.schema(f"{FILM} bigint, film_offset double").parquet(
            str(model_dir / "films")
        )
        user_offsets = spark.read.schema(f"{USER} bigint, user_offset double").parquet(
            str(model_dir / "users")
        )
        return cls(
            metadata["mean"],
            Damping(**metadata["damping"]),
            film_offsets,
            user_offsets,
            metadata["held_out_rmse"],
        )


class ModelRegistry:
    """Versioned storage for a rating model in the lake. The latest version is the active one."""

    def __init__(self, lake: Lake, name: str = MODEL_NAME):
        self._spark = lake.spark
        self._versions = LoadDirectory(lake, name)

    @property
    def version(self) -> int:
        return self._versions.latest()

    def in_use(self) -> RatingModel:
        if not self.version:
            raise NotStoredError(f"no model has been saved in {self._versions.folder}")
        return RatingModel.load(self._spark, self._versions.path(self.version))

    def promote(self, model: RatingModel) -> RatingModel:
        """Save ``model`` as the next version and return it reloaded from storage."""
        self._versions.commit(self.version + 1, model.save)
        return self.in_use()


def hold_out_latest(
    ratings: DataFrame, min_examples: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return training and held-out sets, holding out the latest example of each user with at least ``min_examples``.

    Each example is a user-film pair, with its mean rating as ``actual``.
    """
    examples = materialize(
        filter_valid_ratings(ratings)
        .groupBy(USER, FILM)
        .agg(avg("rating").alias("actual"), F.max("rated_at").alias("rated_at"))
    )
    latest_example = F.max(struct("rated_at", FILM, "actual")).alias("last")
    active_users = (
        examples.groupBy(USER)
        .agg(count("*").alias("examples"), latest_example)
        .filter(col("examples") >= min_examples)
    )
    held_out_df = materialize(active_users.select(USER, f"last.{FILM}", "last.actual"))
    return (
        examples.join(held_out_df, [USER, FILM], "left_anti").drop("rated_at"),
        held_out_df,
    )


def split_examples(
    examples: DataFrame, is_held_out: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``examples`` into training and held-out sets using the ``is_held_out`` predicate."""
    return examples.filter(~is_held_out).select(USER, FILM, "actual"), examples.filter(
        is_held_out
    ).select(USER, FILM, "actual")


def fit_models(
    train_df: DataFrame,
    held_out_df: DataFrame,
    dampings: Sequence[Damping],
    sweeps: int = 1,
) -> list[RatingModel]:
    """Fit one model per damping setting and evaluate it on ``held_out_df``. All models share the same data passes.

    ``sweeps`` is the number of iterations. Each additional one costs two passes over the examples and typically
    reduces the error by well under one percent.
    """
    edges = train_df.select(
        USER, FILM, col("actual").alias("rating_sum"), lit(1).alias("rating_count")
    )
    fitter = OffsetFitter(edges, dampings)
    film_offsets = fitter.films(sweeps)
    user_offsets = materialize(fitter.users(film_offsets))
    trials = range(len(dampings))
    joined = _with_offsets(held_out_df, film_offsets, user_offsets)
    rmse_values = joined.agg(
        *(_rmse(_predict_rating(fitter.mean, f"film_{i}", f"user_{i}")) for i in trials)
    ).first()
    return [
        RatingModel(
            fitter.mean,
            dampings[i],
            film_offsets.select(FILM, col(f"film_{i}").alias("film_offset")),
            user_offsets.select(USER, col(f"user_{i}").alias("user_offset")),
            rmse_values[i],
        )
        for i in trials
    ]


def train(
    lake: Lake, ratings: DataFrame, damping: Damping = DEFAULT_DAMPING
) -> DataFrame:
    """Train and save a model, and return its predictions for each active user's held-out latest film."""
    train_df, held_out_df = hold_out_latest(ratings)
    [model] = fit_models(train_df, held_out_df, [damping])
    return ModelRegistry(lake).promote(model).predict(held_out_df)


def tune(
    lake: Lake, ratings: DataFrame, dampings: Sequence[Damping] = DAMPING_GRID
) -> DataFrame:
    """Grid-search ``dampings``, save the model with the lowest validation RMSE, and return one row per trial."""
    models = fit_models(*hold_out_latest(ratings), dampings)
    best_model = min(models, key=lambda model: model.held_out_rmse or 0.0)
    ModelRegistry(lake).promote(best_model)
    trials = [
        (
            trial_number,
            model.damping.film,
            model.damping.user,
            model.held_out_rmse,
            model is best_model,
        )
        for trial_number, model in enumerate(models, start=1)
    ]
    schema = "trial int, film_damping double, user_damping double, validation_rmse double, is_best boolean"
    return create_small_df(lake.spark, trials, schema)


def _with_offsets(
    pairs: DataFrame, film_offsets: DataFrame, user_offsets: DataFrame
) -> DataFrame:
    return join_skewed(
        join_skewed(pairs, film_offsets, FILM, "left"),
        user_offsets,
        USER,
        "left",
        sample_from=pairs,
    )


def _predict_rating(mean: float, film_offset_col: str, user_offset_col: str) -> Column:
    return clip_to_scale(
        mean + zeroifnull(film_offset_col) + zeroifnull(user_offset_col)
    )


def _rmse(predicted: Column) -> Column:
    return sqrt(avg((predicted - col("actual")) ** 2))
