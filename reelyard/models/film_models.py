"""Predict film attributes from catalog metadata and tags using Spark ML linear models.

Labelled films are assigned to the ``test`` subset if their id is divisible by five and to
``train`` otherwise; the rest are ``unlabelled``. Every film gets a prediction. The fitted pipeline
is saved to the lake and can be reloaded with ``load_model`` to score other films.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    when,
    zeroifnull,
)

from reelyard.functions.titles import in_genre
from reelyard.lake import Lake, NotStoredError
from reelyard.operators.films import (
    MID_STARS,
    clip_to_scale,
    drop_null_rows,
    films,
    is_valid_rating,
)
from reelyard.operators.genre_ratings import film_totals, mean_rating
from reelyard.session import materialize
from reelyard.sinks.tables import LoadDirectory

log = logging.getLogger(__name__)

AVERAGE_MODEL = "film_average_model"
GENRE_MODEL = "film_genre_model"

# Words are hashed into this many buckets before aggregation to bound the size of each film's word array.
_WORD_HASH_BUCKETS = 1 << 18
# Genres and word buckets are hashed into this many features, so none are dropped regardless of cardinality.
_NUM_FEATURES = 1 << 15


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest saved version of ``AVERAGE_MODEL`` or ``GENRE_MODEL``."""
    versions = LoadDirectory(lake, name)
    if not versions.latest():
        raise NotStoredError(f"no model has been saved in {versions.folder}")
    return PipelineModel.load(str(versions.path(versions.latest()) / "pipeline"))


def build_catalog_features(movies: DataFrame) -> DataFrame:
    """Build features for the average rating model: genres, and release year in decades relative to 2000.

    Years are clamped to [1870, 2100] so that a mistyped year cannot distort the fit.
    """
    year = when(
        col("release_year").isNotNull(),
        least(greatest("release_year", lit(1870)), lit(2100)),
    )
    return films(movies).select(
        "movie_id",
        "genres",
        zeroifnull((year - 2000) / 10).alias("decades"),
        year.isNull().alias("undated"),
    )


def apply_average_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a ``predicted`` average rating column to ``features``."""
    return model.transform(features).select(
        *features.columns, clip_to_scale(col("prediction")).alias("predicted")
    )


def predict_averages(
    lake: Lake, movies: DataFrame, ratings: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Train on genres and release year to predict average ratings, including for films with few or no ratings."""
    eligible_totals = film_totals(ratings.filter(is_valid_rating())).filter(
        col("rating_count") >= min_ratings
    )
    features = build_catalog_features(movies).join(
        eligible_totals.select("movie_id", mean_rating().alias("label")),
        "movie_id",
        "left",
    )
    stages = [
        HashingTF(
            inputCol="genres",
            outputCol="genre_flags",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["genre_flags", "decades", "undated"], outputCol="features"
        ),
        LinearRegression(regParam=0.002, standardization=False, maxIter=30, tol=1e-5),
    ]
    model, features = _fit_and_save(
        lake, AVERAGE_MODEL, Pipeline(stages=stages), features
    )
    predictions = (
        apply_average_model(model, features)
        if model
        else features.withColumn("predicted", lit(MID_STARS))
    )
    return predictions.select(
        "movie_id", "subset", col("label").alias("actual"), "predicted"
    )


def build_word_features(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build features for the genre model: hashed words from each film's titles and tags."""
    titles = movies.select(
        "movie_id", col("title").alias("text"), lit(True).alias("in_catalog")
    )
    texts = drop_null_rows(
        titles.union(tags.select("movie_id", "tag_text", lit(False))), "movie_id"
    )
    words = texts.withColumn(
        "word", explode_outer(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    )
    word_bucket = when(
        col("word").isNotNull(),
        pmod(F.hash("word", "in_catalog"), lit(_WORD_HASH_BUCKETS)),
    )
    film_words = words.groupBy("movie_id").agg(
        collect_set(word_bucket).alias("words"), bool_or("in_catalog")
    )
    return (
        film_words.toDF("movie_id", "words", "in_catalog")
        .filter("in_catalog")
        .drop("in_catalog")
    )


def apply_genre_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a column to ``features`` with the ``probability`` that each film belongs to the genre."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features).select(
        *features.columns, probability.alias("probability")
    )


def predict_genre(
    lake: Lake, movies: DataFrame, tags: DataFrame, genre: str
) -> DataFrame:
    """Train a classifier for ``genre`` on titles and tags, and score all films to help fill in missing genres."""
    genre_label = when(col("genres") != "", in_genre(col("genres"), genre))
    labels = movies.groupBy("movie_id").agg(
        bool_or(genre_label).cast("double").alias("label")
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="binomial",
            regParam=0.002,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        ),
    ]
    features = build_word_features(movies, tags).join(labels, "movie_id")
    model, features = _fit_and_save(
        lake, GENRE_MODEL, Pipeline(stages=stages), features
    )
    predictions = (
        apply_genre_model(model, features)
        if model
        else features.withColumn("probability", lit(0.5))
    )
    return predictions.select(
        "movie_id",
        "subset",
        col("label").cast("boolean").alias("in_genre"),
        "probability",
    )


def _assign_split() -> Column:
    return (
        when(col("label").isNull(), "unlabelled")
        .when(col("movie_id") % 5 == 0, "test")
        .otherwise("train")
    )


def _fit_and_save(
    lake: Lake, name: str, pipeline: Pipeline, df: DataFrame
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit the pipeline on the training split and save it.

    Return the model (None if the split is empty) and ``df`` with a ``subset`` column.
    """
    df = materialize(df.withColumn("subset", _assign_split()))
    train_df = df.filter(col("subset") == "train")
    if train_df.isEmpty():
        log.warning(
            "no film to train %s on; every film gets the neutral prediction", name
        )
        return None, df
    model = pipeline.fit(train_df)
    versions = LoadDirectory(lake, name)
    versions.commit(
        versions.latest() + 1, lambda model_dir: model.save(str(model_dir / "pipeline"))
    )
    return model, df
