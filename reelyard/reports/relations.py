"""Reports on relationships between movies, based on shared fans or shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, try_divide

from reelyard.functions.titles import full_title
from reelyard.operators.components import connected_components
from reelyard.operators.films import drop_null_rows, genre_film_ids, distinct_likes
from reelyard.operators.neighbours import find_similar_films
from reelyard.operators.propagation import RatingGraph
from reelyard.operators.skew import join_skewed
from reelyard.session import materialize


def find_similar_movies(
    movies: DataFrame, ratings: DataFrame, genre: str, count: int = 5
) -> DataFrame:
    """Return each movie's nearest neighbours within a genre, by Jaccard similarity of the users who like them."""
    genre_ratings = join_skewed(
        ratings.select("user_id", "movie_id", "rating"),
        genre_film_ids(movies, genre),
        "movie_id",
    )
    return find_similar_films(distinct_likes(genre_ratings), count)


def compute_genre_affinity(
    movies: DataFrame,
    ratings: DataFrame,
    genre: str,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return each liked movie's affinity to a genre's audience as ``(movie_id, in_genre, score)``.

    The score is personalised PageRank. The random walk starts at a liked movie in the genre, moves to
    a user who likes it and then to a movie they like, and restarts with probability ``restart_prob``.
    Scores sum to 1. The result is empty if no movie in the genre has any likes.
    """
    seeds = genre_film_ids(movies, genre).withColumn("in_genre", lit(True))
    edges = join_skewed(
        distinct_likes(ratings), seeds, "movie_id", "left", sample_from=ratings
    ).fillna({"in_genre": False})
    graph = RatingGraph(
        materialize(edges).withColumns({"weight": lit(1.0), "base": lit(0.0)})
    )
    liked_movies = materialize(
        graph.edges.groupBy("movie_id").agg(
            bool_or("in_genre").alias("in_genre"), F.count("*").alias("fans")
        )
    )
    # A movie's value is the PageRank mass it sends along each edge to a user who likes it.
    seed_mass = col("in_genre").cast("double")
    degree = col("fans")
    terms = {
        "value_0": seed_mass / degree,
        "base_0": restart_prob * seed_mass / degree,
        "factor_0": (1 - restart_prob) / degree,
    }
    values = graph.propagate(
        liked_movies.withColumns(terms), dampings=[0], times=iterations
    )
    movie_mass = liked_movies.join(values, "movie_id").withColumn(
        "mass", col("value_0") * degree
    )
    # Propagation is linear, so every seed starts with mass 1 and the scores are normalised afterwards.
    seed_count = liked_movies.filter("in_genre").count()
    scores = movie_mass.select(
        "movie_id", "in_genre", try_divide("mass", lit(seed_count)).alias("score")
    )
    return scores.filter(lit(seed_count > 0))


def find_title_groups(movies: DataFrame, movie_updates: DataFrame) -> DataFrame:
    """Return ``(movie_id, group_id, group_size)`` for ids transitively linked by a current or past title.

    Genre tables group by title, so they can mix the ratings of these ids. Each id is linked only
    to the minimum id for a title, which gives the same connected components as linking every pair.
    """
    all_movies = drop_null_rows(
        movies.select("movie_id", "title").union(
            movie_updates.select("movie_id", "title")
        ),
        "movie_id",
    )
    titles = all_movies.select(
        col("movie_id").alias("a"), full_title(col("title")).alias("title")
    ).filter("title != ''")
    shared_titles = (
        titles.groupBy("title")
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter("b < highest")
    )
    components = connected_components(join_skewed(titles, shared_titles, "title")).toDF(
        "movie_id", "group_id", "group_size"
    )
    movie_groups = (
        all_movies.select("movie_id").distinct().join(components, "movie_id", "left")
    )
    return movie_groups.select(
        "movie_id",
        coalesce("group_id", "movie_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
