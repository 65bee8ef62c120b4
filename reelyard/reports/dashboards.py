"""Per-genre metrics for dashboards.

A movie is a non-null catalog ID, and its genres are the union of the labels on all its rows, so
duplicate catalog rows cause no join fan-out. Unless user-level detail is needed, ratings are
pre-aggregated per movie before joining. Window functions run only over rows already aggregated
by rating value, day or year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lower,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    trunc,
    when,
    year,
)

from reelyard.functions.text import trim
from reelyard.functions.times import month_index
from reelyard.functions.titles import in_genre
from reelyard.operators.films import (
    drop_null_rows,
    film_genres,
    films,
    genre_film_ids,
    join_genres,
)
from reelyard.operators.genre_ratings import (
    film_totals,
    mean_rating,
    rating_total_aggregates,
    totals,
)
from reelyard.operators.ranking import top_n_per_group
from reelyard.operators.skew import join_skewed, partition_by_key

# Means within this tolerance are treated as equal, to allow for floating-point error.
MEAN_TOLERANCE = 1e-9


def year_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize movies and ratings per genre and release year (grain ``year``) and per genre (grain ``genre``)."""
    movie_totals = (
        films(movies)
        .join(film_totals(ratings), "movie_id", "left")
        .withColumn("genre", explode("genres"))
    )
    summary = movie_totals.groupingSets(
        [["genre", "release_year"], ["genre"]], "genre", "release_year"
    ).agg(
        when(grouping("release_year") == 1, "genre").otherwise("year").alias("grain"),
        F.count("*").alias("film_count"),
        count_if(col("rating_count") > 0).alias("rated_films"),
        *rating_total_aggregates(),
    )
    return summary.select(
        "grain",
        "genre",
        "release_year",
        "film_count",
        "rated_films",
        "rating_count",
        mean_rating().alias("avrating"),
    )


def top_movies(
    movies: DataFrame, ratings: DataFrame, count: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return each genre's top-rated movies with at least ``min_ratings`` ratings, breaking ties by most ratings."""
    eligible = (
        film_totals(ratings)
        .filter(col("rating_count") >= min_ratings)
        .withColumn("avrating", mean_rating())
    )
    candidates = (
        films(movies).join(eligible, "movie_id").withColumn("genre", explode("genres"))
    )
    ranked = top_n_per_group(
        candidates,
        ["genre"],
        [desc("avrating"), desc("rating_count"), "movie_id"],
        count,
    )
    return ranked.select(
        "genre", "place", "movie_id", "title", "rating_count", "avrating"
    )


def rating_histogram(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's rating distribution, with the share and cumulative share of each rating value."""
    movie_counts = (
        drop_null_rows(ratings, "rating").groupBy("movie_id", "rating").count()
    )
    counts_with_genre = movie_counts.join(film_genres(movies), "movie_id")
    histogram = counts_with_genre.groupBy("genre", "rating").agg(
        F.sum("count").alias("rating_count")
    )
    genre_window = Window.partitionBy("genre")
    total = F.sum("rating_count").over(genre_window)
    return histogram.withColumns(
        {
            "share": col("rating_count") / total,
            "cumulative_share": F.sum("rating_count").over(
                genre_window.orderBy("rating")
            )
            / total,
        }
    )


def monthly_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's monthly count and average, trailing 12-month average and year-over-year count ratio."""
    month_start = trunc(col("rated_at").cast("date"), "month").alias("month_start")
    movie_totals = (
        drop_null_rows(ratings, "rating", "rated_at")
        .groupBy("movie_id", month_start)
        .agg(*totals())
    )
    monthly_totals = (
        movie_totals.join(film_genres(movies), "movie_id")
        .groupBy("genre", "month_start")
        .agg(*rating_total_aggregates())
    )
    month_window = Window.partitionBy("genre").orderBy("month")
    trailing_window = month_window.rangeBetween(-11, 0)
    prior_year_window = month_window.rangeBetween(-12, -12)
    return monthly_totals.withColumn("month", month_index(col("month_start"))).select(
        "genre",
        "month_start",
        "rating_count",
        mean_rating().alias("avrating"),
        (
            F.sum("rating_sum").over(trailing_window)
            / F.sum("rating_count").over(trailing_window)
        ).alias("trailing_avrating"),
        (col("rating_count") / F.sum("rating_count").over(prior_year_window)).alias(
            "count_ratio"
        ),
    )


def compute_audience_overlap(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute audience sizes, shared users and Jaccard similarity for each genre pair with a user in common."""
    raters = drop_null_rows(ratings, "user_id", "rating").select("user_id", "movie_id")
    user_genres = (
        join_genres(raters, movies)
        .groupBy("user_id")
        .agg(sort_array(collect_set("genre")).alias("genres"))
    )
    pairs = _aggregate_genre_pairs(
        user_genres.groupBy("genres").count(), F.sum("count").alias("shared_users")
    )
    pair_stats = _add_single_genre_measures(pairs, "shared_users", "users")
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return pair_stats.select(
        "genre_a",
        "genre_b",
        "users_a",
        "users_b",
        "shared_users",
        (col("shared_users") / union_size).alias("overlap"),
    )


def pair_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare the average rating of movies in both genres of a pair with each genre's overall average."""
    movie_totals = films(movies).join(film_totals(ratings), "movie_id", "left")
    genre_sets = movie_totals.groupBy("genres").agg(
        F.count("*").alias("film_count"), *rating_total_aggregates()
    )
    pairs = _aggregate_genre_pairs(
        genre_sets, F.sum("film_count").alias("film_count"), *rating_total_aggregates()
    )
    pair_stats = _add_single_genre_measures(
        pairs.withColumn("avrating", mean_rating()), "avrating", "avrating"
    )
    return pair_stats.select(
        "genre_a",
        "genre_b",
        "film_count",
        "rating_count",
        "avrating",
        "avrating_a",
        "avrating_b",
    )


def _aggregate_genre_pairs(genre_sets: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by every pair ``genre_a <= genre_b`` in the sorted ``genres`` array.

    The input has one row per distinct set of genres, so pairs are generated once per set rather
    than once per user or movie.
    """
    exploded = genre_sets.select("*", posexplode("genres").alias("position", "genre_a"))
    remaining_genres = F.slice("genres", col("position") + 1, size("genres"))
    return (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(*aggregates)
    )


def _add_single_genre_measures(
    pairs: DataFrame, measure: str, prefix: str
) -> DataFrame:
    """Add each genre's overall ``measure``, taken from its self-pair, to the other pairs, then drop the self-pairs."""
    is_self_pair = col("genre_a") == col("genre_b")
    genre_measure = F.max(when(is_self_pair, col(measure)))
    measure_columns = {
        f"{prefix}_{side}": genre_measure.over(Window.partitionBy(f"genre_{side}"))
        for side in "ab"
    }
    return pairs.withColumns(measure_columns).filter(~is_self_pair)


def cohort_retention(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute yearly retention per genre, with cohorts defined by the year users first rated that genre."""
    activity = drop_null_rows(ratings, "user_id", "rating", "rated_at").select(
        "user_id", "movie_id", year("rated_at").alias("year")
    )
    genre_activity = join_genres(activity, movies).select("genre", "user_id", "year")
    active_years = partition_by_key(
        genre_activity, "user_id", sample_from=activity
    ).distinct()
    cohort_activity = active_years.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("genre", "user_id"))
    )
    years_since = (col("year") - col("cohort_year")).alias("years_since")
    counts = cohort_activity.groupBy("genre", "cohort_year", years_since).agg(
        F.count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("genre", "cohort_year"))
    return counts.withColumn("retention", col("active_users") / cohort_size)


def get_top_tags(movies: DataFrame, tags: DataFrame, count: int = 20) -> DataFrame:
    """Return each genre's top tags by distinct user count, ignoring case and surrounding whitespace."""
    tag_text = lower(trim(col("tag_text"))).alias("tag_text")
    normalized_tags = drop_null_rows(tags, "user_id").select(
        "user_id", "movie_id", tag_text
    )
    tag_counts = (
        join_genres(normalized_tags.filter(col("tag_text") != ""), movies)
        .groupBy("genre", "tag_text")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count_distinct("movie_id").alias("film_count"),
        )
    )
    ranked = top_n_per_group(
        tag_counts, ["genre"], [desc("user_count"), "tag_text"], count
    )
    return ranked.select("genre", "place", "tag_text", "user_count", "film_count")


def running_average(movies: DataFrame, ratings: DataFrame, genre: str) -> DataFrame:
    """Compute the cumulative average rating of each movie in a genre for every day on which it was rated."""
    rated_on = col("rated_at").cast("date").alias("rated_on")
    valid_ratings = drop_null_rows(ratings, "rating", "rated_at").select(
        "movie_id", "rating", rated_on
    )
    genre_ratings = join_skewed(
        valid_ratings, genre_film_ids(movies, genre), "movie_id", "left_semi"
    )
    daily_totals = genre_ratings.groupBy("movie_id", "rated_on").agg(*totals())
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("rated_on")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("rating_count").over(cumulative_window)
    return daily_totals.select(
        "movie_id",
        "rated_on",
        col("rating_count").alias("day_count"),
        total_count.alias("total_count"),
        (F.sum("rating_sum").over(cumulative_window) / total_count).alias(
            "running_avrating"
        ),
    )


def compare_genres(movies: DataFrame, ratings: DataFrame, **genres: str) -> DataFrame:
    """Compare two genres by year among users who rated both, weighting each user equally.

    Pass the genres as ``name=pattern``. The names are used in the output column names.
    """
    if len(genres) != 2:
        raise ValueError("give exactly two genres, as name=pattern")
    genre_a, genre_b = genres
    genre_flags = [
        bool_or(in_genre(col("genres"), pattern)).alias(name)
        for name, pattern in genres.items()
    ]
    matching_movies = (
        movies.groupBy("movie_id").agg(*genre_flags).filter(col(genre_a) | col(genre_b))
    )
    valid_ratings = drop_null_rows(ratings, "user_id", "rating", "rated_at").select(
        "user_id", "movie_id", "rating", year("rated_at").alias("rating_year")
    )
    user_means = (
        partition_by_key(
            join_skewed(valid_ratings, matching_movies, "movie_id"),
            "user_id",
            sample_from=valid_ratings,
        )
        .groupBy("user_id", "rating_year")
        .agg(*(avg(when(col(name), col("rating"))).alias(name) for name in genres))
    )
    mean_diff = col(genre_a) - col(genre_b)
    return (
        drop_null_rows(user_means, genre_a, genre_b)
        .groupBy("rating_year")
        .agg(
            F.count("*").alias("user_count"),
            *(avg(name).alias(f"{name}_mean") for name in genres),
            count_if(mean_diff > MEAN_TOLERANCE).alias(f"prefer_{genre_a}"),
            count_if(mean_diff < -MEAN_TOLERANCE).alias(f"prefer_{genre_b}"),
            (stddev_samp(mean_diff) / sqrt(F.count("*"))).alias("std_error"),
        )
    )
