"""Report queries over the datasets in a data directory. Reports that store or export results use a new scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.lake import Lake
from reelyard.operators.genre_ratings import COMEDY, SCI_FI
from reelyard.reports import (
    audits,
    dashboards,
    estimates,
    features,
    relations,
    text_audits,
)
from reelyard.sinks.exports import export_table
from reelyard.sinks.formats import PARQUET, QUOTED_CSV
from reelyard.sinks.tables import SnapshotTable
from reelyard.sources import layouts
from reelyard.sources.datasets import load, load_all
from reelyard.sources.delimited import read_archive
from reelyard.sources.lines import read_archive_lines

# Gzip files are not splittable (one task reads each), so limit exported files to a few tens of megabytes.
_ROWS_PER_GZIP_FILE = 1_000_000


def _load_movies_and_ratings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "movies", "ratings")


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of movie count, rating count and average per genre and release year."""
    summary = dashboards.year_summary(*_load_movies_and_ratings(spark, data_dir))
    return SnapshotTable(Lake.scratch(spark), "genre_year_summary").replace(summary)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten top-rated movies with at least ten ratings."""
    return dashboards.top_movies(*_load_movies_and_ratings(spark, data_dir))


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's rating distribution."""
    return dashboards.rating_histogram(*_load_movies_and_ratings(spark, data_dir))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rating count and average per genre, with trailing 12-month and year-over-year metrics."""
    return dashboards.monthly_trend(*_load_movies_and_ratings(spark, data_dir))


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between pairs of genres."""
    return dashboards.compute_audience_overlap(
        *_load_movies_and_ratings(spark, data_dir)
    )


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average rating of movies in both genres of a pair with each genre's overall average."""
    return dashboards.pair_ratings(*_load_movies_and_ratings(spark, data_dir))


def genre_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention per genre, with cohorts defined by the year users first rated that genre."""
    return dashboards.cohort_retention(*_load_movies_and_ratings(spark, data_dir))


def top_tags_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top twenty tags by distinct user count."""
    return dashboards.get_top_tags(*load_all(spark, data_dir, "movies", "movie_tags"))


def movie_running_average(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Compute the cumulative average rating by day for each movie in a genre."""
    return dashboards.running_average(*_load_movies_and_ratings(spark, data_dir), genre)


def compare_scifi_comedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Sci-Fi and Comedy ratings by year among users who rated both."""
    return dashboards.compare_genres(
        *_load_movies_and_ratings(spark, data_dir), scifi=SCI_FI, comedy=COMEDY
    )


def audit_comma_titles(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Find movies wrongly excluded from or included in a genre table when lines are split on every comma."""
    movie_lines, rating_lines = load_all(spark, data_dir, "movie_lines", "rating_lines")
    ratings = read_archive(rating_lines, layouts.RATINGS)
    return text_audits.find_misparsed_comma_titles(
        read_archive_lines(movie_lines, header=True), ratings, genre
    )


def audit_half_star_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the integer rating column lowers each movie's average by truncating half stars."""
    return text_audits.measure_half_star_loss(
        read_archive_lines(load(spark, data_dir, "rating_lines"), header=True)
    )


def audit_unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values silently parsed as null under the table schema, by rating file, column and reason."""
    lines = read_archive_lines(load(spark, data_dir, "rating_lines"), header=True)
    return text_audits.count_unreadable_fields(lines, layouts.RATINGS)


def audit_title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose name or year the genre tables parse incorrectly, with the number of ratings affected."""
    return audits.miscut_titles(*_load_movies_and_ratings(spark, data_dir))


def audit_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of genre labels and count the movies that the genre tables miss as a result."""
    return audits.find_label_variants(*_load_movies_and_ratings(spark, data_dir))


def audit_repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of re-ratings and duplicate rows on each movie's average."""
    return audits.find_repeat_ratings(load(spark, data_dir, "ratings"))


def audit_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs whose rows the movie-rating join drops or fans out."""
    return audits.join_coverage(*_load_movies_and_ratings(spark, data_dir))


def audit_pooled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct movie IDs that are merged when grouping by title."""
    return audits.pooled_titles(*_load_movies_and_ratings(spark, data_dir))


def audit_unlisted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating messages sent while their movie was not in the catalog, with the reason it was missing."""
    return audits.find_unlisted_ratings(
        *load_all(spark, data_dir, "movies", "movie_updates", "rating_updates")
    )


def reconcile_rating_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings that differ between the source files of the build and extract flows."""
    main, alt = load_all(spark, data_dir, "rating_lines", "rating_alt_lines")
    return text_audits.diff_rating_folders(
        read_archive(main, layouts.RATINGS), read_archive(alt, layouts.RATINGS_ALT)
    )


def genre_table_changes(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Preview the changes that applying both feeds would make to a stale genre table."""
    inputs = load_all(
        spark, data_dir, "movies", "ratings", "movie_updates", "rating_updates"
    )
    return audits.find_pending_changes(*inputs, genre)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and over all time."""
    return estimates.estimate_audience_sizes(*_load_movies_and_ratings(spark, data_dir))


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-movie average ratings within each genre."""
    return estimates.estimate_rating_percentiles(
        *_load_movies_and_ratings(spark, data_dir)
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that account for more than 0.1% of all ratings, with estimated counts."""
    return estimates.estimate_most_rated(load(spark, data_dir, "ratings"))


def export_genre_rating_rows(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Export a genre's ratings with movie titles as gzipped CSV and read them back."""
    df = features.rating_rows(*_load_movies_and_ratings(spark, data_dir), genre)
    return export_table(
        Lake.scratch(spark),
        df,
        "genre_rating_rows",
        QUOTED_CSV,
        rows_per_file=_ROWS_PER_GZIP_FILE,
    )


def export_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings with point-in-time user and movie features as Parquet and read them back."""
    df = features.point_in_time_features(
        *load_all(spark, data_dir, "ratings", "movie_tags")
    )
    return export_table(Lake.scratch(spark), df, "point_in_time_features", PARQUET)


def export_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-movie catalog, rating and tag features as Parquet and read them back."""
    df = features.movie_features(
        *load_all(spark, data_dir, "movies", "ratings", "movie_tags")
    )
    return export_table(Lake.scratch(spark), df, "movie_features", PARQUET)


def export_user_genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's activity and average rating per genre as Parquet and read them back."""
    df = features.user_genre_features(*_load_movies_and_ratings(spark, data_dir))
    return export_table(Lake.scratch(spark), df, "user_genre_features", PARQUET)


def similar_genre_movies(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """For each movie in a genre, find the five movies in that genre with the most similar set of fans."""
    return relations.find_similar_movies(
        *_load_movies_and_ratings(spark, data_dir), genre
    )


def genre_affinity_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies of any genre by their affinity with the Sci-Fi audience."""
    scores = relations.compute_genre_affinity(
        *_load_movies_and_ratings(spark, data_dir), SCI_FI
    )
    return scores.withColumnRenamed("in_genre", "is_scifi")


def linked_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movie IDs linked by shared current or historical titles."""
    return relations.find_title_groups(
        *load_all(spark, data_dir, "movies", "movie_updates")
    )
