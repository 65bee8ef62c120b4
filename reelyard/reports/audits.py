"""Data quality audits for records that the genre tables silently drop, merge or miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    contains,
    count_if,
    desc,
    exists,
    explode,
    first,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from reelyard.functions.text import trim
from reelyard.functions.titles import full_title, extract_title_year
from reelyard.operators.as_of import state_as_of
from reelyard.operators.differences import count_by_key_per_table
from reelyard.operators.feeds import deduplicate_messages, apply_movie_updates
from reelyard.operators.films import drop_null_rows, films
from reelyard.operators.genre_ratings import (
    film_totals,
    mean_rating,
    movies_by_genre,
    rating_total_aggregates,
    totals,
)
from reelyard.operators.skew import join_many_to_many, join_skewed
from reelyard.reports.dashboards import MEAN_TOLERANCE
from reelyard.session import materialize


def join_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find IDs that the movie-rating join drops (``null_id``, ``orphan``, ``unrated``) or fans out (``multiplied``)."""
    counts = count_by_key_per_table(
        ["movie_id"], catalog_rows=movies, rating_rows=ratings
    )
    is_null_id = col("movie_id").isNull()
    catalog_rows = col("catalog_rows")
    rating_rows = col("rating_rows")
    finding = (
        when(is_null_id, "null_id")
        .when(catalog_rows == 0, "orphan")
        .when(rating_rows == 0, "unrated")
        .when(catalog_rows > 1, "multiplied")
    )
    joined_rows = when(is_null_id, 0).otherwise(catalog_rows * rating_rows)
    return counts.filter(finding.isNotNull()).select(
        "movie_id",
        finding.alias("finding"),
        catalog_rows,
        rating_rows,
        joined_rows.alias("joined_rows"),
    )


def pooled_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movie IDs that share a title, with each ID's average rating and the title's pooled average."""
    titles = drop_null_rows(movies, "movie_id", "title").select(
        full_title(col("title")).alias("full_title"), "movie_id"
    )
    movie_totals = join_skewed(
        titles.distinct(), film_totals(ratings), "movie_id", "left", sample_from=titles
    )
    shared_titles = (
        movie_totals.groupBy("full_title")
        .agg(F.count("*").alias("id_count"), *rating_total_aggregates())
        .filter(col("id_count") > 1)
        .select("full_title", "id_count", mean_rating().alias("pooled_avrating"))
    )
    return join_skewed(
        movie_totals, shared_titles, "full_title", sample_from=titles
    ).select(
        "full_title",
        "movie_id",
        "id_count",
        zeroifnull("rating_count").alias("rating_count"),
        mean_rating().alias("own_avrating"),
        "pooled_avrating",
    )


def miscut_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles that the genre tables parse incorrectly because they do not end in ``(YYYY)``.

    Each is classified as ``padded`` (the year parses correctly but the name does not),
    ``year_elsewhere`` (a parenthesized year appears before the end) or otherwise ``no_year``.
    """
    title = col("full_title")
    year_suffix_regex = r"\([0-9]{4}\)\z"
    titles = drop_null_rows(movies, "movie_id").select(
        "movie_id", full_title(col("title")).alias("full_title")
    )
    malformed_titles = titles.filter(~title.rlike(year_suffix_regex)).distinct()
    likely_year = try_element_at(
        regexp_extract_all(title, lit(r"\(([0-9]{4})(?![0-9])")), lit(-1)
    ).cast("int")
    problem = when(trim(title).rlike(year_suffix_regex), "padded").when(
        likely_year.isNotNull(), "year_elsewhere"
    )
    return join_skewed(
        malformed_titles, film_totals(ratings), "movie_id", "left", sample_from=titles
    ).select(
        "movie_id",
        title,
        problem.otherwise("no_year").alias("problem"),
        extract_title_year(title).alias("shown_year"),
        likely_year.alias("likely_year"),
        zeroifnull("rating_count").alias("rating_count"),
    )


def find_label_variants(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find genre labels that differ from a more frequent, canonical label only in case, spacing or punctuation.

    ``missed_films`` counts the variant's movies that a genre table for the canonical label excludes
    because none of their labels contain it as a substring.
    """
    movie_labels = films(movies).select(
        "movie_id", "genres", explode("genres").alias("label")
    )
    normalized_label = lower(regexp_replace("label", r"[^\p{L}\p{N}]", ""))
    canonical_label = first("label").over(
        Window.partitionBy(normalized_label).orderBy(desc("count"), "label")
    )
    label_mapping = (
        movie_labels.groupBy("label")
        .count()
        .select("label", canonical_label.alias("usual_label"))
    )
    variants = materialize(label_mapping.filter(col("label") != col("usual_label")))
    is_missed = ~exists("genres", lambda label: contains(label, "usual_label"))
    return (
        join_skewed(movie_labels, variants, "label")
        .join(film_totals(ratings), "movie_id", "left")
        .groupBy("label", "usual_label")
        .agg(
            count_if(is_missed).alias("missed_films"),
            F.count("*").alias("film_count"),
            *rating_total_aggregates(),
        )
        .drop("rating_sum")
    )


def find_repeat_ratings(ratings: DataFrame) -> DataFrame:
    """For movies that a user rated more than once, compare the average of all ratings with that of each user's latest.

    Genre tables count every row, so re-ratings and duplicate records give a user extra weight.
    """
    valid_ratings = drop_null_rows(ratings, "user_id", "movie_id", "rating")
    latest_rating = F.max(struct("rated_at", "rating"))["rating"].alias("latest")
    movie_stats = (
        valid_ratings.groupBy("movie_id", "user_id")
        .agg(*totals(), latest_rating)
        .groupBy("movie_id")
        .agg(
            *rating_total_aggregates(),
            F.count("*").alias("rater_count"),
            avg("latest").alias("latest_avrating"),
        )
    )
    rerated = movie_stats.filter(col("rating_count") > col("rater_count")).withColumn(
        "avrating", mean_rating()
    )
    return rerated.select(
        "movie_id", "rating_count", "rater_count", "avrating", "latest_avrating"
    )


def find_pending_changes(
    movies: DataFrame,
    ratings: DataFrame,
    movie_updates: DataFrame,
    rating_updates: DataFrame,
    genre: str,
) -> DataFrame:
    """Find the titles in a genre table that would be ``added``, ``removed`` or ``changed`` by applying both feeds.

    The old and new tables are computed together so that the stored ratings are scanned only once.
    """
    stored_ratings = ratings.select("movie_id", "rating", lit(False).alias("from_feed"))
    feed_ratings = deduplicate_messages(rating_updates).select(
        "movie_id", "rating", lit(True)
    )
    movie_totals = (
        stored_ratings.union(feed_ratings)
        .groupBy("movie_id", "from_feed")
        .agg(*totals())
    )
    catalogs = movies.withColumn("side", lit("old")).unionByName(
        apply_movie_updates(movies, movie_updates).withColumn("side", lit("new"))
    )
    titles = movies_by_genre(catalogs, genre).select(
        "side", "movie_id", full_title(col("title")).alias("full_title")
    )
    joined = join_skewed(titles, movie_totals, "movie_id", sample_from=movies).filter(
        "side = 'new' OR NOT from_feed"
    )

    def build_side_aggregates(side: str) -> list[Column]:
        matches_side = col("side") == side
        total, count = (
            F.sum(when(matches_side, col(name)))
            for name in ("rating_sum", "rating_count")
        )
        return [
            count.alias(f"{side}_count"),
            try_divide(total, count).alias(f"{side}_avrating"),
        ]

    old_count = col("old_count")
    new_count = col("new_count")
    mean_changed = F.abs(col("old_avrating") - col("new_avrating")) > MEAN_TOLERANCE
    change_kind = (
        when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .when((old_count != new_count) | mean_changed, "changed")
    )
    changes = (
        joined.groupBy("full_title")
        .agg(*build_side_aggregates("old"), *build_side_aggregates("new"))
        .filter(change_kind.isNotNull())
    )
    return changes.select(
        "full_title",
        change_kind.alias("change_kind"),
        "old_count",
        "new_count",
        "old_avrating",
        "new_avrating",
    ).fillna(0, ["old_count", "new_count"])


def find_unlisted_ratings(
    movies: DataFrame, movie_updates: DataFrame, rating_updates: DataFrame
) -> DataFrame:
    """Find rating messages sent while their movie was not in the catalog, which a real-time join would drop.

    Each is classified by the movie's status: ``withdrawn``, ``listed_later`` or ``never_listed``.
    """
    messages = deduplicate_messages(
        drop_null_rows(rating_updates, "movie_id").select(
            "update_id", "movie_id", "sent_at"
        )
    )
    is_upsert = ~col("removed").eqNullSafe(True)
    changes = drop_null_rows(movie_updates, "movie_id").withColumn(
        "state", struct("update_id", is_upsert.alias("listed"))
    )
    states = state_as_of(
        drop_null_rows(rating_updates, "movie_id"), changes, "movie_id", "sent_at"
    )
    listing_counts = count_by_key_per_table(
        ["movie_id"], from_start=movies, by_feed=movie_updates.filter(is_upsert)
    )

    is_listed = col("state.listed")
    in_initial_catalog = col("from_start") > 0
    finding = (
        when(coalesce(is_listed, in_initial_catalog), None)
        .when(~is_listed, "withdrawn")
        .when(col("by_feed") > 0, "listed_later")
        .otherwise("never_listed")
    )
    enriched_states = join_skewed(
        states, listing_counts, "movie_id", "left", sample_from=rating_updates
    )
    unlisted = enriched_states.select(
        "movie_id", "sent_at", finding.alias("finding")
    ).filter("finding IS NOT NULL")
    return join_many_to_many(messages, unlisted, "movie_id", "sent_at").select(
        *messages.columns, "finding"
    )
