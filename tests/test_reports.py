"""Tests comparing reports with hand-computed results on small synthetic datasets."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from reelyard.reports import audits, dashboards, features, text_audits
from reelyard.session import create_small_df
from reelyard.sources import layouts
from reelyard.sources.datasets import SCHEMAS
from reelyard.sources.delimited import parse_lines
from tests.compare import assert_same_rows

LAST_YEAR = datetime(2024, 1, 5)


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def table(spark):
    return lambda name, *rows: create_small_df(spark, rows, SCHEMAS[name])


def test_pending_changes_include_title_with_same_count_but_different_average(table):
    movies = table(
        "movies",
        (1, "Moved", "War"),
        (2, "Gone", "War"),
        (3, "Same", "War"),
        (4, "Fresh", "War"),
    )
    ratings = table("ratings", (9, 1, 2.0, None), (9, 2, 5.0, None), (9, 3, 3.0, None))
    movie_updates = table(
        "movie_updates",
        (1, day(1), 1, None, None, True),
        (2, day(1), 2, "Moved", "War", None),
    )
    rating_updates = table("rating_updates", *[(1, day(1), 9, 4, None, None)] * 2)
    assert_same_rows(
        audits.find_pending_changes(
            movies, ratings, movie_updates, rating_updates, "War"
        ),
        [("Moved", "changed", 1, 1, 2.0, 5.0), ("Gone", "removed", 1, 0, 5.0, None)]
        + [("Fresh", "added", 0, 0, None, None)],
    )


def test_ratings_are_unlisted_before_movie_is_added_and_after_it_is_withdrawn(table):
    movie_updates = table(
        "movie_updates",
        (1, day(2), 5, "A", "War", None),
        (2, day(4), 5, None, None, True),
    )
    rating_updates = table(
        "rating_updates",
        *((n, day(n), 9, 5, 3.0, None) for n in (1, 2, 3, 4)),
        (9, day(3), 9, 6, 3.0, None),
    )
    result = audits.find_unlisted_ratings(
        table("movies"), movie_updates, rating_updates
    ).select("update_id", "finding")
    assert_same_rows(
        result, [(1, "listed_later"), (4, "withdrawn"), (9, "never_listed")]
    )


def test_only_some_label_variants_exclude_movies_from_genre_table(table):
    labels = ["Sci-Fi", "Sci-Fi", "SciFi", "War| Sci-Fi", "SciFi|Sci-Fi"]
    movies = table(
        "movies", *((movie_id, "A", genres) for movie_id, genres in enumerate(labels))
    )
    result = audits.find_label_variants(movies, table("ratings", (9, 2, 4.0, None)))
    assert_same_rows(
        result, [("SciFi", "Sci-Fi", 1, 2, 1), (" Sci-Fi", "Sci-Fi", 0, 1, 0)]
    )


def test_tags_are_lowercased_with_full_unicode_case_mapping(table):
    sigma = "\N{GREEK CAPITAL LETTER SIGMA}"
    dotted_i = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    texts = [f"{sigma}A{sigma}", f"{dotted_i}X"]
    tags = table("movie_tags", *((9, 1, f" {text}\t", None) for text in texts))
    result = dashboards.get_top_tags(table("movies", (1, "A", "War")), tags)
    assert_same_rows(result.select("tag_text"), [(text.lower(),) for text in texts])


@pytest.fixture
def movies(table):
    """Sample movies: movie 1 has two genres and a duplicate row, 2 and 3 share a title, and 4 is unrated."""
    duplicated_row = (1, "A (2000)", "War|Drama")
    return table(
        "movies",
        duplicated_row,
        duplicated_row,
        (2, "B (2001)", "War"),
        (3, '"B" (2001)', "Drama"),
        (4, "C (1999) ", "War"),
    )


@pytest.fixture
def ratings(table):
    """Sample ratings: user 7 rates movie 1 twice, movie 9 is not in the catalog, and the last rating is null."""
    user_7_rows = [(7, 1, 2.0, LAST_YEAR), (7, 1, 4.0, day(1)), (7, 2, 5.0, day(1))]
    return table(
        "ratings",
        *user_7_rows,
        (8, 1, 3.0, day(1)),
        (8, 3, 1.0, day(2)),
        (8, 9, 5.0, day(2)),
        (6, 2, None, day(3)),
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            dashboards.year_summary,
            [
                *[
                    ("year", "War", 2000, 1, 1, 3, 3.0),
                    ("year", "War", 2001, 1, 1, 1, 5.0),
                ],
                *[
                    ("year", "War", 1999, 1, 0, 0, None),
                    ("genre", "War", None, 3, 2, 4, 3.5),
                ],
                *[
                    ("year", "Drama", 2000, 1, 1, 3, 3.0),
                    ("year", "Drama", 2001, 1, 1, 1, 1.0),
                ],
                ("genre", "Drama", None, 2, 2, 4, 2.5),
            ],
        ),
        (
            partial(dashboards.top_movies, count=1, min_ratings=1),
            [("War", 1, 2, "B (2001)", 1, 5.0), ("Drama", 1, 1, "A (2000)", 3, 3.0)],
        ),
        (
            dashboards.rating_histogram,
            [
                (genre, min_rating + n, 1, 0.25, (n + 1) / 4)
                for genre, min_rating in [("War", 2.0), ("Drama", 1.0)]
                for n in range(4)
            ],
        ),
        (
            dashboards.monthly_trend,
            [
                *[
                    ("War", date(2024, 1, 1), 1, 2.0, 2.0, None),
                    ("War", date(2025, 1, 1), 3, 4.0, 4.0, 3.0),
                ],
                *[
                    ("Drama", date(2024, 1, 1), 1, 2.0, 2.0, None),
                    ("Drama", date(2025, 1, 1), 3, 8 / 3, 8 / 3, 3.0),
                ],
            ],
        ),
        (dashboards.pair_ratings, [("Drama", "War", 1, 3, 3.0, 2.5, 3.5)]),
        (
            dashboards.cohort_retention,
            [
                (genre, *cohort, 1, 1.0)
                for genre in ("War", "Drama")
                for cohort in [(2024, 0), (2024, 1), (2025, 0)]
            ],
        ),
        (
            partial(dashboards.running_average, genre="War"),
            [
                (1, LAST_YEAR.date(), 1, 1, 2.0),
                (1, day(1).date(), 2, 3, 3.0),
                (2, day(1).date(), 1, 1, 5.0),
            ],
        ),
        (
            partial(dashboards.compare_genres, war="War", drama="Drama"),
            [(2024, 1, 2.0, 2.0, 0, 0, None), (2025, 2, 3.75, 3.0, 2, 0, 0.25)],
        ),
        (
            audits.join_coverage,
            [
                (1, "multiplied", 2, 3, 6),
                (4, "unrated", 1, 0, 0),
                (9, "orphan", 0, 1, 0),
            ],
        ),
        (
            audits.pooled_titles,
            [("B (2001)", 2, 2, 1, 5.0, 3.0), ("B (2001)", 3, 2, 1, 1.0, 3.0)],
        ),
        (audits.miscut_titles, [(4, "C (1999) ", "padded", "1999", 1999, 0)]),
        (lambda _, ratings: audits.find_repeat_ratings(ratings), [(1, 3, 2, 3.0, 3.5)]),
        (
            partial(features.rating_rows, genre="^Drama"),
            [(3, "B (2001)", 8, 1.0, day(2))],
        ),
        (
            features.user_genre_features,
            [
                *[
                    (7, "War", 3, 11 / 3, 11 / 3, 1.0),
                    (7, "Drama", 2, 3.0, 11 / 3, 2 / 3),
                ],
                *[(8, "War", 1, 3.0, 3.0, 1 / 3), (8, "Drama", 2, 2.0, 3.0, 2 / 3)],
            ],
        ),
    ],
    ids=lambda case: getattr(getattr(case, "func", case), "__name__", ""),
)
def test_reports_match_hand_computed_results(movies, ratings, report, expected):
    assert_same_rows(report(movies, ratings), expected)


def test_audience_overlap_uses_jaccard_similarity(table, movies, ratings):
    war_only_df = table("ratings", (5, 2, 1.0, None))
    assert_same_rows(
        dashboards.compute_audience_overlap(movies, ratings.union(war_only_df)),
        [("Drama", "War", 2, 3, 2, 2 / 3)],
    )


def test_movie_features_for_rated_and_unrated_movies(table, movies, ratings):
    tags = table("movie_tags", (7, 1, "grim", None), (7, 1, None, None))
    assert_same_rows(
        features.movie_features(movies, ratings, tags).filter("movie_id IN (1, 4)"),
        [
            (1, "Drama|War", 2000, 3, 2, 3.0, 3.0, 1.0, LAST_YEAR, day(1), 1),
            (4, "War", 1999, 0, 0, *[None] * 5, 0),
        ],
    )


def test_point_in_time_features_use_only_strictly_earlier_events(table, ratings):
    tags = table(
        "movie_tags",
        (5, 1, None, LAST_YEAR),
        (5, 1, "again", LAST_YEAR),
        (6, 1, "too late", day(1)),
    )
    assert_same_rows(
        features.point_in_time_features(ratings, tags).drop("rated_at"),
        [
            *[
                (7, 1, 2.0, 0, None, 0, None, 0),
                (7, 1, 4.0, 1, 2.0, 1, 2.0, 1),
                (7, 2, 5.0, 1, 2.0, 0, None, 0),
            ],
            *[
                (8, 1, 3.0, 0, None, 1, 2.0, 1),
                (8, 3, 1.0, 1, 3.0, 0, None, 0),
                (8, 9, 5.0, 1, 3.0, 0, None, 0),
            ],
        ],
    )


def test_text_audits_on_sample_lines(spark, ratings):
    def make_lines_df(*lines):
        return create_small_df(
            spark, [("f", line) for line in lines], "file string, line string"
        )

    movie_lines = make_lines_df(
        '1,"A, The (2000)",War', '2,"Love, War (2001)",Drama', '3,"Plain (2002)",War'
    )
    result = text_audits.find_misparsed_comma_titles(
        movie_lines, ratings, "War"
    ).select("effect", "movie_id", "rating_rows")
    assert_same_rows(result, [("lost", 1, 3), ("gained", 2, 2)])

    # Synthetic rating lines; the last three are intentionally malformed.
    rating_lines = make_lines_df(
        "7,1,4.5,0", "7,1,3.0,0", "7,1,x,0", "7,1", r"7,1,\N,0"
    )
    assert_same_rows(
        text_audits.measure_half_star_loss(rating_lines), [(1, 2, 1, 3.5, 3.75)]
    )
    unreadable_df = text_audits.count_unreadable_fields(
        rating_lines, layouts.RATINGS
    ).filter("column_name = 'rating'")
    assert_same_rows(unreadable_df, [("f", "rating", 5, 1, 1, 1, "x")])

    main_df = parse_lines(
        make_lines_df("7,1,4,60", "7,1,4,60", "8,1,4,0"), layouts.RATINGS
    )
    alt_df = parse_lines(
        make_lines_df("7,1,4,1970-01-01 00:01:00", "8,1,4,1970-01-01 00:00:00"),
        layouts.RATINGS_ALT,
    )
    assert_same_rows(
        text_audits.diff_rating_folders(main_df, alt_df), [(7, 1, 4, 60, 2, 1)]
    )
