"""DuckDB SQL equivalents of the queries in ``reelyard.operators.queries``."""

from reelyard import sql_fragments as sql

LIST_GENRE_MOVIES = (
    "SELECT movie_id, title, genres FROM movies WHERE regexp_matches(genres, 'Sci-Fi')"
)

SPLIT_TITLE_YEAR = f"""
    SELECT movie_id, full_title, {sql.NAME} AS title, {sql.YEAR} AS "year"
    FROM (SELECT movie_id, {sql.FULL_TITLE} AS full_title FROM movies)
"""

GENRE_RATINGS_SORTED = f"""
    SELECT rank() OVER (ORDER BY "year" DESC NULLS LAST, title NULLS LAST) AS sort_rank, *
    FROM ({sql.genre_table("movies", "ratings", "Sci-Fi")})
    ORDER BY sort_rank
"""

GENRE_RATINGS_QUOTED = sql.genre_table(
    f"(SELECT {sql.MOVIE_FIELDS} FROM {sql.quoted(sql.lines('movie_lines', True), 3)})",
    f"(SELECT {sql.QUOTED_RATING_FIELDS} FROM {sql.quoted(sql.lines('rating_lines', True), 4)})",
    "Sci-Fi",
)
