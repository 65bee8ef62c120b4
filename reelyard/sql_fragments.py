"""Pieces shared by the ``queries_sql`` modules.

Those modules state in DuckDB SQL, as plainly as possible, what the queries beside them return.
They expect a data folder's data sets as views. Tests compare each query with its statement; no
job runs them.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]*)?"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?"
_QUOTED_FIELD_PATTERN = '([^,"]*|"(?:[^"]|"")*")'


def trimmed(value: str) -> str:
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(field: str) -> str:
    return rf"nullif({field}, '\N')"


def integer(field: str, type_name: str = "INTEGER") -> str:
    whole_part = f"try_cast(split_part({field}, '.', 1) AS {type_name})"
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERN}') THEN {whole_part} END"


def decimal(field: str) -> str:
    number = f"try_cast({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERN}') AND isfinite({number}) THEN {number} END"


def timestamp(field: str) -> str:
    real = f"regexp_full_match({field}, '{_TIMESTAMP_PATTERN}') AND {field} >= '0001'"
    return f"CASE WHEN {real} THEN try_cast(left({field}, 26) AS TIMESTAMP) END"


def epoch_seconds(time: str) -> str:
    return f"CAST(epoch(date_trunc('second', {time})) AS BIGINT)"


def lines(archive: str, header: bool, files: str = "true") -> str:
    """``(file_name, line)`` for the data lines of the files that meet the condition ``files``."""
    return f"""(
        SELECT file_name, line
        FROM (SELECT file_name, rtrim(line, chr(13)) AS line,
                     row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
              FROM {archive} WHERE {files})
        WHERE line <> '' AND line_no > {int(header)})"""


def plain(data_lines: str) -> str:
    """``data_lines`` with the list ``f`` of their fields, split at every comma."""
    return f"(SELECT *, string_split(line, ',') AS f FROM {data_lines})"


def quoted(data_lines: str, count: int) -> str:
    """``data_lines`` with the list ``f`` of their unquoted fields, null for a malformed line."""
    pattern = "^" + ",".join([_QUOTED_FIELD_PATTERN] * count) + "$"
    fields = ", ".join(
        f"""replace(regexp_replace(regexp_extract(line, '{pattern}', {n}), '^"|"$', '', 'g'), '""', '"')"""
        for n in range(1, count + 1)
    )
    return f"(SELECT *, CASE WHEN regexp_matches(line, '{pattern}') THEN [{fields}] END AS f FROM {data_lines})"


MOVIE_FIELDS = (
    f"{integer('f[1]')} AS movie_id, {text('f[2]')} AS title, {text('f[3]')} AS genres"
)
_IDS = f"{integer('f[1]')} AS user_id, {integer('f[2]')} AS movie_id"
RATING_FIELDS = (
    f"{_IDS}, {integer('f[3]')} AS rating, {integer('f[4]', 'BIGINT')} AS rated_epoch"
)
QUOTED_RATING_FIELDS = (
    f"{_IDS}, {decimal('f[3]')} AS rating, {integer('f[4]', 'BIGINT')} AS rated_epoch"
)
ALT_RATING_FIELDS = (
    f"{_IDS}, {integer('f[3]')} AS rating, {timestamp('f[4]')} AS rated_at"
)


def plain_movies(header: bool) -> str:
    return f"(SELECT {MOVIE_FIELDS} FROM {plain(lines('movie_lines', header))})"


def plain_ratings(files: str = "true") -> str:
    return f"(SELECT {RATING_FIELDS}, file_name FROM {plain(lines('rating_lines', True, files))})"


def plain_alt_ratings(files: str = "true") -> str:
    return f"(SELECT {ALT_RATING_FIELDS}, file_name FROM {plain(lines('rating_alt_lines', False, files))})"


FULL_TITLE = """replace(title, '"', '')"""
NAME = "left(full_title, greatest(length(full_title) - 6, 0))"
YEAR = f"""CASE WHEN length({trimmed("full_title")}) < 5 THEN ''
                ELSE replace(right({trimmed("full_title")}, 5), ')', '') END"""
GENRE_COLUMNS = f'{NAME} AS title, {YEAR} AS "year", avrating'


def title_averages(movies: str, ratings: str, genre: str) -> str:
    """``(full_title, avrating, rating_count)`` for a genre."""
    return f"""(
        SELECT {FULL_TITLE} AS full_title, avg(rating) AS avrating, count(rating) AS rating_count
        FROM {movies} m JOIN {ratings} r USING (movie_id)
        WHERE regexp_matches(genres, '{genre}')
        GROUP BY 1)"""


def genre_table(movies: str, ratings: str, genre: str) -> str:
    return f"SELECT {GENRE_COLUMNS} FROM {title_averages(movies, ratings, genre)}"


FILM_GENRES = """(
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE movie_id IS NOT NULL AND genre <> '')"""

RATING_MESSAGES = "(SELECT DISTINCT * FROM rating_updates)"

UPDATED_RATINGS = f"(SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM {RATING_MESSAGES})"

UPDATED_MOVIES = """(
    SELECT movie_id, title, genres, CAST(NULL AS BIGINT) AS update_id
    FROM movies m WHERE NOT EXISTS (SELECT 1 FROM movie_updates u WHERE u.movie_id = m.movie_id)
    UNION ALL
    SELECT movie_id, title, genres, update_id
    FROM (SELECT * FROM movie_updates WHERE movie_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY sent_at DESC, update_id DESC) = 1)
    WHERE removed IS NOT TRUE)"""
