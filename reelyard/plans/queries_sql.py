"""DuckDB SQL equivalents of the queries in ``reelyard.plans.queries``."""

from reelyard import sql_fragments as sql

_FIRST_DELIVERY_FILTER = "file_name < 'ratings-2020'"


def _genre_table_sql(genre: str, file_filter: str = "true") -> str:
    return sql.genre_table(
        sql.plain_movies(header=True), sql.plain_ratings(file_filter), genre
    )


def _extract_sql(genre: str, file_filter: str = "true") -> str:
    return sql.title_averages(
        sql.plain_movies(header=False), sql.plain_alt_ratings(file_filter), genre
    )


def _escape_tsv_sql(value: str) -> str:
    return rf"coalesce(replace(replace({value}, '\', '\\'), chr(9), '\t'), '')"


_EXTRACT_COLUMNS = f"""
    {_escape_tsv_sql(sql.NAME)} AS title, {sql.integer(sql.YEAR)} AS "year", CAST(trunc(avrating) AS INTEGER) AS rating
"""

SCAN_MOVIES_FOLDER = f"SELECT * FROM {sql.plain_movies(header=True)}"

SCAN_RATINGS_FOLDER = (
    f"SELECT user_id, movie_id, rating, rated_epoch FROM {sql.plain_ratings()}"
)

SCAN_RATINGS_ALT_FOLDER = (
    f"SELECT user_id, movie_id, rating, rated_at FROM {sql.plain_alt_ratings()}"
)

RATING_SOURCE_FILES = f"""
    SELECT relative_path, count(*) AS row_count, count(*) - count(rating) AS null_ratings
    FROM (SELECT 'ratings/' || file_name AS relative_path, rating FROM {sql.plain_ratings()}
          UNION ALL
          SELECT 'ratings-alt/' || file_name, rating FROM {sql.plain_alt_ratings()})
    GROUP BY relative_path
"""

TRACE_GENRE_SOURCES = f"""
    SELECT {sql.FULL_TITLE} AS full_title, 'movies/' || m.file_name AS movie_path,
           'ratings/' || r.file_name AS rating_path,
           count(rating) AS rating_count, CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
    FROM (SELECT {sql.MOVIE_FIELDS}, file_name FROM {sql.plain(sql.lines("movie_lines", True))}) m
    JOIN {sql.plain_ratings()} r USING (movie_id)
    WHERE contains(genres, 'Sci-Fi')
    GROUP BY ALL
"""

GENRE_RATINGS_VARCHAR = sql.genre_table(
    f"(SELECT movie_id, left(title, 100) AS title, left(genres, 100) AS genres FROM {sql.plain_movies(header=False)})",
    sql.plain_alt_ratings(),
    "Comedy",
)

SCIFI_FROM_FOLDERS = _genre_table_sql("Sci-Fi")

SCIFI_FROM_TYPED_TABLES = sql.genre_table("movies", "ratings", "Sci-Fi")

REBUILD_GENRE_TABLE = f"""
    SELECT 'kept' AS stage, * FROM ({_genre_table_sql("Sci-Fi", _FIRST_DELIVERY_FILTER)})
    UNION ALL
    SELECT 'replaced', * FROM ({SCIFI_FROM_FOLDERS})
"""

BUILD_ALL_GENRE_TABLES = f"""
    SELECT genre, {sql.GENRE_COLUMNS}
    FROM (SELECT genre, {sql.FULL_TITLE} AS full_title, avg(rating) AS avrating
          FROM (SELECT movie_id, title, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies)
          JOIN ratings USING (movie_id)
          WHERE genre <> ''
          GROUP BY 1, 2)
"""

REEXPORT_GENRE_TABLE = (
    f"SELECT unnest(['table', 'file']) AS source, * FROM ({_genre_table_sql('Horror')})"
)

AUDIT_STALE_EXPORT = f"""
    WITH exported AS ({_genre_table_sql("Sci-Fi", _FIRST_DELIVERY_FILTER)}), rebuilt AS ({SCIFI_FROM_FOLDERS})
    SELECT unnest(['export', 'published']) AS output_name,
           (SELECT count(*) FROM exported) AS row_count,
           (SELECT count(*) FROM (FROM rebuilt EXCEPT ALL FROM exported)) AS missing_rows,
           (SELECT count(*) FROM (FROM exported EXCEPT ALL FROM rebuilt)) AS extra_rows
"""

EXTRACT_GENRE_TSV = f"SELECT {_EXTRACT_COLUMNS} FROM {_extract_sql('Comedy')}"

EXTRACT_GENRE_FULL_TITLE = f"""
    SELECT row_number() OVER (ORDER BY {sql.YEAR} DESC NULLS LAST, full_title) AS line_no,
           {_escape_tsv_sql("full_title")} AS title, {_escape_tsv_sql(sql.YEAR)} AS "year", avrating
    FROM {_extract_sql("Comedy")}
"""

REEXTRACT_GENRE_TSV = f"""
    SELECT 1 AS run_no, {_EXTRACT_COLUMNS} FROM {_extract_sql("Action", _FIRST_DELIVERY_FILTER)}
    UNION ALL
    SELECT 2, {_EXTRACT_COLUMNS} FROM {_extract_sql("Action")}
"""

EXTRACT_REQUESTED_GENRES = rf"""
    WITH accepted AS MATERIALIZED (
        SELECT min(table_name) AS table_name, genre
        FROM genre_requests
        WHERE regexp_full_match(table_name, '[a-z][a-z0-9_]*')
          AND regexp_full_match(genre, '[A-Za-z-]+(\|[A-Za-z-]+)*')
          AND NOT list_has_any([table_name, genre], ['movies', 'ratings', 'ratings-alt'])
        GROUP BY genre)
    SELECT table_name, {_EXTRACT_COLUMNS}
    FROM (SELECT table_name, {sql.FULL_TITLE} AS full_title, avg(rating) AS avrating
          FROM {sql.plain_movies(header=False)} m
          JOIN accepted ON regexp_matches(m.genres, accepted.genre)
          JOIN {sql.plain_alt_ratings()} r USING (movie_id)
          GROUP BY 1, 2)
"""

QUERY_REOPENED_LAKE = f"""
    SELECT table_name, {sql.integer('"year"')} AS release_year, count(*) AS title_count, avg(avrating) AS mean_rating
    FROM (SELECT unnest(['scifi', 'export']) AS table_name, "year", avrating FROM ({SCIFI_FROM_FOLDERS})
          UNION ALL
          SELECT 'comedy', {sql.YEAR}, trunc(avrating) FROM {_extract_sql("Comedy")})
    GROUP BY ALL
"""

RUN_ALL_FLOWS = f"""
    SELECT 'build_movies' AS output_name, count(*) AS row_count FROM {sql.lines("movie_lines", True)}
    UNION ALL SELECT 'build_ratings', count(*) FROM {sql.lines("rating_lines", True)}
    UNION ALL SELECT 'extract_movies', count(*) FROM {sql.lines("movie_lines", False)}
    UNION ALL SELECT 'extract_ratings', count(*) FROM {sql.lines("rating_alt_lines", False)}
    UNION ALL SELECT unnest(['scifi', 'export', 'published']), count(*) FROM ({SCIFI_FROM_FOLDERS})
    UNION ALL SELECT 'comedy', count(*) FROM {_extract_sql("Comedy")}
"""

SAVE_QUERY_RESULT = "SELECT movie_id, nullif(title, '') AS title, genres FROM movies WHERE contains(genres, 'Comedy')"

LAND_RATING_FOLDERS = f"""
    SELECT 'ratings' AS folder, user_id, movie_id, rating, CAST({sql.epoch_seconds("rated_at")} AS VARCHAR) AS time_text
    FROM ratings
    UNION ALL
    SELECT 'ratings-alt', user_id, movie_id, rating, strftime(rated_at, '%Y-%m-%d %H:%M:%S') FROM ratings
"""

INGEST_MOVIE_FILES = f"""
    SELECT file_name,
           CASE WHEN f IS NULL THEN 'malformed' WHEN movie_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
           movie_id,
           CASE WHEN movie_id IS NOT NULL THEN title END AS title,
           CASE WHEN movie_id IS NOT NULL THEN genres END AS genres,
           CASE WHEN movie_id IS NULL THEN line END AS raw_line
    FROM (SELECT *, {sql.MOVIE_FIELDS} FROM {sql.quoted(sql.lines("movie_lines", True), 3)})
"""

INGEST_RATING_FILES = f"""
    SELECT status,
           CAST(year(make_timestamp(CASE WHEN status = 'ok' THEN rated_epoch END * 1000000)) AS INTEGER) AS rating_year,
           count(*) AS line_count,
           sum(rating) FILTER (WHERE status = 'ok') AS rating_sum
    FROM (SELECT *, CASE WHEN f IS NULL THEN 'malformed'
                         WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                         WHEN rating IS NULL OR rating < 0.5 OR rating > 5 THEN 'bad_rating'
                         WHEN rated_epoch >= 0 AND rated_epoch < epoch(TIMESTAMP '2100-01-01') THEN 'ok'
                         ELSE 'bad_time' END AS status
          FROM (SELECT f, {sql.QUOTED_RATING_FIELDS} FROM {sql.quoted(sql.lines("rating_lines", True), 4)}))
    GROUP BY 1, 2
"""

LOAD_NEW_RATING_FILES = f"""
    SELECT file_name, CASE WHEN {_FIRST_DELIVERY_FILTER} THEN 1 ELSE 2 END AS load_no,
           count(r.file_name) AS row_count, CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
    FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN {sql.plain_ratings()} r USING (file_name)
    GROUP BY 1
"""

REFRESH_GENRE_TABLE = f"""
    SELECT {sql.GENRE_COLUMNS}, rating_count FROM {sql.title_averages("movies", sql.UPDATED_RATINGS, "Sci-Fi")}
"""

UPSERT_MOVIE_CATALOG = f"SELECT * FROM {sql.UPDATED_MOVIES}"

UPSERT_RATINGS = """
    SELECT *
    FROM (SELECT user_id, movie_id, rating, rated_at, CAST(NULL AS BIGINT) AS update_id FROM ratings
          UNION ALL
          SELECT user_id, movie_id, rating, rated_at, update_id FROM rating_updates)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""
