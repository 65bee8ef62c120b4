"""DuckDB reference SQL for the results of the streaming queries once all input has been processed."""

from reelyard import sql_fragments as sql

STREAM_RATING_FILES = sql.genre_table(
    sql.plain_movies(header=True), sql.plain_ratings(), "Sci-Fi"
)

STREAM_GENRE_TABLE = sql.genre_table(sql.UPDATED_MOVIES, sql.UPDATED_RATINGS, "Sci-Fi")

STREAM_LAND_UPDATES = f"""
    SELECT update_id,
           CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'incomplete'
                WHEN sent_at > rated_at + INTERVAL 24 HOUR THEN 'late'
                ELSE 'on_time' END AS status,
           sent_at, user_id, movie_id, rating, rated_at
    FROM {sql.RATING_MESSAGES}
"""

STREAM_DAILY_GENRE_ACTIVITY = f"""
    SELECT genre, CAST(rated_at AS DATE) AS rated_on, count(*) AS rating_count, avg(rating) AS avrating
    FROM {sql.RATING_MESSAGES} JOIN {sql.FILM_GENRES} USING (movie_id)
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY 1, 2
"""

STREAM_LATEST_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at, update_id,
           count(*) OVER (PARTITION BY user_id, movie_id) AS message_count
    FROM {sql.RATING_MESSAGES}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, update_id DESC) = 1
"""

STREAM_RATING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE AS opens
        FROM {sql.RATING_MESSAGES} WHERE user_id IS NOT NULL AND rated_at IS NOT NULL)
    SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at,
           count(*) AS message_count, avg(rating) AS avrating
    FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM marked)
    GROUP BY user_id, sitting
"""

STREAM_TAGGED_RATINGS = """
    SELECT user_id, movie_id, tag_text, tagged_at, rating, rated_at
    FROM movie_tags JOIN ratings USING (user_id, movie_id)
    WHERE rated_at BETWEEN tagged_at - INTERVAL 1 HOUR AND tagged_at + INTERVAL 1 HOUR
"""
