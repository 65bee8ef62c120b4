"""DuckDB SQL equivalents of the report queries in this package. Approximate queries have no exact equivalent."""

from reelyard import sql_fragments as sql

_FILMS = rf"""(
    SELECT movie_id, min(title) AS title,
           min(try_cast(regexp_extract({sql.trimmed("title")}, '\(([0-9]{{4}})\)$', 1) AS INTEGER)) AS release_year
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

_GENRE_RATINGS = f"(SELECT * FROM ratings JOIN {sql.FILM_GENRES} USING (movie_id) WHERE rating IS NOT NULL)"

_SCIFI_IDS = "(SELECT movie_id FROM movies WHERE movie_id IS NOT NULL AND contains(genres, 'Sci-Fi'))"

_LIKES = """(
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating >= 4)"""

GENRE_YEAR_SUMMARY = f"""
    SELECT CASE WHEN grouping(release_year) = 1 THEN 'genre' ELSE 'year' END AS grain, genre, release_year,
           count(DISTINCT movie_id) AS film_count,
           count(DISTINCT movie_id) FILTER (WHERE rating IS NOT NULL) AS rated_films,
           count(rating) AS rating_count, avg(rating) AS avrating
    FROM {_FILMS} JOIN {sql.FILM_GENRES} USING (movie_id) LEFT JOIN ratings USING (movie_id)
    GROUP BY GROUPING SETS ((genre, release_year), (genre))
"""

TOP_MOVIES_PER_GENRE = f"""
    SELECT genre,
           CAST(row_number() OVER (PARTITION BY genre ORDER BY avrating DESC, rating_count DESC, movie_id) AS INTEGER)
               AS place,
           movie_id, title, rating_count, avrating
    FROM (SELECT genre, movie_id, count(*) AS rating_count, avg(rating) AS avrating
          FROM {_GENRE_RATINGS} GROUP BY 1, 2 HAVING count(*) >= 10)
    JOIN {_FILMS} USING (movie_id)
    QUALIFY place <= 10
"""

GENRE_RATING_HISTOGRAM = f"""
    SELECT genre, rating, count(*) AS rating_count,
           count(*) / sum(count(*)) OVER (PARTITION BY genre) AS "share",
           sum(count(*)) OVER (PARTITION BY genre ORDER BY rating) / sum(count(*)) OVER (PARTITION BY genre)
               AS cumulative_share
    FROM {_GENRE_RATINGS} GROUP BY genre, rating
"""

GENRE_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT genre, CAST(date_trunc('month', rated_at) AS DATE) AS month_start, count(*) AS n, sum(rating) AS total
        FROM {_GENRE_RATINGS} WHERE rated_at IS NOT NULL GROUP BY 1, 2)
    SELECT m.genre, m.month_start, m.n AS rating_count, m.total / m.n AS avrating,
           (SELECT sum(total) / sum(n) FROM months e
            WHERE e.genre = m.genre AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11)
               AS trailing_avrating,
           m.n / (SELECT n FROM months e
                  WHERE e.genre = m.genre AND date_diff('month', e.month_start, m.month_start) = 12) AS count_ratio
    FROM months m
"""

GENRE_AUDIENCE_OVERLAP = f"""
    WITH audience AS (
        SELECT *, count(*) OVER (PARTITION BY genre) AS users
        FROM (SELECT DISTINCT genre, user_id FROM {_GENRE_RATINGS} WHERE user_id IS NOT NULL))
    SELECT a.genre AS genre_a, b.genre AS genre_b, a.users AS users_a, b.users AS users_b,
           count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS overlap
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.genre < b.genre
    GROUP BY 1, 2, 3, 4
"""

GENRE_PAIR_RATINGS = f"""
    WITH whole AS (SELECT genre, avg(rating) AS avrating FROM {_GENRE_RATINGS} GROUP BY genre)
    SELECT pairs.*, whole_a.avrating AS avrating_a, whole_b.avrating AS avrating_b
    FROM (SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS film_count,
                 count(rating) AS rating_count, avg(rating) AS avrating
          FROM {sql.FILM_GENRES} a JOIN {sql.FILM_GENRES} b USING (movie_id) LEFT JOIN ratings USING (movie_id)
          WHERE a.genre < b.genre GROUP BY 1, 2) pairs
    LEFT JOIN whole whole_a ON whole_a.genre = genre_a
    LEFT JOIN whole whole_b ON whole_b.genre = genre_b
"""

GENRE_COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT genre, user_id, CAST(year(rated_at) AS INTEGER) AS active_year
        FROM {_GENRE_RATINGS} WHERE user_id IS NOT NULL AND rated_at IS NOT NULL)
    SELECT *, active_users / first(active_users) OVER (PARTITION BY genre, cohort_year ORDER BY years_since)
                  AS retention
    FROM (SELECT genre, cohort_year, active_year - cohort_year AS years_since, count(*) AS active_users
          FROM (SELECT *, min(active_year) OVER (PARTITION BY genre, user_id) AS cohort_year FROM active)
          GROUP BY 1, 2, 3)
"""

TOP_TAGS_PER_GENRE = f"""
    SELECT genre,
           CAST(row_number() OVER (PARTITION BY genre ORDER BY count(DISTINCT user_id) DESC, tag) AS INTEGER) AS place,
           tag AS tag_text, count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS film_count
    FROM (SELECT user_id, movie_id, lower({sql.trimmed("tag_text")}) AS tag FROM movie_tags)
    JOIN {sql.FILM_GENRES} USING (movie_id)
    WHERE user_id IS NOT NULL AND tag <> ''
    GROUP BY genre, tag
    QUALIFY place <= 20
"""

MOVIE_RUNNING_AVERAGE = f"""
    SELECT movie_id, rated_on, day_count, CAST(sum(day_count) OVER so_far AS BIGINT) AS total_count,
           sum(total) OVER so_far / sum(day_count) OVER so_far AS running_avrating
    FROM (SELECT movie_id, CAST(rated_at AS DATE) AS rated_on, count(*) AS day_count, sum(rating) AS total
          FROM ratings WHERE movie_id IN {_SCIFI_IDS} AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_on)
"""

COMPARE_SCIFI_COMEDY = f"""
    SELECT rating_year, count(*) AS user_count, avg(scifi) AS scifi_mean, avg(comedy) AS comedy_mean,
           count(*) FILTER (WHERE scifi - comedy > 1e-9) AS prefer_scifi,
           count(*) FILTER (WHERE scifi - comedy < -1e-9) AS prefer_comedy,
           stddev_samp(scifi - comedy) / sqrt(count(*)) AS std_error
    FROM (SELECT user_id, CAST(year(rated_at) AS INTEGER) AS rating_year,
                 avg(rating) FILTER (WHERE movie_id IN {_SCIFI_IDS}) AS scifi,
                 avg(rating) FILTER (WHERE movie_id IN (SELECT movie_id FROM movies WHERE contains(genres, 'Comedy')))
                     AS comedy
          FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
    WHERE scifi IS NOT NULL AND comedy IS NOT NULL
    GROUP BY rating_year
"""

AUDIT_COMMA_TITLES = f"""
    SELECT CASE WHEN contains(genres, 'Sci-Fi') THEN 'lost' ELSE 'gained' END AS effect,
           movie_id, title, genres, plain_genres, coalesce(rating_rows, 0) AS rating_rows
    FROM (SELECT {sql.MOVIE_FIELDS}, {sql.text("string_split(line, ',')[3]")} AS plain_genres
          FROM {sql.quoted(sql.lines("movie_lines", True), 3)} WHERE f IS NOT NULL)
    LEFT JOIN (SELECT movie_id, count(*) AS rating_rows FROM {sql.plain_ratings()} GROUP BY 1) USING (movie_id)
    WHERE coalesce(contains(genres, 'Sci-Fi'), false) <> coalesce(contains(plain_genres, 'Sci-Fi'), false)
"""

AUDIT_HALF_STAR_LOSS = f"""
    SELECT movie_id, count(*) AS rating_count,
           count(*) FILTER (WHERE trim(split_part(f[3], '.', 2), '0') <> '') AS cut_count,
           avg(rating) AS whole_avrating, avg({sql.decimal("f[3]")}) AS exact_avrating
    FROM (SELECT f, {sql.RATING_FIELDS} FROM {sql.plain(sql.lines("rating_lines", True))})
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY movie_id
"""

AUDIT_UNREADABLE_FIELDS = rf"""
    SELECT file_name, column_name, count(*) AS row_count,
           count(*) FILTER (WHERE field IS NULL) AS missing,
           count(*) FILTER (WHERE field = '\N') AS marked_null,
           count(*) FILTER (WHERE field <> '\N' AND typed IS NULL) AS unreadable,
           min(field) FILTER (WHERE field <> '\N' AND typed IS NULL) AS example
    FROM (SELECT file_name, unnest(['user_id', 'movie_id', 'rating', 'rated_epoch']) AS column_name,
                 unnest(f[1:4]) AS field, unnest([user_id, movie_id, rating, rated_epoch]) AS typed
          FROM (SELECT *, {sql.RATING_FIELDS} FROM {sql.plain(sql.lines("rating_lines", True))}))
    GROUP BY file_name, column_name
"""

AUDIT_TITLE_YEARS = rf"""
    SELECT movie_id, full_title,
           CASE WHEN regexp_matches({sql.trimmed("full_title")}, '\(\d\d\d\d\)$') THEN 'padded'
                WHEN likely_year IS NOT NULL THEN 'year_elsewhere' ELSE 'no_year' END AS problem,
           {sql.YEAR} AS shown_year, likely_year,
           (SELECT count(rating) FROM ratings r WHERE r.movie_id = t.movie_id) AS rating_count
    FROM (SELECT *, try_cast(regexp_extract(full_title, '(?s).*\((\d\d\d\d)(\D|$)', 1) AS INTEGER) AS likely_year
          FROM (SELECT DISTINCT movie_id, {sql.FULL_TITLE} AS full_title FROM movies WHERE movie_id IS NOT NULL)) t
    WHERE NOT regexp_matches(full_title, '\(\d\d\d\d\)$')
"""

AUDIT_GENRE_LABELS = rf"""
    WITH variants AS (
        SELECT *, first(genre) OVER (PARTITION BY lower(regexp_replace(genre, '[^\pL\pN]', '', 'g'))
                                     ORDER BY film_count DESC, genre) AS usual_label
        FROM (SELECT genre, count(DISTINCT movie_id) AS film_count, count(rating) AS rating_count
              FROM {sql.FILM_GENRES} LEFT JOIN ratings USING (movie_id) GROUP BY genre)
        QUALIFY genre <> usual_label),
    found AS (
        SELECT genre, count(DISTINCT movie_id) FILTER (WHERE contains(genres, usual_label)) AS found_films
        FROM variants JOIN {sql.FILM_GENRES} USING (genre) JOIN movies USING (movie_id) GROUP BY genre)
    SELECT genre AS "label", usual_label, film_count - found_films AS missed_films, film_count, rating_count
    FROM variants JOIN found USING (genre)
"""

AUDIT_REPEAT_RATINGS = """
    SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
           avg(rating) AS avrating, avg(rating) FILTER (WHERE age = 1) AS latest_avrating
    FROM (SELECT *, row_number() OVER (PARTITION BY movie_id, user_id
                                       ORDER BY rated_at DESC NULLS LAST, rating DESC) AS age
          FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
    GROUP BY movie_id
    HAVING rating_count > rater_count
"""

AUDIT_JOIN_COVERAGE = """
    SELECT movie_id,
           CASE WHEN movie_id IS NULL THEN 'null_id' WHEN catalog_rows = 0 THEN 'orphan'
                WHEN rating_rows = 0 THEN 'unrated' WHEN catalog_rows > 1 THEN 'multiplied' END AS finding,
           catalog_rows, rating_rows,
           CASE WHEN movie_id IS NULL THEN 0 ELSE catalog_rows * rating_rows END AS joined_rows
    FROM (SELECT coalesce(m.movie_id, r.movie_id) AS movie_id,
                 coalesce(m.n, 0) AS catalog_rows, coalesce(r.n, 0) AS rating_rows
          FROM (SELECT movie_id, count(*) AS n FROM movies GROUP BY 1) m
          FULL JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1) r
                 ON m.movie_id IS NOT DISTINCT FROM r.movie_id)
    WHERE finding IS NOT NULL
"""

AUDIT_POOLED_TITLES = f"""
    SELECT full_title, movie_id, count(*) OVER pool AS id_count, count(rating) AS rating_count,
           avg(rating) AS own_avrating,
           sum(sum(rating)) OVER pool / nullif(sum(count(rating)) OVER pool, 0) AS pooled_avrating
    FROM (SELECT DISTINCT {sql.FULL_TITLE} AS full_title, movie_id
          FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL)
    LEFT JOIN ratings USING (movie_id)
    GROUP BY full_title, movie_id
    WINDOW pool AS (PARTITION BY full_title)
    QUALIFY id_count > 1
"""

AUDIT_UNLISTED_RATINGS = f"""
    SELECT update_id, movie_id, sent_at,
           CASE WHEN withdrawn THEN 'withdrawn'
                WHEN NOT withdrawn OR movie_id IN (SELECT movie_id FROM movies) THEN NULL
                WHEN movie_id IN (SELECT movie_id FROM movie_updates WHERE removed IS NOT TRUE) THEN 'listed_later'
                ELSE 'never_listed' END AS finding
    FROM {sql.RATING_MESSAGES}
    ASOF LEFT JOIN (SELECT movie_id, sent_at, arg_max(removed IS TRUE, update_id) AS withdrawn
                    FROM movie_updates GROUP BY 1, 2) USING (movie_id, sent_at)
    WHERE movie_id IS NOT NULL AND finding IS NOT NULL
"""

RECONCILE_RATING_FOLDERS = f"""
    SELECT user_id, movie_id, rating, rated_epoch,
           count(*) FILTER (WHERE is_main) AS main_count, count(*) FILTER (WHERE NOT is_main) AS alt_count
    FROM (SELECT user_id, movie_id, rating, rated_epoch, true AS is_main FROM {sql.plain_ratings()}
          UNION ALL
          SELECT user_id, movie_id, rating, {sql.epoch_seconds("rated_at")}, false FROM {sql.plain_alt_ratings()})
    WHERE movie_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING main_count <> alt_count
"""

GENRE_TABLE_CHANGES = f"""
    SELECT coalesce(o.full_title, n.full_title) AS full_title,
           CASE WHEN o.rating_count IS NULL THEN 'added' WHEN n.rating_count IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           coalesce(o.rating_count, 0) AS old_count, coalesce(n.rating_count, 0) AS new_count,
           o.avrating AS old_avrating, n.avrating AS new_avrating
    FROM {sql.title_averages("movies", "ratings", "Sci-Fi")} o
    FULL JOIN {sql.title_averages(sql.UPDATED_MOVIES, sql.UPDATED_RATINGS, "Sci-Fi")} n
           ON o.full_title IS NOT DISTINCT FROM n.full_title
    WHERE o.rating_count IS DISTINCT FROM n.rating_count OR abs(o.avrating - n.avrating) > 1e-9
"""

EXPORT_GENRE_RATING_ROWS = f"""
    SELECT movie_id, {sql.FULL_TITLE} AS full_title, user_id, rating, rated_at
    FROM movies JOIN ratings USING (movie_id) WHERE contains(genres, 'Sci-Fi')
"""

EXPORT_MOVIE_FEATURES = f"""
    SELECT f.movie_id,
           coalesce((SELECT string_agg(genre, '|' ORDER BY genre) FROM {sql.FILM_GENRES} g
                     WHERE g.movie_id = f.movie_id), '') AS genres,
           release_year, count(rating) AS rating_count, count(DISTINCT user_id) AS rater_count,
           avg(rating) AS avrating, median(rating) AS rating_median, stddev_samp(rating) AS rating_stddev,
           min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
           (SELECT count(tag_text) FROM movie_tags t WHERE t.movie_id = f.movie_id) AS tag_count
    FROM {_FILMS} f LEFT JOIN ratings r ON r.movie_id = f.movie_id AND rating IS NOT NULL
    GROUP BY f.movie_id, release_year
"""

EXPORT_USER_GENRE_FEATURES = f"""
    SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS avrating,
           user_avrating, count(*) / all_count AS "share"
    FROM {_GENRE_RATINGS}
    JOIN (SELECT user_id, count(rating) AS all_count, avg(rating) AS user_avrating FROM ratings GROUP BY 1)
         USING (user_id)
    GROUP BY user_id, genre, user_avrating, all_count
"""

SIMILAR_GENRE_MOVIES = f"""
    WITH fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM {_LIKES} WHERE movie_id IN {_SCIFI_IDS})
    SELECT movie_id,
           CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER)
               AS place,
           similar_movie_id, shared_fans, similarity
    FROM (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_fans,
                 count(*) / (a.n + b.n - count(*)) AS similarity
          FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 2)
    QUALIFY place <= 5
"""


def _pagerank_step_sql(step: int) -> str:
    return f"""
        users_{step} AS MATERIALIZED (
            SELECT user_id, sum(score / fans) / count(*) AS portion
            FROM likes JOIN films_{step - 1} USING (movie_id) GROUP BY user_id),
        films_{step} AS MATERIALIZED (
            SELECT movie_id, fans, is_scifi, 0.15 * score + 0.85 * sum(portion) AS score
            FROM likes JOIN users_{step} USING (user_id) JOIN films_0 USING (movie_id)
            GROUP BY movie_id, fans, is_scifi, score)"""


GENRE_AFFINITY_WALK = f"""
    WITH likes AS MATERIALIZED {_LIKES},
    films_0 AS MATERIALIZED (
        SELECT *, CAST(is_scifi AS DOUBLE) / nullif(count(*) FILTER (WHERE is_scifi) OVER (), 0) AS score
        FROM (SELECT movie_id, count(*) AS fans, movie_id IN {_SCIFI_IDS} AS is_scifi FROM likes GROUP BY movie_id)),
    {",".join(_pagerank_step_sql(step) for step in range(1, 11))}
    SELECT movie_id, is_scifi, score FROM films_10 WHERE score IS NOT NULL
"""

LINKED_TITLE_GROUPS = f"""
    WITH RECURSIVE titled AS (
        SELECT movie_id, nullif({sql.FULL_TITLE}, '') AS full_title
        FROM (SELECT movie_id, title FROM movies UNION SELECT movie_id, title FROM movie_updates)
        WHERE movie_id IS NOT NULL),
    links AS (SELECT a.movie_id AS here, b.movie_id AS there FROM titled a JOIN titled b USING (full_title)),
    reached(movie_id, source) AS (
        SELECT movie_id, movie_id FROM titled
        UNION
        SELECT there, source FROM reached JOIN links ON here = movie_id WHERE source < there)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT movie_id, min(source) AS group_id FROM reached GROUP BY movie_id)
"""

EXPORT_POINT_IN_TIME_FEATURES = """
    WITH taggers AS (
        SELECT DISTINCT movie_id, since, count(*) OVER (PARTITION BY movie_id ORDER BY since) AS tagger_count
        FROM (SELECT movie_id, min(tagged_at) AS since FROM movie_tags
              WHERE user_id IS NOT NULL AND tagged_at IS NOT NULL GROUP BY movie_id, user_id))
    SELECT user_id, r.movie_id, rating, rated_at,
           count(*) OVER by_user AS user_rating_count, avg(rating) OVER by_user AS user_avrating,
           count(*) OVER by_film AS film_rating_count, avg(rating) OVER by_film AS film_avrating,
           coalesce(tagger_count, 0) AS tagger_count
    FROM (FROM ratings WHERE COLUMNS(*) IS NOT NULL) r
    ASOF LEFT JOIN taggers t ON r.movie_id = t.movie_id AND rated_at > since
    WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           by_film AS (PARTITION BY r.movie_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""
