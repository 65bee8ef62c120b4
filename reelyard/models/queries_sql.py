"""DuckDB reference SQL for the bias-adjusted ratings. Trained models are tested on held-out accuracy instead."""


def _sweep_sql(iteration: int) -> str:
    return f"""
        films_{iteration} AS MATERIALIZED (
            SELECT movie_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
            FROM usable JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
        users_{iteration} AS MATERIALIZED (
            SELECT user_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
            FROM usable JOIN films_{iteration} USING (movie_id) GROUP BY user_id)"""


BIAS_ADJUSTED_MOVIE_RATINGS = f"""
    WITH usable AS MATERIALIZED (
        SELECT user_id, movie_id, rating, avg(rating) OVER () AS mean
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
    users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM usable),
    {",".join(_sweep_sql(iteration) for iteration in range(1, 11))}
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avrating, mean + shift AS adjusted_rating
    FROM usable JOIN films_10 USING (movie_id)
    GROUP BY movie_id, mean, shift
"""
