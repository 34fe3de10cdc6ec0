, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- One row per rating user: activity, range, span, genre breadth and bias.
, tot AS (SELECT count(*)::HUGEINT AS nn, sum((rating * 10)::BIGINT)::HUGEINT AS ss FROM ratings),
u AS (
    SELECT userId, count(*)::HUGEINT AS n, sum((rating * 10)::BIGINT)::HUGEINT AS s,
           min(rating) AS min_rating, max(rating) AS max_rating,
           min(rating_date) AS first_rating_date, max(rating_date) AS last_rating_date
    FROM ratings GROUP BY userId
),
b AS (SELECT userId, count(DISTINCT genreId) AS distinct_genres FROM p GROUP BY userId),
d AS (SELECT u.*, tot.nn, u.s * tot.nn - tot.ss * u.n AS dd FROM u, tot)
SELECT d.userId, n::BIGINT AS total_ratings, ((200 * s + n) // (2 * n)) / 1000.0 AS avg_rating,
       min_rating, max_rating, first_rating_date, last_rating_date,
       date_diff('day', first_rating_date::DATE, last_rating_date::DATE)::INTEGER AS active_days,
       coalesce(b.distinct_genres, 0) AS distinct_genres,
       sign(dd) * ((200 * abs(dd) + n * nn) // (2 * n * nn)) / 1000.0 AS bias_vs_global,
       CASE WHEN dd >= 5 * n * nn THEN 'Գեներոզ' WHEN dd <= -5 * n * nn THEN 'Խիստ' ELSE 'Միջին' END AS rater_type
FROM d LEFT JOIN b USING (userId)
