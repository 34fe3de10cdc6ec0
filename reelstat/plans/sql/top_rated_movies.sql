-- Best-rated movies with at least 500 ratings, top 20.
, ms AS (
    SELECT movieId, count(*) AS n, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating, stddev_samp(rating::DOUBLE) AS sd
    FROM ratings GROUP BY movieId
)
SELECT m.movieId, m.title, m.release_year, ms.n AS total_ratings, ms.avg_rating, ms.sd AS rating_stddev
FROM ms JOIN movies m USING (movieId)
WHERE ms.n >= 500
ORDER BY avg_rating DESC, total_ratings DESC, movieId
LIMIT 20
