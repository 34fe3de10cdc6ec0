-- The 25 movies with at least 200 ratings whose ratings spread the widest.
, ms AS (
    SELECT movieId, count(*) AS n, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating, round(stddev_samp(rating::DOUBLE), 3) AS sd
    FROM ratings GROUP BY movieId
)
SELECT m.movieId, m.title, m.release_year, ms.n AS total_ratings, ms.avg_rating, ms.sd AS rating_stddev
FROM ms JOIN movies m USING (movieId)
WHERE ms.n >= 200
ORDER BY rating_stddev DESC, total_ratings DESC, movieId
LIMIT 25
