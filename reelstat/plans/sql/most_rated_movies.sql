-- The 10 movies with the most ratings.
, ms AS (SELECT movieId, count(*) AS n, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating FROM ratings GROUP BY movieId)
SELECT m.movieId, m.title, m.release_year, ms.n AS total_ratings, ms.avg_rating
FROM ms JOIN movies m USING (movieId)
ORDER BY total_ratings DESC, movieId
LIMIT 10
