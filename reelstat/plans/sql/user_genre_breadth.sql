, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- The 20 users who rated the most genres.
SELECT userId, count(DISTINCT genreId) AS distinct_genres, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM p GROUP BY userId
ORDER BY distinct_genres DESC, total_ratings DESC, userId
LIMIT 20
