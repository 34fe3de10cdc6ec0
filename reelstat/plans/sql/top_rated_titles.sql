-- The 10 best-rated titles with at least 200 ratings.
SELECT m.title, count(*) AS total_ratings, ((200 * sum((r.rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM ratings r JOIN movies m USING (movieId)
GROUP BY m.title HAVING count(*) >= 200
ORDER BY avg_rating DESC, title ASC NULLS FIRST
LIMIT 10
