-- Volume and mean per release year from 1950 on, for years with at least 1000 ratings.
SELECT m.release_year, count(DISTINCT r.movieId) AS movie_count, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM ratings r JOIN movies m USING (movieId)
WHERE m.release_year IS NOT NULL AND m.release_year >= 1950
GROUP BY m.release_year HAVING count(*) >= 1000
ORDER BY m.release_year
