-- Rated movies, volume and mean per release decade.
SELECT ((m.release_year // 10) * 10)::INTEGER AS decade, count(DISTINCT r.movieId) AS movie_count,
       count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM ratings r JOIN movies m USING (movieId)
WHERE m.release_year IS NOT NULL
GROUP BY decade ORDER BY decade
