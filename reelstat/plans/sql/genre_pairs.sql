-- The 20 most common genre pairs sharing a movie; genre1 has the lower id.
SELECT ga.genreName AS genre1, gb.genreName AS genre2, count(DISTINCT a.movieId) AS movie_count
FROM movie_genres a JOIN movie_genres b ON a.movieId = b.movieId AND a.genreId < b.genreId
JOIN genres ga ON ga.genreId = a.genreId JOIN genres gb ON gb.genreId = b.genreId
GROUP BY genre1, genre2
ORDER BY movie_count DESC, genre1, genre2
LIMIT 20
