, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- Volume, reach and mean per genre; a rating counts once per genre of its movie.
SELECT g.genreName, count(*) AS total_ratings, count(DISTINCT p.userId) AS distinct_users,
       count(DISTINCT p.movieId) AS movie_count, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM p JOIN genres g USING (genreId)
GROUP BY g.genreName
ORDER BY total_ratings DESC, genreName
