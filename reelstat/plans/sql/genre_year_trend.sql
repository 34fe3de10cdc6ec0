, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- Volume, mean and distinct users per genre and calendar year of rating.
SELECT g.genreName, year(p.rating_date)::INTEGER AS rating_year, count(*) AS total_ratings,
       ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating, count(DISTINCT p.userId) AS distinct_users
FROM p JOIN genres g USING (genreId)
GROUP BY g.genreName, rating_year
ORDER BY g.genreName, rating_year
