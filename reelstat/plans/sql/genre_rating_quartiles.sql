, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- Exact interpolated quartiles of the ratings in each genre.
SELECT g.genreName, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating,
       round(quantile_cont(rating::DOUBLE, 0.25), 3) AS p25_rating,
       round(quantile_cont(rating::DOUBLE, 0.5), 3) AS median_rating,
       round(quantile_cont(rating::DOUBLE, 0.75), 3) AS p75_rating
FROM p JOIN genres g USING (genreId)
GROUP BY g.genreName
ORDER BY avg_rating DESC, genreName
