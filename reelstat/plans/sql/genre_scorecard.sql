, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- One row per genre: popularity, reach, rank by mean rating and quartiles.
, gs AS (
    SELECT genreId, count(*) AS total_ratings, count(DISTINCT userId) AS distinct_users,
           count(DISTINCT movieId) AS movie_count, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating,
           sum((rating * 10)::BIGINT)::DOUBLE / (10 * count(*)) AS m,
           round(quantile_cont(rating::DOUBLE, 0.25), 3) AS p25_rating,
           round(quantile_cont(rating::DOUBLE, 0.5), 3) AS median_rating,
           round(quantile_cont(rating::DOUBLE, 0.75), 3) AS p75_rating
    FROM p GROUP BY genreId
)
SELECT gs.genreId, g.genreName, total_ratings, distinct_users, movie_count, avg_rating,
       (rank() OVER (ORDER BY m DESC))::INTEGER AS rank_by_rating, p25_rating, median_rating, p75_rating
FROM gs JOIN genres g USING (genreId)
