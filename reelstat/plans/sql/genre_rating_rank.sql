, p AS (
    SELECT r.userId, r.movieId, r.rating, r.rating_date, mg.genreId
    FROM ratings r JOIN movie_genres mg USING (movieId)
)
-- Genres ranked by unrounded mean rating, with gaps after ties.
, gm AS (
    SELECT g.genreName, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating,
           sum((rating * 10)::BIGINT)::DOUBLE / (10 * count(*)) AS m
    FROM p JOIN genres g USING (genreId) GROUP BY g.genreName
)
SELECT genreName, total_ratings, avg_rating, (rank() OVER (ORDER BY m DESC))::INTEGER AS rank_by_rating
FROM gm
ORDER BY m DESC, rank_by_rating, genreName
