-- Per genre, the best-rated movie among those with at least 50 ratings.
, ms AS (
    SELECT movieId, count(*) AS n, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating, sum((rating * 10)::BIGINT)::DOUBLE / (10 * count(*)) AS m
    FROM ratings GROUP BY movieId HAVING count(*) >= 50
),
ranked AS (
    SELECT mg.genreId, ms.*, row_number() OVER (PARTITION BY mg.genreId ORDER BY ms.m DESC, ms.n DESC, ms.movieId) AS rn
    FROM ms JOIN movie_genres mg USING (movieId)
)
SELECT g.genreName, mv.title, r.n AS total_ratings, r.avg_rating
FROM ranked r JOIN genres g USING (genreId) JOIN movies mv USING (movieId)
WHERE r.rn = 1
ORDER BY avg_rating DESC, genreName
