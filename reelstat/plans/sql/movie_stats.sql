-- Every catalogue movie with its rating count, mean, minimum and maximum.
, ms AS (
    SELECT movieId, count(*) AS n, sum((rating * 10)::BIGINT) AS s10, min(rating) AS mn, max(rating) AS mx
    FROM ratings GROUP BY movieId
)
SELECT m.movieId, m.title, m.release_year, coalesce(ms.n, 0) AS rating_count,
       ms.s10::DOUBLE / (10 * ms.n) AS avg_rating, ms.mn AS min_rating, ms.mx AS max_rating
FROM movies m LEFT JOIN ms USING (movieId)
