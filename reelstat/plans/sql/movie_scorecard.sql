-- One row per catalogue movie: rating statistics, reach, tags, genres, external ids.
, ms AS (
    SELECT movieId, count(*) AS n, sum((rating * 10)::BIGINT) AS s10, min(rating) AS mn, max(rating) AS mx,
           stddev_samp(rating::DOUBLE) AS sd, count(DISTINCT userId) AS du,
           min(rating_date) AS fd, max(rating_date) AS ld
    FROM ratings GROUP BY movieId
),
tc AS (SELECT movieId, count(*) AS c FROM tags GROUP BY movieId),
gc AS (SELECT movieId, count(*) AS c FROM movie_genres GROUP BY movieId)
SELECT m.movieId, m.title, m.release_year, coalesce(ms.n, 0) AS rating_count,
       ms.s10::DOUBLE / (10 * ms.n) AS avg_rating, ms.mn AS min_rating, ms.mx AS max_rating,
       ms.sd AS rating_stddev, coalesce(ms.du, 0) AS distinct_users, ms.fd AS first_rating_date,
       ms.ld AS last_rating_date, coalesce(tc.c, 0) AS tag_count, coalesce(gc.c, 0) AS genre_count,
       coalesce(l.imdbId <> '', false) AS has_imdb, coalesce(l.tmdbId <> '', false) AS has_tmdb
FROM movies m LEFT JOIN ms USING (movieId) LEFT JOIN tc USING (movieId)
LEFT JOIN gc USING (movieId) LEFT JOIN links l USING (movieId)
