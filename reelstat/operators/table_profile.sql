-- Per raw source: rows, data columns, null cells, rows repeating another row.
SELECT 'movies' AS source, count(*) AS "rows", 3 AS "columns",
       sum((movieId IS NULL)::INT + (title IS NULL)::INT + (genres IS NULL)::INT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId, title, genres FROM in_movies)) AS duplicate_rows
FROM in_movies
UNION ALL
SELECT 'ratings', count(*), 4, sum((userId IS NULL)::INT + (movieId IS NULL)::INT + (rating IS NULL)::INT + ("timestamp" IS NULL)::INT),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM in_ratings))
FROM in_ratings
UNION ALL
SELECT 'tags', count(*), 4, sum((userId IS NULL)::INT + (movieId IS NULL)::INT + (tag IS NULL)::INT + ("timestamp" IS NULL)::INT),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, tag, "timestamp" FROM in_tags))
FROM in_tags
UNION ALL
SELECT 'links', count(*), 3, sum((movieId IS NULL)::INT + (imdbId IS NULL)::INT + (tmdbId IS NULL)::INT),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId, imdbId, tmdbId FROM in_links))
FROM in_links
UNION ALL
SELECT 'genome_tags', count(*), 2, sum((tagId IS NULL)::INT + (tag IS NULL)::INT),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT tagId, tag FROM in_genome_tags))
FROM in_genome_tags
UNION ALL
SELECT 'genome_scores', count(*), 3, sum((movieId IS NULL)::INT + (tagId IS NULL)::INT + (relevance IS NULL)::INT),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId, tagId, relevance FROM in_genome_scores))
FROM in_genome_scores
