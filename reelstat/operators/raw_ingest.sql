-- Rows read and null cells (all columns but line_no) per raw source, after the missing-value rules.
SELECT 'movies' AS source, count(*) AS "rows",
       sum((movieId IS NULL)::INT + (title IS NULL)::INT + (genres IS NULL)::INT) AS missing_cells FROM in_movies
UNION ALL
SELECT 'ratings', count(*), sum((userId IS NULL)::INT + (movieId IS NULL)::INT + (rating IS NULL)::INT + ("timestamp" IS NULL)::INT) FROM in_ratings
UNION ALL
SELECT 'tags', count(*), sum((userId IS NULL)::INT + (movieId IS NULL)::INT + (tag IS NULL)::INT + ("timestamp" IS NULL)::INT) FROM in_tags
UNION ALL
SELECT 'links', count(*), sum((movieId IS NULL)::INT + (imdbId IS NULL)::INT + (tmdbId IS NULL)::INT) FROM in_links
UNION ALL
SELECT 'genome_tags', count(*), sum((tagId IS NULL)::INT + (tag IS NULL)::INT) FROM in_genome_tags
UNION ALL
SELECT 'genome_scores', count(*), sum((movieId IS NULL)::INT + (tagId IS NULL)::INT + (relevance IS NULL)::INT) FROM in_genome_scores
