-- Row count of each clean table.
SELECT 'movies' AS tbl, count(*) AS "rows" FROM movies
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'movie_genres', count(*) FROM movie_genres
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'genome_tags', count(*) FROM genome_tags
UNION ALL SELECT 'genome_scores', count(*) FROM genome_scores
