-- Violations of keys, references, ranges, required values and widths in the clean tables.
SELECT 'movies' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT movieId FROM movies GROUP BY movieId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'genres' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT genreId FROM genres GROUP BY genreId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'movie_genres' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT movieId, genreId FROM movie_genres GROUP BY movieId, genreId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'links' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT movieId FROM links GROUP BY movieId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'genome_tags' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT tagId FROM genome_tags GROUP BY tagId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'genome_scores' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT movieId, tagId FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'ratings' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT ratingId FROM ratings GROUP BY ratingId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'tags' AS tbl, 'pk' AS check_name, (SELECT count(*) FROM (SELECT tagId FROM tags GROUP BY tagId HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'genres', 'unique_genreName', (SELECT count(*) FROM (SELECT genreName FROM genres GROUP BY genreName HAVING count(*) > 1))
UNION ALL
SELECT 'movie_genres', 'fk_movieId', (SELECT count(*) FROM movie_genres c WHERE NOT EXISTS (SELECT 1 FROM movies p WHERE p.movieId = c.movieId))
UNION ALL
SELECT 'movie_genres', 'fk_genreId', (SELECT count(*) FROM movie_genres c WHERE NOT EXISTS (SELECT 1 FROM genres p WHERE p.genreId = c.genreId))
UNION ALL
SELECT 'links', 'fk_movieId', (SELECT count(*) FROM links c WHERE NOT EXISTS (SELECT 1 FROM movies p WHERE p.movieId = c.movieId))
UNION ALL
SELECT 'genome_scores', 'fk_movieId', (SELECT count(*) FROM genome_scores c WHERE NOT EXISTS (SELECT 1 FROM movies p WHERE p.movieId = c.movieId))
UNION ALL
SELECT 'genome_scores', 'fk_tagId', (SELECT count(*) FROM genome_scores c WHERE NOT EXISTS (SELECT 1 FROM genome_tags p WHERE p.tagId = c.tagId))
UNION ALL
SELECT 'ratings', 'fk_movieId', (SELECT count(*) FROM ratings c WHERE NOT EXISTS (SELECT 1 FROM movies p WHERE p.movieId = c.movieId))
UNION ALL
SELECT 'tags', 'fk_movieId', (SELECT count(*) FROM tags c WHERE NOT EXISTS (SELECT 1 FROM movies p WHERE p.movieId = c.movieId))
UNION ALL
SELECT 'movies', 'not_null_movieId', (SELECT count(*) FROM movies WHERE movieId IS NULL)
UNION ALL
SELECT 'movies', 'not_null_title', (SELECT count(*) FROM movies WHERE title IS NULL)
UNION ALL
SELECT 'movies', 'width_title', (SELECT count(*) FROM movies WHERE length(title) > 500)
UNION ALL
SELECT 'genres', 'not_null_genreId', (SELECT count(*) FROM genres WHERE genreId IS NULL)
UNION ALL
SELECT 'genres', 'not_null_genreName', (SELECT count(*) FROM genres WHERE genreName IS NULL)
UNION ALL
SELECT 'genres', 'width_genreName', (SELECT count(*) FROM genres WHERE length(genreName) > 100)
UNION ALL
SELECT 'movie_genres', 'not_null_movieId', (SELECT count(*) FROM movie_genres WHERE movieId IS NULL)
UNION ALL
SELECT 'movie_genres', 'not_null_genreId', (SELECT count(*) FROM movie_genres WHERE genreId IS NULL)
UNION ALL
SELECT 'links', 'not_null_movieId', (SELECT count(*) FROM links WHERE movieId IS NULL)
UNION ALL
SELECT 'links', 'width_imdbId', (SELECT count(*) FROM links WHERE length(imdbId) > 20)
UNION ALL
SELECT 'links', 'width_tmdbId', (SELECT count(*) FROM links WHERE length(tmdbId) > 20)
UNION ALL
SELECT 'genome_tags', 'not_null_tagId', (SELECT count(*) FROM genome_tags WHERE tagId IS NULL)
UNION ALL
SELECT 'genome_tags', 'not_null_tag', (SELECT count(*) FROM genome_tags WHERE tag IS NULL)
UNION ALL
SELECT 'genome_tags', 'width_tag', (SELECT count(*) FROM genome_tags WHERE length(tag) > 500)
UNION ALL
SELECT 'genome_scores', 'range_relevance', (SELECT count(*) FROM genome_scores WHERE relevance IS NOT NULL AND NOT relevance BETWEEN 0 AND 1)
UNION ALL
SELECT 'genome_scores', 'not_null_movieId', (SELECT count(*) FROM genome_scores WHERE movieId IS NULL)
UNION ALL
SELECT 'genome_scores', 'not_null_tagId', (SELECT count(*) FROM genome_scores WHERE tagId IS NULL)
UNION ALL
SELECT 'genome_scores', 'not_null_relevance', (SELECT count(*) FROM genome_scores WHERE relevance IS NULL)
UNION ALL
SELECT 'ratings', 'range_rating', (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND NOT rating BETWEEN 0.5 AND 5.0)
UNION ALL
SELECT 'ratings', 'not_null_ratingId', (SELECT count(*) FROM ratings WHERE ratingId IS NULL)
UNION ALL
SELECT 'ratings', 'not_null_userId', (SELECT count(*) FROM ratings WHERE userId IS NULL)
UNION ALL
SELECT 'ratings', 'not_null_movieId', (SELECT count(*) FROM ratings WHERE movieId IS NULL)
UNION ALL
SELECT 'ratings', 'not_null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)
UNION ALL
SELECT 'ratings', 'not_null_rating_date', (SELECT count(*) FROM ratings WHERE rating_date IS NULL)
UNION ALL
SELECT 'tags', 'not_null_tagId', (SELECT count(*) FROM tags WHERE tagId IS NULL)
UNION ALL
SELECT 'tags', 'not_null_userId', (SELECT count(*) FROM tags WHERE userId IS NULL)
UNION ALL
SELECT 'tags', 'not_null_movieId', (SELECT count(*) FROM tags WHERE movieId IS NULL)
UNION ALL
SELECT 'tags', 'not_null_tag', (SELECT count(*) FROM tags WHERE tag IS NULL)
UNION ALL
SELECT 'tags', 'not_null_tag_date', (SELECT count(*) FROM tags WHERE tag_date IS NULL)
UNION ALL
SELECT 'tags', 'width_tag', (SELECT count(*) FROM tags WHERE length(tag) > 500)
