-- Catalogue movies without any rating.
SELECT movieId, title, release_year FROM movies
WHERE movieId NOT IN (SELECT movieId FROM ratings)
ORDER BY release_year DESC NULLS LAST, movieId
