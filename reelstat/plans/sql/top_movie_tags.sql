-- The 50 most frequent (title, tag) pairs over all tags; remakes merge by title.
SELECT m.title, t.tag, count(*) AS tag_count
FROM tags t JOIN movies m USING (movieId)
GROUP BY m.title, t.tag
ORDER BY tag_count DESC, title ASC NULLS FIRST, tag
LIMIT 50
