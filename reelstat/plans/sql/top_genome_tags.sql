-- The 30 highest relevance scores of at least 0.8.
SELECT m.title, gt.tag, s.relevance
FROM genome_scores s JOIN movies m USING (movieId) JOIN genome_tags gt USING (tagId)
WHERE s.relevance >= 0.8
ORDER BY s.relevance DESC, s.movieId, s.tagId
LIMIT 30
