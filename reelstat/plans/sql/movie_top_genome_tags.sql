-- Per scored movie, its 10 most relevant dictionary tags.
SELECT s.movieId, s.tag_rank, s.tagId, gt.tag, s.relevance FROM (
    SELECT movieId, tagId, relevance,
           (row_number() OVER (PARTITION BY movieId ORDER BY relevance DESC, tagId))::INTEGER AS tag_rank
    FROM genome_scores
) s LEFT JOIN genome_tags gt USING (tagId)
WHERE s.tag_rank <= 10
