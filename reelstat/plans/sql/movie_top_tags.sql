-- Per tagged movie, its 5 most applied tags.
SELECT movieId, tag_rank, tag, tag_count FROM (
    SELECT movieId, tag, count(*) AS tag_count,
           (row_number() OVER (PARTITION BY movieId ORDER BY count(*) DESC, tag))::INTEGER AS tag_rank
    FROM tags GROUP BY movieId, tag
) WHERE tag_rank <= 5
