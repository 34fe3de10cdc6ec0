-- Per dictionary tag: movies scored, movies scored at least 0.8, mean relevance.
, c AS (
    SELECT tagId, count(DISTINCT movieId) AS movies_scored,
           count(DISTINCT CASE WHEN relevance >= 0.8 THEN movieId END) AS strong_movies,
           avg(relevance::DOUBLE) AS mean_relevance
    FROM genome_scores GROUP BY tagId
)
SELECT gt.tagId, gt.tag, coalesce(c.movies_scored, 0) AS movies_scored,
       coalesce(c.strong_movies, 0) AS strong_movies, c.mean_relevance
FROM genome_tags gt LEFT JOIN c USING (tagId)
