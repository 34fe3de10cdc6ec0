-- The 5 titles with the most ratings; movies sharing a title merge.
SELECT m.title, count(*) AS cnt, sum((r.rating * 10)::BIGINT)::DOUBLE / (10 * count(*)) AS avg_rt
FROM ratings r JOIN movies m USING (movieId)
GROUP BY m.title
ORDER BY cnt DESC, title ASC NULLS FIRST
LIMIT 5
