-- Users with at least 100 ratings per rater type, their volume and mean bias.
, tot AS (SELECT count(*)::HUGEINT AS nn, sum((rating * 10)::BIGINT)::HUGEINT AS ss FROM ratings),
u AS (SELECT userId, count(*)::HUGEINT AS n, sum((rating * 10)::BIGINT)::HUGEINT AS s FROM ratings GROUP BY userId),
d AS (SELECT u.*, tot.nn, u.s * tot.nn - tot.ss * u.n AS dd FROM u, tot WHERE u.n >= 100)
SELECT CASE WHEN dd >= 5 * n * nn THEN 'Գեներոզ' WHEN dd <= -5 * n * nn THEN 'Խիստ' ELSE 'Միջին' END AS rater_type,
       count(*) AS user_count, sum(n)::BIGINT AS total_ratings, avg(dd::DOUBLE / (10 * n * nn)::DOUBLE) AS avg_bias
FROM d GROUP BY rater_type
