-- The 30 users (at least 100 ratings) rating most above the global mean, labelled.
, tot AS (SELECT count(*)::HUGEINT AS nn, sum((rating * 10)::BIGINT)::HUGEINT AS ss FROM ratings),
u AS (SELECT userId, count(*)::HUGEINT AS n, sum((rating * 10)::BIGINT)::HUGEINT AS s FROM ratings GROUP BY userId),
d AS (SELECT u.*, tot.nn, tot.ss, u.s * tot.nn - tot.ss * u.n AS dd FROM u, tot)
SELECT userId, n::BIGINT AS total_ratings,
       ((200 * s + n) // (2 * n)) / 1000.0 AS user_avg_rating,
       ((200 * ss + nn) // (2 * nn)) / 1000.0 AS global_avg_rating,
       sign(dd) * ((200 * abs(dd) + n * nn) // (2 * n * nn)) / 1000.0 AS bias_vs_global,
       CASE WHEN dd >= 5 * n * nn THEN 'Գեներոզ' WHEN dd <= -5 * n * nn THEN 'Խիստ' ELSE 'Միջին' END AS rater_type
FROM d
WHERE n >= 100
ORDER BY bias_vs_global DESC, userId
LIMIT 30
