-- Monthly volume since 2021-01-01 00:00:00 minus five years, with no upper bound.
SELECT year(rating_date)::INTEGER AS yr, month(rating_date)::INTEGER AS mo, count(*) AS ratings_count, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating
FROM ratings
WHERE rating_date >= TIMESTAMP '2016-01-01 00:00:00'
GROUP BY yr, mo ORDER BY yr, mo
