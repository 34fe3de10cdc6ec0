-- Volume and mean per calendar year of rating.
SELECT year(rating_date)::INTEGER AS yr, count(*) AS total, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_r
FROM ratings GROUP BY yr ORDER BY yr
