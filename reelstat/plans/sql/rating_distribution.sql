-- Histogram of rating values with their share of all ratings.
, h AS (SELECT rating, count(*) AS frequency FROM ratings GROUP BY rating),
tot AS (SELECT sum(frequency) AS total FROM h)
SELECT rating, frequency, ((20000 * frequency + total) // (2 * total)) / 100.0 AS percentage
FROM h, tot ORDER BY rating
