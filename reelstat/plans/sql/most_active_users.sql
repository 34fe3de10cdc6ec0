-- The 30 users with the most ratings.
SELECT userId, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rating_date) AS first_rating_date, max(rating_date) AS last_rating_date,
       date_diff('day', min(rating_date)::DATE, max(rating_date)::DATE)::INTEGER AS active_days
FROM ratings GROUP BY userId
ORDER BY total_ratings DESC, userId
LIMIT 30
