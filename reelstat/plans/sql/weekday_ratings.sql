-- Activity per day of the week; Sunday is day 1.
SELECT dayname(rating_date) AS weekday_name, (dayofweek(rating_date) + 1)::INTEGER AS weekday_num,
       count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating, count(DISTINCT userId) AS distinct_users
FROM ratings GROUP BY weekday_name, weekday_num ORDER BY weekday_num
