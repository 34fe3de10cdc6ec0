-- Volume, mean and reach per calendar year of rating.
SELECT year(rating_date)::INTEGER AS rating_year, count(*) AS total_ratings, ((200 * sum((rating * 10)::BIGINT) + count(*)) // (2 * count(*))) / 1000.0 AS avg_rating,
       count(DISTINCT userId) AS distinct_users, count(DISTINCT movieId) AS distinct_movies
FROM ratings GROUP BY rating_year ORDER BY rating_year
