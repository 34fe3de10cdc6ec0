-- Per cleaned tag: uses, distinct movies and users, first and last use.
SELECT tag, count(*) AS tag_count, count(DISTINCT movieId) AS distinct_movies, count(DISTINCT userId) AS distinct_users,
       min(tag_date) AS first_tag_date, max(tag_date) AS last_tag_date
FROM tags GROUP BY tag
