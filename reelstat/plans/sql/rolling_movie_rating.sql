-- Yearly mean per movie and its mean over the movie's last three rated years.
, y AS (
    SELECT movieId, year(rating_date)::INTEGER AS yr,
           sum((rating * 10)::BIGINT)::DOUBLE / (10 * count(*)) AS yr_avg, count(*) AS yr_count
    FROM ratings GROUP BY movieId, yr
)
SELECT y.movieId, m.title, y.yr, y.yr_avg, y.yr_count,
       avg(y.yr_avg) OVER (PARTITION BY y.movieId ORDER BY y.yr ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3yr_avg
FROM y JOIN movies m USING (movieId)
ORDER BY y.movieId, y.yr
