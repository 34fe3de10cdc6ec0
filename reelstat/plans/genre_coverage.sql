-- For each genre: its movies, and how many of them have ratings, tags, tag scores and an IMDb id.
SELECT g.genreName, count(b.movieId) AS movies, count(r.movieId) AS rated_movies, count(t.movieId) AS tagged_movies,
       count(s.movieId) AS scored_movies, count(l.movieId) AS linked_movies
FROM genres g
LEFT JOIN movie_genres b ON b.genreId = g.genreId
LEFT JOIN (SELECT DISTINCT movieId FROM ratings) r ON r.movieId = b.movieId
LEFT JOIN (SELECT DISTINCT movieId FROM tags) t ON t.movieId = b.movieId
LEFT JOIN (SELECT DISTINCT movieId FROM genome_scores) s ON s.movieId = b.movieId
LEFT JOIN (SELECT DISTINCT movieId FROM links WHERE imdbId <> '') l ON l.movieId = b.movieId
GROUP BY g.genreName
