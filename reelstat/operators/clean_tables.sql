-- The eight clean tables written as DuckDB SQL over the six raw tables
-- (raw_movies, raw_ratings, raw_tags, raw_links, raw_genome_tags,
-- raw_genome_scores). This is the independent statement of the cleaning rules
-- that the tests compare the Spark cleaners with; a report's SQL is appended
-- after these common table expressions.
WITH
mv_words(w) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
           ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'),
           ('n/a'), ('nan'), ('null')
),
in_movies AS (
    SELECT movieId,
           CASE WHEN title IN (SELECT w FROM mv_words) THEN NULL ELSE title END AS title,
           CASE WHEN genres IN (SELECT w FROM mv_words) THEN NULL ELSE genres END AS genres,
           line_no
    FROM raw_movies
),
in_ratings AS (
    SELECT userId, movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, "timestamp", line_no
    FROM raw_ratings
),
in_tags AS (
    SELECT userId, movieId,
           CASE WHEN tag IN (SELECT w FROM mv_words) THEN NULL ELSE tag END AS tag,
           "timestamp"
    FROM raw_tags
),
in_links AS (
    SELECT CASE WHEN regexp_full_match(movieId, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND movieId NOT IN (SELECT w FROM mv_words)
             THEN TRY_CAST(movieId AS DOUBLE) END AS movieId,
           CASE WHEN imdbId IN (SELECT w FROM mv_words) THEN NULL ELSE imdbId END AS imdbId,
           CASE WHEN tmdbId IN (SELECT w FROM mv_words) THEN NULL ELSE tmdbId END AS tmdbId,
           line_no
    FROM raw_links
),
in_genome_tags AS (
    SELECT tagId, CASE WHEN tag IN (SELECT w FROM mv_words) THEN NULL ELSE tag END AS tag, line_no
    FROM raw_genome_tags
),
in_genome_scores AS (
    SELECT movieId, tagId, CASE WHEN isnan(relevance) THEN NULL ELSE relevance END AS relevance
    FROM raw_genome_scores
),
movie_first AS (
    SELECT movieId, title, genres, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY line_no) AS rn FROM in_movies
    ) WHERE rn = 1
),
movie_titles AS (
    SELECT movieId,
           regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM movie_first
),
movies AS (
    SELECT movieId::BIGINT AS movieId,
           regexp_replace(
               regexp_replace(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\(([0-9]{4})\)$', ''),
               '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title,
           CASE WHEN TRY_CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) BETWEEN 1888 AND 2030
                THEN TRY_CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) END::SMALLINT AS release_year
    FROM movie_titles
),
genre_lists AS (
    SELECT movieId, line_no,
           string_split(regexp_replace(coalesce(genres, '(no genres listed)'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '|') AS pieces
    FROM movie_first
),
genre_pieces_raw AS (
    SELECT movieId, line_no, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos
    FROM genre_lists
),
genre_pieces AS (
    SELECT movieId, line_no, pos, name AS genreName FROM (
        SELECT movieId, line_no, pos,
               regexp_replace(piece, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name
        FROM genre_pieces_raw
    ) WHERE name IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                     'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
                     'Thriller', 'War', 'Western', 'IMAX', '(no genres listed)')
),
genres AS (
    SELECT (row_number() OVER (ORDER BY first_line, first_pos))::SMALLINT AS genreId, genreName FROM (
        SELECT genreName, arg_min(line_no, line_no * 100000 + pos) AS first_line,
               arg_min(pos, line_no * 100000 + pos) AS first_pos
        FROM genre_pieces GROUP BY genreName
    )
),
movie_genres AS (
    SELECT DISTINCT p.movieId::BIGINT AS movieId, g.genreId
    FROM genre_pieces p JOIN genres g USING (genreName)
),
rating_first AS (
    SELECT userId, movieId, rating, "timestamp", line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY userId, movieId, "timestamp" ORDER BY line_no) AS rn
        FROM in_ratings
    ) WHERE rn = 1
),
ratings AS (
    SELECT row_number() OVER (ORDER BY line_no)::BIGINT AS ratingId,
           userId, movieId, rating::DECIMAL(3,1) AS rating,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS rating_date
    FROM rating_first
    WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
      AND movieId IN (SELECT movieId FROM movies)
),
tag_clean AS (
    SELECT userId, movieId,
           lower(regexp_replace(tag, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag,
           "timestamp"
    FROM (SELECT DISTINCT userId, movieId, tag, "timestamp" FROM in_tags)
    WHERE tag IS NOT NULL
),
tags AS (
    SELECT row_number() OVER (ORDER BY userId, movieId, tag, "timestamp")::BIGINT AS tagId,
           userId, movieId, tag,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS tag_date
    FROM tag_clean
    WHERE length(tag) > 0 AND movieId IN (SELECT movieId FROM movies)
),
link_first AS (
    SELECT movieId, imdbId, tmdbId FROM (
        SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY line_no) AS rn FROM in_links
    ) WHERE rn = 1 AND movieId IS NOT NULL
),
links AS (
    SELECT movieId::BIGINT AS movieId,
           regexp_replace(coalesce(imdbId, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS imdbId,
           regexp_replace(coalesce(tmdbId, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tmdbId
    FROM link_first
    WHERE movieId IN (SELECT movieId FROM movies)
),
genome_tags AS (
    SELECT tagId::BIGINT AS tagId,
           regexp_replace(tag, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag
    FROM (
        SELECT *, row_number() OVER (PARTITION BY tagId ORDER BY line_no) AS rn FROM in_genome_tags
    ) WHERE rn = 1
),
genome_scores AS (
    SELECT movieId::BIGINT AS movieId, tagId::BIGINT AS tagId, relevance::DECIMAL(10,8) AS relevance
    FROM (SELECT DISTINCT movieId, tagId, relevance FROM in_genome_scores)
    WHERE relevance BETWEEN 0 AND 1
      AND movieId IN (SELECT movieId FROM movies)
      AND tagId IN (SELECT tagId FROM in_genome_tags)
)
