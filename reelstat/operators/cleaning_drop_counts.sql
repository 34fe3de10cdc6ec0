-- Rows removed by each cleaning rule, charged to the first rule that removes them.
, rf AS (SELECT rating, movieId IN (SELECT movieId FROM movies) AS known FROM rating_first),
td AS (SELECT DISTINCT userId, movieId, tag, "timestamp" FROM in_tags),
tf AS (SELECT tag, length(regexp_replace(tag, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 AS has_text, movieId IN (SELECT movieId FROM movies) AS known FROM td),
sd AS (SELECT DISTINCT movieId, tagId, relevance FROM in_genome_scores),
sf AS (
    SELECT relevance IS NOT NULL AND relevance BETWEEN 0 AND 1 AS ok,
           movieId IN (SELECT movieId FROM movies) AS known,
           tagId IN (SELECT tagId FROM in_genome_tags) AS tag_known
    FROM sd
)
SELECT 'movies' AS source, 'duplicate_key' AS reason, (SELECT count(*) - count(DISTINCT movieId) FROM in_movies) AS "rows"
UNION ALL SELECT 'ratings', 'duplicate_key', (SELECT count(*) FROM in_ratings) - (SELECT count(*) FROM rating_first)
UNION ALL SELECT 'ratings', 'missing_value', (SELECT count(*) FROM rf WHERE rating IS NULL)
UNION ALL SELECT 'ratings', 'out_of_range', (SELECT count(*) FROM rf WHERE rating IS NOT NULL AND NOT rating BETWEEN 0.5 AND 5.0)
UNION ALL SELECT 'ratings', 'unknown_movie', (SELECT count(*) FROM rf WHERE rating BETWEEN 0.5 AND 5.0 AND NOT known)
UNION ALL SELECT 'tags', 'duplicate_row', (SELECT count(*) FROM in_tags) - (SELECT count(*) FROM td)
UNION ALL SELECT 'tags', 'missing_value', (SELECT count(*) FROM tf WHERE tag IS NULL)
UNION ALL SELECT 'tags', 'empty_text', (SELECT count(*) FROM tf WHERE tag IS NOT NULL AND NOT has_text)
UNION ALL SELECT 'tags', 'unknown_movie', (SELECT count(*) FROM tf WHERE tag IS NOT NULL AND has_text AND NOT known)
UNION ALL SELECT 'links', 'duplicate_key',
    (SELECT count(*) - count(DISTINCT movieId) - (count(*) FILTER (WHERE movieId IS NULL) > 0)::INT FROM in_links)
UNION ALL SELECT 'links', 'missing_value', (SELECT (count(*) FILTER (WHERE movieId IS NULL) > 0)::INT FROM in_links)
UNION ALL SELECT 'links', 'unknown_movie',
    (SELECT count(*) FROM (SELECT DISTINCT movieId FROM in_links WHERE movieId IS NOT NULL) WHERE movieId NOT IN (SELECT movieId FROM movies))
UNION ALL SELECT 'genome_tags', 'duplicate_key', (SELECT count(*) - count(DISTINCT tagId) FROM in_genome_tags)
UNION ALL SELECT 'genome_scores', 'duplicate_row', (SELECT count(*) FROM in_genome_scores) - (SELECT count(*) FROM sd)
UNION ALL SELECT 'genome_scores', 'out_of_range', (SELECT count(*) FROM sf WHERE NOT ok)
UNION ALL SELECT 'genome_scores', 'unknown_movie', (SELECT count(*) FROM sf WHERE ok AND NOT known)
UNION ALL SELECT 'genome_scores', 'unknown_tag', (SELECT count(*) FROM sf WHERE ok AND known AND NOT tag_known)
