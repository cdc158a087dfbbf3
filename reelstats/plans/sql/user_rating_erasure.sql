-- Ratings and rating lines that do not name user 7.
SELECT 'ratings', user_id, movie_id, rating, ts, ingest_time, NULL FROM ratings WHERE user_id <> 7
UNION ALL
SELECT 'rating_lines', NULL, NULL, NULL, NULL, NULL, value FROM rating_lines
WHERE NOT regexp_matches(regexp_replace(value, '(::|,)(.|\n)*$', ''), '^([^0-9]*[^0-9-])?0*7([^0-9]|$)')
