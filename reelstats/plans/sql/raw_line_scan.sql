-- Both deliveries, one row per stored line.
SELECT 'movie_lines' AS source, value FROM movie_lines
UNION ALL
SELECT 'rating_lines' AS source, value FROM rating_lines
