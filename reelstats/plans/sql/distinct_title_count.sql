-- Distinct non-null catalog titles.
SELECT count(DISTINCT title) AS title_count FROM movies
