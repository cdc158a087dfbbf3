-- Rows of the rating log.
SELECT count(*) AS row_count FROM ratings
