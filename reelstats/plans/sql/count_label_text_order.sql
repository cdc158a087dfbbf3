-- Per-id rating counts labelled as text, positions in descending text order.
WITH c AS (
    SELECT movie_id, 'Rating count: ' || CAST(count(*) AS VARCHAR) AS count_label FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY count_label DESC, movie_id) AS pos, movie_id, count_label FROM c
