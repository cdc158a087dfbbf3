-- Movies, catalog-rating pairs and rating sums per genre name.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), names AS (
    SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre
    FROM movies WHERE genres IS NOT NULL
), stats AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS s FROM usable GROUP BY movie_id
)
SELECT genre, count(DISTINCT movie_id) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings, coalesce(sum(s), 0.0) AS rating_sum
FROM names LEFT JOIN stats USING (movie_id) GROUP BY genre
