-- December sum per romance id over all its romance rows, paired with them again.
WITH usable AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), m AS (
    SELECT movie_id, title FROM movies WHERE contains(genres, 'Romance')
), s AS (
    SELECT movie_id, sum(rating) AS rating_sum FROM usable JOIN m USING (movie_id)
    WHERE month(make_timestamp(ts * 1000000)) = 12 GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY rating_sum DESC, movie_id, title NULLS FIRST) AS INTEGER) AS rank, movie_id, title, rating_sum
FROM s JOIN m USING (movie_id) ORDER BY rating_sum DESC, movie_id, title NULLS FIRST LIMIT 10
