-- Ratings of each film over all ids that shared titles link, directly or by a chain.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM movies a JOIN movies b ON a.title = b.title WHERE trim(a.title, ' ') <> ''
), reach(a, b) AS (
    SELECT DISTINCT movie_id, movie_id FROM movies
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), films AS (SELECT a AS movie_id, min(b) AS film_id FROM reach GROUP BY 1),
rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT film_id, list_sort(list(DISTINCT films.movie_id)), count(rating), coalesce(sum(rating), 0), count(DISTINCT user_id)
FROM films LEFT JOIN rated USING (movie_id) GROUP BY 1
