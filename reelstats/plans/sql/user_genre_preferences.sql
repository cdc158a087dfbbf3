-- Usable ratings per user and genre name, their share of the user's usable ratings and their mean.
WITH u AS (
    SELECT user_id, movie_id, rating FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), total AS (
    SELECT user_id, count(*) AS user_n FROM u GROUP BY user_id
), names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
    WHERE genre <> ''
), per_genre AS (
    SELECT u.user_id, names.genre, count(*) AS rating_count, avg(u.rating) AS mean_rating
    FROM u JOIN names ON u.movie_id = names.movie_id
    GROUP BY u.user_id, names.genre
)
SELECT p.user_id, p.genre, p.rating_count, p.rating_count / t.user_n AS share, p.mean_rating
FROM per_genre p JOIN total t ON p.user_id = t.user_id
