-- Rows and distinct rated movies per user.
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movies FROM ratings GROUP BY user_id
