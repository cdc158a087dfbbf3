-- Genre names outside the 18-name vocabulary, with the vocabulary name they fold to.
WITH vocab(canonical) AS (
    VALUES ('Action'), ('Adventure'), ('Animation'), ('Children''s'), ('Comedy'), ('Crime'), ('Documentary'),
           ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('Musical'), ('Mystery'), ('Romance'), ('Sci-Fi'),
           ('Thriller'), ('War'), ('Western')
), names AS (
    SELECT unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre
    FROM movies WHERE genres IS NOT NULL
), odd AS (
    SELECT genre, count(*) AS catalog_rows FROM names WHERE genre NOT IN (SELECT canonical FROM vocab) GROUP BY genre
)
SELECT genre, catalog_rows, v.canonical FROM odd LEFT JOIN vocab v ON lower(trim(odd.genre)) = lower(v.canonical)
