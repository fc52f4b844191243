, dated AS (
    SELECT t.*, CAST(CASE WHEN regexp_matches(k.year, '^[0-9]{4}') THEN CAST(left(k.year, 4) AS INT) // 10 * 10 END AS INTEGER) AS decade
    FROM tracks t JOIN album_keys k ON k.path = t.album_path
)
SELECT CASE grouping(decade, ext, artist) WHEN 7 THEN 'all' WHEN 3 THEN 'decade' WHEN 1 THEN 'format' ELSE 'artist' END AS level,
       decade, ext, artist, count(DISTINCT album_path) AS n_albums, count(*) AS n_tracks,
       CAST(coalesce(sum(filesize), 0) AS DECIMAL(18, 2)) AS size, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS seconds
FROM dated GROUP BY ROLLUP (decade, ext, artist)
