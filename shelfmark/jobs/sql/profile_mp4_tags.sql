, keys AS (
    SELECT t.album_path, list_sort(list(DISTINCT k)) AS ks FROM (
        SELECT t.album_path, unnest(r.frames) AS k
        FROM tracks t JOIN cur r ON r.path = t.path
        WHERE t.ext = '.m4a' AND t.tagcomment IS NULL) t
    GROUP BY t.album_path
)
SELECT t.album_path, array_to_string(k.ks, ', ') AS keys,
       count(*) FILTER (WHERE t.ext = '.m4a') AS n_mp4, bool_or(t.ext <> '.m4a') AS has_non_mp4
FROM tracks t LEFT JOIN keys k ON k.album_path = t.album_path
WHERE t.tagcomment IS NULL
GROUP BY t.album_path, k.ks
