SELECT a.path AS album_path, max(e.modified) AS last_modified, count(*) AS n_changed
FROM albums a JOIN entries e ON (e.path = a.path OR starts_with(e.path, a.path || '/'))
WHERE e.modified > TIMESTAMP '2026-06-01 00:00:00'
GROUP BY a.path
