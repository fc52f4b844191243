SELECT k.path AS album_path, k.artist, k.album_name AS album,
       count(*) FILTER (WHERE r.path IS NULL OR r.error IS NOT NULL) AS errors,
       count(*) AS tracks
FROM classified c JOIN album_keys k ON c.parent = k.path
LEFT JOIN cur r ON r.path = c.path
WHERE c.kind = 'audio'
GROUP BY ALL
HAVING count(*) FILTER (WHERE r.path IS NULL OR r.error IS NOT NULL) > 0
