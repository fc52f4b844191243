, mixed AS (
    SELECT album_path FROM tracks t
    WHERE NOT EXISTS (SELECT 1 FROM exceptions x WHERE x.type = 'Temp MultiDisc'
                      AND x.artist = t.artist AND x.album = t.album)
    GROUP BY album_path
    HAVING count(discnum) > 0 AND count(DISTINCT coalesce(discnum, chr(0) || 'NULL')) > 1
)
SELECT album_path, row_number() OVER (PARTITION BY album_path ORDER BY path) AS position,
       path, discnum, tracknum, tagname, discnum IS NULL OR discnum = '0' AS bogus
FROM tracks WHERE album_path IN (SELECT album_path FROM mixed)
