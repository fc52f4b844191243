, agreed AS (
    SELECT album_path, CASE WHEN count(DISTINCT tagartist) = 1 AND trim(min(tagartist), E' \t\n\r') <> '' THEN min(tagartist) END AS one_artist,
           CASE WHEN count(DISTINCT tagalbum) = 1 AND trim(min(tagalbum), E' \t\n\r') <> '' THEN min(tagalbum) END AS one_album
    FROM tracks GROUP BY album_path
),
named AS (
    SELECT t.*, one_artist, one_album, regexp_extract(filename, '(?s)^([0-9]{1,3})[\s._-]+[^\s._-]', 1) AS number FROM tracks t JOIN agreed USING (album_path)
),
wanted AS (
    SELECT path, 'title' AS tag, trim(CASE WHEN number = '' THEN filename ELSE regexp_replace(filename, '^[0-9]{1,3}[\s._-]+', '') END, E' \t\n\r') AS v
    FROM named WHERE tagname IS NULL
    UNION ALL SELECT path, 'tracknumber', CAST(CAST(nullif(number, '') AS INT) AS VARCHAR) FROM named WHERE tracknum IS NULL
    UNION ALL SELECT path, 'artist', coalesce(one_artist, artist) FROM named
              WHERE tagartist IS NULL AND artist NOT IN ('Various Artists', 'Various', 'VA', 'Unknown Album')
    UNION ALL SELECT path, 'album', coalesce(one_album, album) FROM named WHERE tagalbum IS NULL
)
SELECT path, tag, 'set' AS op, CAST(NULL AS VARCHAR) AS old_value, v AS new_value, 'missing_tag' AS rule FROM wanted WHERE v <> ''
