, artist_found AS (
    SELECT DISTINCT album_path FROM tracks WHERE (tagartist <> artist OR tagalbumartist <> artist)
    AND album_path NOT IN (SELECT path FROM exceptions WHERE path IS NOT NULL AND type ILIKE 'Artist %')
),
album_found AS (
    SELECT DISTINCT album_path FROM tracks WHERE tagalbum <> album
    AND album_path NOT IN (SELECT path FROM exceptions WHERE path IS NOT NULL AND type ILIKE 'Album %')
),
found AS (
    SELECT 'artist' AS tag, artist AS folder_name, tagartist AS tag_value, album_path FROM tracks JOIN artist_found USING (album_path) WHERE tagartist <> artist
    UNION ALL SELECT 'albumartist', artist, tagalbumartist, album_path FROM tracks JOIN artist_found USING (album_path) WHERE tagalbumartist <> artist
    UNION ALL SELECT 'album', album, tagalbum, album_path FROM tracks JOIN album_found USING (album_path) WHERE tagalbum <> album
),
steps AS (
    SELECT tag, folder_name, tag_value, count(DISTINCT album_path) AS n_albums, count(*) AS n_tracks,
           nfc_normalize(folder_name) AS a, nfc_normalize(tag_value) AS b,
           regexp_replace(lower(a), '\s', '', 'g') AS a1, regexp_replace(lower(b), '\s', '', 'g') AS b1,
           regexp_replace(a1, '[^\p{L}\p{N}]', '', 'g') AS a2, regexp_replace(b1, '[^\p{L}\p{N}]', '', 'g') AS b2
    FROM found GROUP BY tag, folder_name, tag_value
)
SELECT tag, folder_name, tag_value, CASE WHEN a = b THEN 'unicode' WHEN lower(a) = lower(b) THEN 'case' WHEN a1 = b1 THEN 'space'
       WHEN a2 = '' OR b2 = '' THEN 'other' WHEN a2 = b2 THEN 'characters' WHEN contains(a2, b2) OR contains(b2, a2) THEN 'extra' ELSE 'other' END AS difference,
       n_albums, n_tracks FROM steps
