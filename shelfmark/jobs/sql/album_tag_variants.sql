SELECT album_path, tag, value, count(*) AS n_tracks, coalesce(value = artist, false) AS matches_folder
FROM (
    SELECT album_path, artist, 'artist' AS tag, tagartist AS value FROM tracks
    UNION ALL
    SELECT album_path, artist, 'albumartist' AS tag, tagalbumartist AS value FROM tracks
) GROUP BY album_path, artist, tag, value
