, shown AS (
    SELECT coalesce(t.tagalbumartist, t.tagartist) AS player_artist, t.tagalbum AS player_album, k.folder_path AS folder
    FROM tracks t JOIN album_keys k ON k.path = t.album_path
),
sizes AS (SELECT folder, count(*) AS in_folder FROM shown GROUP BY folder),
parts AS (SELECT player_artist, player_album, folder, count(*) AS n FROM shown GROUP BY ALL)
SELECT player_artist, player_album, CAST(sum(n) AS BIGINT) AS n_tracks, count(*) AS n_folders, CAST(sum(in_folder - n) AS BIGINT) AS n_elsewhere
FROM parts JOIN sizes USING (folder) GROUP BY player_artist, player_album
