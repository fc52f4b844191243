-- Shared definitions of the catalogue for DuckDB, over views named after
-- the input tables. Each query file starts from these common table
-- expressions; together they restate the catalogue rules in plain SQL.
WITH
ranked_reads AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY read_at DESC, read_id DESC) AS rn
    FROM raw_tags
),
read_stats AS (
    SELECT path, count(DISTINCT read_id) AS n_reads, bool_or(error IS NOT NULL) AS had_failure
    FROM raw_tags GROUP BY path
),
cur AS (
    SELECT r.path, r.read_id, r.read_at, s.n_reads, r.error IS NOT NULL AS failed,
           s.had_failure, r.tags, r.frames, r.pictures, r.duration_s, r.error
    FROM ranked_reads r JOIN read_stats s USING (path) WHERE r.rn = 1
),
classified0 AS (
    SELECT *, regexp_extract(name, '(?s)^.+(\.[^.]+)$', 1) AS ext FROM entries
),
classified AS (
    SELECT *, left(name, length(name) - length(ext)) AS stem,
           CASE WHEN is_dir THEN 'subfolder'
                WHEN ext IN ('.mp3', '.ogg', '.m4a') THEN 'audio'
                WHEN lower(ext) IN ('.jpg', '.jpeg', '.gif', '.png', '.tif', '.tiff', '.webp', '.bmp') AND is_hidden THEN 'hidden_image'
                WHEN lower(ext) IN ('.jpg', '.jpeg', '.gif', '.png', '.tif', '.tiff', '.webp', '.bmp') THEN 'image'
                ELSE 'other' END AS kind
    FROM classified0
),
artist_dirs AS (
    SELECT path AS artist_path, name AS artist, modified AS artist_modified FROM entries
    WHERE depth = 1 AND is_dir AND name NOT IN ('.stfolder', 'Playlists')
),
folders AS (
    SELECT e.path, a.artist, regexp_matches(e.name, '(.+) \((.+)\) \[(.+)\]') AS parsed,
           e.name, a.artist_path
    FROM entries e JOIN artist_dirs a ON e.parent = a.artist_path
    WHERE e.depth = 2 AND e.is_dir
),
parsed_folders AS (
    SELECT path, artist, parsed,
           CASE WHEN parsed THEN regexp_extract(name, '(.+) \((.+)\) \[(.+)\]', 1) END AS album_name,
           CASE WHEN parsed THEN regexp_extract(name, '(.+) \((.+)\) \[(.+)\]', 2) END AS year,
           CASE WHEN parsed THEN regexp_extract(name, '(.+) \((.+)\) \[(.+)\]', 3) END AS format,
           artist_path
    FROM folders
),
audio_parents AS (SELECT DISTINCT parent FROM classified WHERE kind = 'audio'),
album_keys AS (
    SELECT path, album_name, artist, year, format, artist_path, path AS folder_path
    FROM parsed_folders WHERE parsed AND path IN (SELECT parent FROM audio_parents)
    UNION ALL
    SELECT c.path, f.album_name || ' ' || c.name, f.artist, f.year, f.format, f.artist_path, f.path
    FROM parsed_folders f JOIN classified c ON c.parent = f.path AND c.is_dir
    WHERE f.parsed AND f.path NOT IN (SELECT parent FROM audio_parents)
),
tracks AS (
    SELECT c.path, k.artist, k.album_name AS album, c.stem AS filename,
           r.tags['title'][1] AS tagname, r.tags['tracknumber'][1] AS tracknum,
           r.tags['discnumber'][1] AS discnum, r.tags['artist'][1] AS tagartist,
           r.tags['album'][1] AS tagalbum, r.tags['date'][1] AS tagyear,
           r.tags['albumartist'][1] AS tagalbumartist, r.tags['composer'][1] AS composer,
           r.tags['genre'][1] AS genre,
           CAST(CASE WHEN c.ext = '.mp3' THEN
                    CASE WHEN len(list_filter(r.frames, lambda f: starts_with(f, 'COMM'))) > 0 THEN 1 ELSE 0 END
                WHEN list_contains(map_keys(r.tags), 'comment') THEN 1 END AS INTEGER) AS tagcomment,
           CAST(round_even(c.size_bytes / 1048576.0, 2) AS DECIMAL(18, 2)) AS filesize,
           k.path AS album_path, c.ext,
           CAST(CASE WHEN coalesce(list_contains(r.frames, 'APIC:'), false) THEN 1 ELSE 0 END AS INTEGER) AS tagpicture,
           r.duration_s
    FROM classified c
    JOIN album_keys k ON c.parent = k.path
    JOIN cur r ON r.path = c.path
    WHERE c.kind = 'audio' AND r.error IS NULL
),
contents AS (
    SELECT c.parent AS path,
           nullif(count(*) FILTER (WHERE kind = 'audio'), 0) AS tracks,
           nullif(count(*) FILTER (WHERE kind = 'image'), 0) AS images,
           nullif(count(*) FILTER (WHERE kind = 'hidden_image'), 0) AS hidden,
           nullif(array_to_string(list_sort(list(name) FILTER (WHERE kind = 'subfolder')), ','), '') AS subfolders,
           nullif(array_to_string(list_sort(list(ext) FILTER (WHERE kind = 'other' AND ext <> '')), ','), '') AS other
    FROM classified c WHERE c.parent IN (SELECT path FROM album_keys)
    GROUP BY c.parent
),
albums AS (
    SELECT k.path, k.album_name, k.artist, c.tracks, k.year, k.format, c.images, c.hidden,
           c.subfolders, c.other,
           (SELECT CAST(sum(t.filesize) AS DECIMAL(18, 2)) FROM tracks t WHERE t.album_path = k.path) AS size
    FROM album_keys k LEFT JOIN contents c USING (path)
)
