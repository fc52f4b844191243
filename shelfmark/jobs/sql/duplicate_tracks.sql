, named AS (
    SELECT path, album_path, filesize, duration_s,
           lower(regexp_replace(tagartist, '^\s+|\s+$', '', 'g')) AS who, lower(regexp_replace(tagname, '^\s+|\s+$', '', 'g')) AS what
    FROM tracks
),
stepped AS (
    SELECT *, coalesce(duration_s - lag(duration_s) OVER (PARTITION BY who, what ORDER BY duration_s, path) > 2, false) AS opens
    FROM named WHERE who <> '' AND what <> '' AND duration_s IS NOT NULL
),
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY who, what ORDER BY duration_s, path) AS run FROM stepped
)
SELECT path, album_path, min(path) OVER w AS group_path, count(*) OVER w AS n_copies,
       row_number() OVER (PARTITION BY who, what, run ORDER BY filesize DESC NULLS LAST, path) = 1 AS keep
FROM runs WINDOW w AS (PARTITION BY who, what, run) QUALIFY n_copies > 1
