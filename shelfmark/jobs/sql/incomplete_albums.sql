, parsed AS (
    SELECT album_path, TRY_CAST(regexp_extract(tracknum, '^([0-9]{1,3})(/[0-9]{1,3})?$', 1) AS INT) AS number,
           TRY_CAST(regexp_extract(tracknum, '^[0-9]{1,3}/([0-9]{1,3})$', 1) AS INT) AS total FROM tracks
),
numbered AS (
    SELECT album_path, greatest(max(number), max(total)) AS expected, list(DISTINCT number) AS found, count(*) AS n
    FROM parsed WHERE number > 0 GROUP BY album_path
),
gaps AS (
    SELECT *, list_filter(range(1, expected + 1), lambda x: NOT list_contains(found, x)) AS missing FROM numbered
)
SELECT album_path, a.artist, a.album_name AS album, CAST(expected AS BIGINT) AS expected, array_to_string(missing, ',') AS missing,
       len(missing) AS n_missing, a.tracks - n AS unnumbered
FROM gaps JOIN albums a ON a.path = album_path WHERE len(missing) > a.tracks - n
