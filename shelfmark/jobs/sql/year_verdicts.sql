, conflicts AS (
    SELECT t.album_path, t.artist, t.album, a.year,
           array_to_string(list_sort(list(DISTINCT t.tagyear)), ', ') AS tagged
    FROM tracks t JOIN albums a ON a.path = t.album_path
    WHERE length(t.tagyear) > 4 AND left(t.tagyear, 4) <> a.year
    GROUP BY ALL
),
latest AS (
    SELECT artist, album, arg_max(json, fetched_at) AS json FROM responses GROUP BY artist, album
),
linked AS (
    SELECT c.*, CASE WHEN try(json(l.json)) IS NOT NULL THEN json_extract_string(l.json, '$.album.url') END AS page_url
    FROM conflicts c LEFT JOIN latest l ON l.artist = c.artist AND l.album = c.album
),
dated AS (
    SELECT k.*, CASE WHEN p.url IS NULL THEN '<>'
        WHEN regexp_matches(p.html, '(?s)<dt[^>]*\bclass="catalogue-metadata-heading"[^>]*>\s*Release Date\s*</dt>.*?<dd[^>]*>(.*?)</dd>')
        THEN trim(regexp_replace(regexp_extract(p.html, '(?s)<dt[^>]*\bclass="catalogue-metadata-heading"[^>]*>\s*Release Date\s*</dt>.*?<dd[^>]*>(.*?)</dd>', 1), '<[^>]*>', '', 'g'))
        END AS release_date
    FROM linked k LEFT JOIN release_pages p ON p.url = k.page_url
),
digits AS (
    SELECT *, regexp_extract(coalesce(release_date, ''), '(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)', 1) AS d FROM dated
)
SELECT album_path, artist, album, year, tagged,
       CAST(CASE WHEN d <> '' AND release_date <> '<>' THEN CAST(d AS INTEGER) ELSE 0 END AS INTEGER) AS lookup_year,
       CASE WHEN release_date = '<>' THEN '<>'
            WHEN d <> '' AND CAST(d AS INTEGER) > 0 AND d = year THEN 'Folder'
            WHEN d <> '' AND CAST(d AS INTEGER) > 0 AND list_contains(list_transform(string_split(tagged, ', '), lambda v: left(v, 4)), d) THEN 'Tag'
            ELSE 'failed lookup' END AS result
FROM digits
