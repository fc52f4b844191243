, tagged AS (
    SELECT f.path AS src, upper(substr(c.ext, 2)) AS extension, trim(r.tags['album'][1], E' \t\n\r') AS album, regexp_extract(r.tags['date'][1], '^[0-9]{4}') AS date
    FROM parsed_folders f JOIN classified c ON starts_with(c.path, f.path || '/') AND c.kind = 'audio' JOIN cur r ON r.path = c.path AND r.error IS NULL
    WHERE NOT f.parsed
),
named AS (
    SELECT f.path AS src, string_split(f.path, '/')[-1] AS name, (SELECT count(*) FROM tagged t WHERE t.src = f.path) AS n_tracks,
           (SELECT album FROM tagged t WHERE t.src = f.path AND album <> '' GROUP BY album ORDER BY count(*) DESC, album LIMIT 1) AS album,
           (SELECT date FROM tagged t WHERE t.src = f.path AND date <> '' GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) AS date,
           (SELECT extension FROM tagged t WHERE t.src = f.path GROUP BY extension ORDER BY count(*) DESC, extension LIMIT 1) AS extension
    FROM parsed_folders f WHERE NOT f.parsed
),
parts AS (
    SELECT *, regexp_extract(name, '(?s)^.*\(([^()]*)\)', 1) AS round, regexp_extract(name, '(?s)^.*\[([^\[\]]*)\]', 1) AS square,
           album || ' (' || CASE WHEN regexp_matches(round, '^[0-9]{4}') THEN round ELSE date END || ') [' || coalesce(nullif(square, ''), extension) || ']' AS proper
    FROM named
),
targets AS (
    SELECT *, CASE WHEN NOT regexp_matches(proper, '[/\n\r]') THEN left(src, length(src) - length(name)) || proper END AS target FROM parts
),
judged AS (
    SELECT *, CASE WHEN target IS NULL THEN 'incomplete' WHEN target IN (SELECT path FROM entries) OR count(*) OVER (PARTITION BY target) > 1 THEN 'clash'
              ELSE 'planned' END AS status FROM targets
)
SELECT src, n_tracks, status, CASE WHEN status = 'planned' THEN target END AS dst FROM judged
