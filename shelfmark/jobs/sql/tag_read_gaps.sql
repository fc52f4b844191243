, cands AS (
    SELECT path FROM classified WHERE kind = 'audio'
    UNION
    SELECT DISTINCT path FROM raw_tags
)
SELECT c.path,
       CASE WHEN e.path IS NULL THEN 'orphan'
            WHEN r.path IS NULL THEN 'never_read'
            WHEN r.read_at < e.modified THEN 'stale'
            WHEN r.failed THEN 'failed' END AS status
FROM cands c LEFT JOIN entries e ON e.path = c.path LEFT JOIN cur r ON r.path = c.path
WHERE CASE WHEN e.path IS NULL THEN 'orphan'
           WHEN r.path IS NULL THEN 'never_read'
           WHEN r.read_at < e.modified THEN 'stale'
           WHEN r.failed THEN 'failed' END IS NOT NULL
