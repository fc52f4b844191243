SELECT key, count(*) AS occurrences FROM (
    SELECT DISTINCT t.path, unnest(r.frames) AS key
    FROM tracks t JOIN cur r ON r.path = t.path
    WHERE t.ext = '.m4a' AND t.tagcomment IS NULL
) GROUP BY key
