, spelled AS (
    SELECT genre, count(*) AS n, regexp_replace(lower(nfc_normalize(genre)), '[^\p{L}\p{N}]', '', 'g') AS key
    FROM tracks WHERE genre IS NOT NULL GROUP BY genre
),
preferred AS (
    SELECT key, genre AS best FROM spelled WHERE key <> '' QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, genre) = 1
)
SELECT t.path, 'genre' AS tag, 'set' AS op, t.genre AS old_value, p.best AS new_value, 'genre_spelling' AS rule
FROM tracks t JOIN spelled s USING (genre) JOIN preferred p USING (key) JOIN cur c ON c.path = t.path
WHERE t.genre <> p.best AND len(c.tags['genre']) = 1
