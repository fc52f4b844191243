, before AS (
    SELECT path, coalesce(tags, MAP {}) AS tags FROM raw_tags WHERE error IS NULL AND read_at <= TIMESTAMP '2026-12-01'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY read_at DESC, read_id DESC) = 1
),
both_states AS (
    SELECT b.path, b.tags AS old, coalesce(c.tags, MAP {}) AS new FROM before b JOIN cur c USING (path)
    WHERE c.error IS NULL AND c.read_at > TIMESTAMP '2026-12-01'
),
values_of AS (
    SELECT path, tag, CASE WHEN len(new[tag]) > 0 THEN new[tag] END AS old_values, CASE WHEN len(old[tag]) > 0 THEN old[tag] END AS new_values
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(old), map_keys(new)))) AS tag FROM both_states)
)
SELECT path, tag, CASE WHEN new_values IS NULL THEN 'delete' ELSE 'set' END AS op, old_values, new_values, 'undo' AS rule
FROM values_of WHERE old_values IS DISTINCT FROM new_values
