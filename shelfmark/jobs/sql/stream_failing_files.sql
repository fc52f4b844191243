, reads AS (SELECT DISTINCT path, read_id, read_at, error FROM raw_tags),
numbered AS (
    SELECT *, coalesce(sum((error IS NULL)::INT) OVER (PARTITION BY path ORDER BY read_at, read_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS series
    FROM reads
),
failures AS (
    SELECT path, min(read_at) FILTER (WHERE error IS NOT NULL) AS failing_since, count(error) AS n_failures,
           last(error ORDER BY read_at, read_id) FILTER (WHERE error IS NOT NULL) AS error, max(read_at) FILTER (WHERE error IS NULL) AS cleared_at
    FROM numbered GROUP BY path, series HAVING count(error) > 0
)
SELECT * FROM failures WHERE coalesce(cleared_at, (SELECT max(read_at) FROM raw_tags)) >= failing_since + INTERVAL 168 HOUR
