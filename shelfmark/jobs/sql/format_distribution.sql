, m AS (
    SELECT 'size_mib' AS measure, ext, CAST(filesize AS DOUBLE) AS value, 1.0 AS width FROM tracks WHERE filesize >= 1.00
    UNION ALL
    SELECT 'mib_per_minute', ext, CAST(filesize AS DOUBLE) / (duration_s / 60.0), 0.25 FROM tracks
     WHERE filesize >= 1.00 AND duration_s > 0
    UNION ALL
    SELECT 'duration_min', ext, duration_s / 60.0, 0.5 FROM tracks WHERE filesize >= 1.00 AND duration_s IS NOT NULL
)
SELECT measure, ext, CAST(floor(value / width) AS BIGINT) AS bin,
       CAST(floor(value / width) AS BIGINT) * width AS lower, count(*) AS n
FROM m GROUP BY ALL
