, ty AS (SELECT CAST(left(tagyear, 4) AS INTEGER) AS year, count(*) AS n FROM tracks
         WHERE regexp_matches(tagyear, '^[0-9]{4}') GROUP BY 1),
ay AS (SELECT CAST(left(year, 4) AS INTEGER) AS year, count(*) AS n FROM albums
       WHERE regexp_matches(year, '^[0-9]{4}') GROUP BY 1)
SELECT coalesce(ty.year, ay.year) AS year, coalesce(ty.n, 0) AS n_tracks, coalesce(ay.n, 0) AS n_albums
FROM ty FULL OUTER JOIN ay ON ty.year = ay.year
