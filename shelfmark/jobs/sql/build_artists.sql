SELECT a.artist AS name, a.artist_path AS path,
       (SELECT count(*) FROM albums b WHERE b.artist = a.artist) AS albums,
       (SELECT count(*) FROM tracks t WHERE t.artist = a.artist) AS tracks,
       (SELECT CAST(sum(t.filesize) AS DECIMAL(18, 2)) FROM tracks t WHERE t.artist = a.artist) AS size,
       (SELECT array_to_string(list_sort(list(c.ext)), ',') FROM classified c
         WHERE c.parent = a.artist_path AND NOT c.is_dir AND c.ext <> '') AS other,
       strftime(a.artist_modified, '%Y-%m-%dT%H:%M:%S.%g') AS modified
FROM artist_dirs a
