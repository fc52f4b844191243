SELECT artist, album_name, count(*) AS n_paths,
       array_to_string(list_sort(list(path)), ', ') AS paths
FROM albums GROUP BY artist, album_name HAVING count(*) >= 2
