SELECT artist, album, type, path, count(*) AS copies,
       coalesce(lower(type) IN ('artist dirchar', 'artist info-aka', 'artist mix', 'album dirchars', 'album extrainfo', 'temp multidisc'), false) AS known_type,
       coalesce(type IN ('Artist DirChar', 'Artist Info-AKA', 'Artist Mix', 'Album DirChars', 'Album ExtraInfo', 'Temp MultiDisc'), false) AS exact_case,
       coalesce(path IN (SELECT path FROM albums), false) AS album_exists
FROM exceptions GROUP BY artist, album, type, path
