SELECT artist, album, type, path FROM exceptions
WHERE path IN (SELECT path FROM albums)
