SELECT t.path, a.path AS matched_album_path, t.artist, t.album, a.path = t.album_path AS same_path
FROM tracks t JOIN albums a ON a.artist = t.artist AND a.album_name = t.album
