SELECT * FROM albums
