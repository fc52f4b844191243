SELECT path, artist, parsed, album_name, year, format FROM parsed_folders
