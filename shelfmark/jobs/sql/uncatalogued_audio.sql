SELECT c.path, CASE WHEN c.kind <> 'audio' THEN 'format'
            WHEN EXISTS (SELECT 1 FROM parsed_folders f WHERE NOT f.parsed AND starts_with(c.path, f.path || '/')) THEN 'folder_name'
            WHEN c.parent NOT IN (SELECT path FROM album_keys) THEN 'place'
            WHEN r.path IS NULL THEN 'never_read' ELSE 'failed' END AS reason, c.size_bytes
FROM classified c LEFT JOIN cur r ON r.path = c.path
WHERE NOT c.is_dir AND lower(c.ext) IN ('.mp3', '.ogg', '.m4a', '.flac', '.wav', '.wma', '.aac', '.opus', '.aiff', '.ape')
  AND c.path NOT IN (SELECT path FROM tracks)
