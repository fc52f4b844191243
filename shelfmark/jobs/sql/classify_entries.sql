SELECT path, ext, stem, kind FROM classified
