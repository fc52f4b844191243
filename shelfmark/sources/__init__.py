"""Readers and writers: declared-schema inputs, versioned table storage,
the library listing, tag extraction and review reports."""
