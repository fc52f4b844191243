SELECT path, read_id, read_at, n_reads, failed, had_failure FROM cur
