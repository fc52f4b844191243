"""Structured Streaming jobs that keep tag state, read-error counts,
decision routing and the album tag audit current as rows arrive."""
