"""Incremental jobs over corpus files and requests that arrive as a stream."""
