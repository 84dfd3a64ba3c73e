"""Corpus readers and text writers."""
