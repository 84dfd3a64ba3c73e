"""Preparation of text for training language models.

Each module holds one operator on a table of documents (or vectors, or pages):
language identification, quality and toxicity scores, exact and near-duplicate
detection, exact vector search, mixing of sources, packing into sequences, web
archives and secret scanning. ``queries`` applies them to a folder of tables.
"""
