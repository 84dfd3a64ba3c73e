"""Helpers shared by the tests: DuckDB views of a table folder and result
rows in a comparable form."""

from __future__ import annotations

import duckdb

CORPUS_TABLES = (
    "ngram_records",
    "ngram_lines",
    "documents",
    "corpus_shards",
    "corpus_versions",
    "predict_requests",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the corpus tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CORPUS_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    """Comparable form of a result cell: doubles to 12 places, lists as tuples,
    timestamps without zone."""
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, list):
        return tuple(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=repr)
