"""The reproducible held-out split.

A record goes, whole, to fold 1 when the first hex digit of the lowercase MD5
of the UTF-8 text ``'<seed>|<unit>|<ngram>'`` is 8 to f, and to fold 0
otherwise. A null unit is written as the empty string. The fold depends only on
the record's own text, never on partitioning, row order or batch boundaries, so
a recomputation, a streaming run and a SQL engine all give the same split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_of(ngram: Column | str, unit: Column | str, seed: int | Column = DEFAULT_SEED) -> Column:
    """0 or 1: the fold of a record with this n-gram and unit.

    ``seed`` is a number, or a column of numbers when one plan builds several
    splits side by side.
    """
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))
    key = F.concat(
        seed_text,
        F.lit("|"),
        F.coalesce(_col(unit).cast("string"), F.lit("")),
        F.lit("|"),
        _col(ngram),
    )
    return (F.substring(F.md5(key), 1, 1) >= F.lit("8")).cast("int")
