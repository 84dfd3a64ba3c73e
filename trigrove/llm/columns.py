"""Small helpers shared by the operators on documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.operators.broadcast import bounded_broadcast

# Ids and digests that may be broadcast: 200,000 rows of up to 100 bytes are
# 20 MB. Past it the join shuffles both sides.
MAX_BROADCAST_IDS = 200_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that no column of ``df`` uses
    (column names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold_of(key: Column, folds: int = 5) -> Column:
    """The fold of a row, 0 to ``folds`` - 1: crc32 of the key as text. Null
    keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def without(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``dropped``. A null key is
    never dropped. ``dropped`` should be a stored table: it is counted first."""
    return df.join(bounded_broadcast(dropped.select(key), MAX_BROADCAST_IDS), key, "left_anti").select(
        *df.columns
    )
