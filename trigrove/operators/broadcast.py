"""Size-checked broadcast joins.

A side is broadcast only after a count shows it is under a limit; past the
limit the join stays a shuffle join, where adaptive execution can still split
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a per-context table (one row per two-word context) that may be
# broadcast: a context plus a few values is about 100 bytes, so about 50 MB.
# Past it, the join is a shuffle join, where adaptive execution splits a hot
# context.
MAX_BROADCAST_CONTEXTS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Runs one count (stopping at ``max_rows + 1``); callers pass a small or
    already materialised table, so the count is cheap.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_on_groups(
    left: DataFrame, right: DataFrame, groups: tuple[str, ...], keys: tuple[str, ...], how: str
) -> DataFrame:
    """Equi-join on ``groups`` (null-safe: a null group matches itself) and
    ``keys``; the join columns appear once, from ``left``."""
    if not groups:
        return left.join(right, list(keys), how)
    renamed = right
    for g in groups:
        renamed = renamed.withColumnRenamed(g, f"_right_{g}")
    cond = [left[g].eqNullSafe(renamed[f"_right_{g}"]) for g in groups]
    cond += [left[k] == renamed[k] for k in keys]
    joined = left.join(renamed, cond, how)
    for k in keys:
        joined = joined.drop(renamed[k])
    return joined.drop(*[f"_right_{g}" for g in groups])
