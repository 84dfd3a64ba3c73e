"""Statistics per frequency class ``r``.

For fold 0, ``nr0(r)`` is the number of trigrams with ``c0 = r`` and
``tr01(r)`` the sum of their ``c1``; ``nr1`` and ``tr10`` mirror this for
fold 1. Class ``r = 0`` holds the trigrams seen only in the other fold.

All four statistics come from one pass: each trigram is unpivoted into two
rows (one per fold) and a single partially-aggregated group-by on
``(fold, r)`` follows. Its output has at most about ``2 * sqrt(2 N)`` rows
(``k`` distinct positive counts need ``k (k + 1) / 2`` occurrences), so it is
tiny next to the counts it summarises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAT_NAMES = ("nr0", "nr1", "tr01", "tr10")


def _per_fold(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``fold, r, nr, tr`` from one unpivot and one aggregate."""
    unpivoted = counts.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("fold"), F.col("c0").alias("r"), F.col("c1").alias("other")),
                F.struct(F.lit(1).alias("fold"), F.col("c1").alias("r"), F.col("c0").alias("other")),
            )
        )
    )
    return unpivoted.groupBy(*by, "fold", "r").agg(
        F.count(F.lit(1)).cast("bigint").alias("nr"),
        F.sum("other").cast("bigint").alias("tr"),
    )


def frequency_of_frequencies(counts: DataFrame) -> DataFrame:
    """``fold, r, nr``: how many trigrams occur exactly ``r`` times in a fold."""
    return _per_fold(counts).select(F.col("fold").cast("int"), "r", "nr")


def heldout_mass(counts: DataFrame) -> DataFrame:
    """``fold, r, tr``: for fold 0 the sum of ``c1`` over trigrams with
    ``c0 = r`` (``tr01``); for fold 1 the sum of ``c0`` where ``c1 = r``."""
    return _per_fold(counts).select(F.col("fold").cast("int"), "r", "tr")


def class_stats(counts: DataFrame) -> DataFrame:
    """``r, stat, value``: the four statistics in long form, one row per
    statistic that exists (no zero rows are made for absent ones)."""
    per_fold = _per_fold(counts)
    return per_fold.select(
        "r",
        F.inline(
            F.array(
                F.struct(
                    F.concat(F.lit("nr"), F.col("fold").cast("string")).alias("stat"),
                    F.col("nr").alias("value"),
                ),
                F.struct(
                    F.when(F.col("fold") == 0, F.lit("tr01")).otherwise(F.lit("tr10")).alias("stat"),
                    F.col("tr").alias("value"),
                ),
            )
        ),
    )


def pivot_class_stats(stats_long: DataFrame) -> DataFrame:
    """``r, nr0, nr1, tr01, tr10``: one row per class, absent statistics null."""
    wide = stats_long.groupBy("r").pivot("stat", list(STAT_NAMES)).agg(F.first("value"))
    return wide.select("r", *[F.col(s).cast("bigint").alias(s) for s in STAT_NAMES])


def class_table(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``pivot_class_stats(class_stats(counts))`` without the long detour:
    one aggregate, pivoted on the fold. Absent statistics are null."""
    per_fold = _per_fold(counts, by)
    wide = per_fold.groupBy(*by, "r").agg(
        F.max(F.when(F.col("fold") == 0, F.col("nr"))).alias("nr0"),
        F.max(F.when(F.col("fold") == 1, F.col("nr"))).alias("nr1"),
        F.max(F.when(F.col("fold") == 0, F.col("tr"))).alias("tr01"),
        F.max(F.when(F.col("fold") == 1, F.col("tr"))).alias("tr10"),
    )
    return wide.select(*by, "r", *[F.col(s).cast("bigint").alias(s) for s in STAT_NAMES])


def filter_complete_classes(stats: DataFrame) -> DataFrame:
    """The classes that have all four statistics (seen in both folds)."""
    return stats.dropna(subset=list(STAT_NAMES))


def total_from_classes(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``n_total`` from the class table alone: every trigram adds its ``c1``
    to ``tr01`` of its ``c0`` class and its ``c0`` to ``tr10`` of its ``c1``
    class, so the sum of all ``tr01`` and ``tr10`` is ``N``. The class table is
    tiny, so this spares a second pass over the counts."""
    n_total = F.coalesce(
        F.sum(F.coalesce(F.col("tr01"), F.lit(0)) + F.coalesce(F.col("tr10"), F.lit(0))),
        F.lit(0),
    ).cast("bigint")
    if by:
        return stats.groupBy(*by).agg(n_total.alias("n_total"))
    return stats.agg(n_total.alias("n_total"))
