"""Reports on the corpus and the counts: sizes, heavy hitters, skew, laws.

The approximate reports use Spark's sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), which merge map-side: one sketch per
group and task is all that is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import context_prefix
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.operators.scoring import MAX_BROADCAST_CLASSES

# Relative standard deviation of the distinct-count sketches. 0.01 gives 2**14
# registers (about 12 KB for the one global sketch; a standard error of about
# 0.8%, and far less below ~40,000 distinct values, where the sketch counts
# linearly). A finer sketch costs more in buffer handling than it gains.
DISTINCT_RSD = 0.01

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Rank error of the quantile sketch: 1 / accuracy of the population size.
QUANTILE_ACCURACY = 100_000


def approx_distinct_trigrams(kept: DataFrame) -> DataFrame:
    """One row, ``n_distinct``: an estimate of the distinct n-gram strings."""
    return kept.agg(
        F.approx_count_distinct("ngram", DISTINCT_RSD).cast("double").alias("n_distinct")
    )


def heavy_hitters(totals: DataFrame, fraction: float = 0.00075) -> DataFrame:
    """``ngram, occurrences_est``: trigrams whose total reaches ``fraction``
    of all occurrences.

    The grand total is a scalar subquery; the per-trigram totals are the
    partial aggregate the counts already need.
    """
    grand = totals.agg(F.sum("occurrences")).scalar()
    return totals.filter(F.col("occurrences") >= F.lit(fraction) * grand).select(
        "ngram", F.col("occurrences").cast("double").alias("occurrences_est")
    )


def approx_count_quantiles(counts: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """``q, value``: approximate quantiles of the trigram totals ``c0 + c1``;
    each value is a population value within ``1 / QUANTILE_ACCURACY`` of its
    rank."""
    values = F.percentile_approx(
        F.col("c0") + F.col("c1"), list(quantiles), QUANTILE_ACCURACY
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return counts.agg(values.alias("v")).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_context_fanout(counted_rows: DataFrame) -> DataFrame:
    """``prefix, n_trigrams_est``: distinct continuations per context.

    Most contexts have one or two, so a sketch for each costs more than
    counting: trigrams are made distinct, then counted with a partial aggregate.
    The estimate is therefore exact.
    """
    return counted_rows.select("ngram").distinct().groupBy(
        context_prefix("ngram").alias("prefix")
    ).agg(F.count(F.lit(1)).cast("double").alias("n_trigrams_est"))


def context_fanout(counts: DataFrame, complete_stats: DataFrame) -> DataFrame:
    """``prefix, n_trigrams, occurrences, n_scored`` per context.

    A trigram is scored exactly when its total ``c0 + c1`` is a complete
    class, so the flag comes from a broadcast of the (small, size-checked)
    class table rather than a join of two trigram-sized tables. The distinct
    trigrams are already one row each in ``counts``, so the rest is a single
    partial aggregate.
    """
    complete_r = bounded_broadcast(
        complete_stats.select("r").withColumn("_s", F.lit(1)), MAX_BROADCAST_CLASSES
    )
    flagged = counts.withColumn("r", F.col("c0") + F.col("c1")).join(complete_r, "r", "left")
    return flagged.groupBy(context_prefix("ngram").alias("prefix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trigrams"),
        F.sum("r").cast("bigint").alias("occurrences"),
        F.count("_s").cast("bigint").alias("n_scored"),
    )


def top_trigrams(totals: DataFrame, k: int = 100) -> DataFrame:
    """``rank, ngram, occurrences``: the ``k`` largest totals, ties by n-gram.

    Planned as a take-ordered: each task keeps its own ``k`` best before the
    single final merge, so only ``k`` rows per task move; the rank is then
    numbered over those ``k`` rows alone.
    """
    order = (F.col("occurrences").desc(), F.col("ngram").asc())
    best = totals.select("ngram", "occurrences").orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), "ngram", "occurrences"
    )


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def model_invariants(counts: DataFrame, total: DataFrame, stats: DataFrame) -> DataFrame:
    """One row of sums and four booleans that hold for any correct split:
    the ``nr`` of each fold sum to the trigram count, the ``tr`` to the other
    fold's total, both folds to ``N``, and ``sum(r * nr)`` to the own fold's
    total. Nulls count as 0."""
    c = counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trigrams"),
        F.coalesce(F.sum("c0"), F.lit(0)).cast("bigint").alias("sum_c0"),
        F.coalesce(F.sum("c1"), F.lit(0)).cast("bigint").alias("sum_c1"),
    )
    s = stats.agg(
        F.coalesce(F.sum(_zero_if_null("nr0")), F.lit(0)).alias("s_nr0"),
        F.coalesce(F.sum(_zero_if_null("nr1")), F.lit(0)).alias("s_nr1"),
        F.coalesce(F.sum(_zero_if_null("tr01")), F.lit(0)).alias("s_tr01"),
        F.coalesce(F.sum(_zero_if_null("tr10")), F.lit(0)).alias("s_tr10"),
        F.coalesce(F.sum(F.col("r") * _zero_if_null("nr0")), F.lit(0)).alias("s_rnr0"),
        F.coalesce(F.sum(F.col("r") * _zero_if_null("nr1")), F.lit(0)).alias("s_rnr1"),
    )
    # The class sums come in as one scalar subquery returning a struct.
    sums = s.select(F.struct(*s.columns)).scalar()
    row = c.select(
        "*",
        total.select("n_total").scalar().alias("n_total"),
        *[sums.getField(name).alias(name) for name in s.columns],
    )
    return row.select(
        "n_trigrams",
        "n_total",
        "sum_c0",
        "sum_c1",
        ((F.col("s_nr0") == F.col("n_trigrams")) & (F.col("s_nr1") == F.col("n_trigrams"))).alias(
            "nr_ok"
        ),
        ((F.col("s_tr01") == F.col("sum_c1")) & (F.col("s_tr10") == F.col("sum_c0"))).alias("tr_ok"),
        (F.col("sum_c0") + F.col("sum_c1") == F.col("n_total")).alias("mass_ok"),
        ((F.col("s_rnr0") == F.col("sum_c0")) & (F.col("s_rnr1") == F.col("sum_c1"))).alias("r_ok"),
    )
