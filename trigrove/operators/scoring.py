"""Deleted-estimation scoring.

A trigram ``g`` with total ``r = c0(g) + c1(g)`` is scored only when class
``r`` is complete (``nr0(r)`` and ``nr1(r)`` both exist):

    P(g) = (tr01(r) + tr10(r)) / (N * (nr0(r) + nr1(r)))

The statistics are built on per-fold counts but looked up by the total, which
defines the estimator; trigrams of other classes are dropped. ``P`` is a joint
probability and does not sum to one.

The class table is small (at most about ``2 * sqrt(2 N)`` rows) but it still
grows with the corpus, so it is broadcast only after its size is checked; past
the limit the join is a shuffle join, where adaptive execution splits the
heavily skewed ``r = 1`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import java_double_text
from trigrove.operators.broadcast import bounded_broadcast, join_on_groups
from trigrove.operators.classes import STAT_NAMES, filter_complete_classes
from trigrove.session import materialize

# Rows of a class table that may be broadcast; about 50 MB of five longs.
MAX_BROADCAST_CLASSES = 1_000_000


def _class_probability():
    """``(tr01 + tr10) / (N * (nr0 + nr1))`` in doubles, evaluated only where
    ``N`` is not 0 (a corpus with ``N = 0`` has no probabilities)."""
    n_total = F.col("n_total").cast("double")
    value = (F.col("tr01") + F.col("tr10")) / (n_total * (F.col("nr0") + F.col("nr1")))
    return F.when(F.col("n_total") != 0, value).cast("double")


def _with_total(df: DataFrame, total: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``n_total`` of its group (or of the whole corpus)."""
    if not by:
        # total is one row: attach it as a scalar subquery, evaluated once.
        return df.withColumn("n_total", total.select("n_total").scalar())
    per_group = bounded_broadcast(total.select(*by, "n_total"), MAX_BROADCAST_CLASSES)
    return join_on_groups(df, per_group, by, (), "inner")


def join_class_stats(
    counts: DataFrame,
    complete_stats: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CLASSES,
    by: tuple[str, ...] = (),
    known_rows: int | None = None,
) -> DataFrame:
    """Attach to each trigram the statistics of its total-count class.

    Many-to-one inner join on ``c0 + c1 = r`` (within each group of ``by``);
    trigrams of incomplete classes drop out. ``known_rows`` is an upper bound
    of the class table's size when the caller has one; otherwise it is
    counted.
    """
    stats = complete_stats.select(*by, "r", *STAT_NAMES)
    if known_rows is None:
        stats = bounded_broadcast(stats, max_broadcast_rows)
    elif known_rows <= max_broadcast_rows:
        stats = F.broadcast(stats)
    keyed = counts.withColumn("r", F.col("c0") + F.col("c1"))
    return join_on_groups(keyed, stats, by, ("r",), "inner").select(
        *by, "ngram", "c0", "c1", "r", *STAT_NAMES
    )


def deleted_estimate(
    joined: DataFrame, total: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """``ngram, prob``; fails when a row lacks a statistic.

    ``N`` is turned into a double before the product, so no 64-bit product can
    overflow. A corpus with ``N = 0`` scores nothing.
    """
    missing = F.lit(False)
    for s in STAT_NAMES:
        missing = missing | F.col(s).isNull()
    checked = F.when(
        missing,
        F.raise_error(F.concat(F.lit("missing class statistic for trigram: "), F.col("ngram"))),
    ).otherwise(_class_probability())
    return (
        _with_total(joined, total, by)
        .filter(F.col("n_total") != 0)
        .select(*by, "ngram", checked.cast("double").alias("prob"))
    )


def scored_classes(
    complete_stats: DataFrame, total: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """``[by...,] r, prob, prob_text``: the probability of each complete class,
    computed once per class (a few hundred rows), with its Java-style text.

    Every trigram of a class gets the same probability, so scoring the classes
    and joining them to the trigrams does the division and the number
    formatting per class instead of per trigram.
    """
    scored = (
        _with_total(complete_stats, total, by)
        .filter(F.col("n_total") != 0)
        .select(*by, "r", _class_probability().alias("prob"))
    )
    return scored.withColumn("prob_text", java_double_text("prob"))


def class_probabilities(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``[by...,] r, prob`` of each scored class, from the whole class table.

    ``N`` is the table's own sum of ``tr01`` and ``tr10``, taken by a window over its few
    rows. So counts that are not stored are aggregated once for both.
    """
    mass = F.coalesce(F.col("tr01"), F.lit(0)) + F.coalesce(F.col("tr10"), F.lit(0))
    with_total = stats.withColumn("n_total", F.sum(mass).over(Window.partitionBy(*by)))
    complete = filter_complete_classes(with_total).filter(F.col("n_total") != 0)
    return complete.select(*by, "r", _class_probability().alias("prob"))


def score_by_class(
    counts: DataFrame,
    classes: DataFrame,
    by: tuple[str, ...] = (),
    known_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_CLASSES,
) -> DataFrame:
    """``[by...,] ngram, prob, prob_text``: each trigram of a scored class, with
    its class's probability (a many-to-one join on ``c0 + c1 = r``)."""
    side = classes.select(*by, "r", "prob", "prob_text")
    if known_rows is None:
        side = bounded_broadcast(side, max_broadcast_rows)
    elif known_rows <= max_broadcast_rows:
        side = F.broadcast(side)
    keyed = counts.withColumn("r", F.col("c0") + F.col("c1"))
    return join_on_groups(keyed, side, by, ("r",), "inner").select(
        *by, "ngram", "prob", "prob_text"
    )


def class_probability_table(
    complete_stats: DataFrame, total: DataFrame, counts: DataFrame
) -> DataFrame:
    """The model in compact form: one probability per complete class, with
    ``n_scored``, the number of trigrams whose total is ``r``."""
    per_total = counts.groupBy((F.col("c0") + F.col("c1")).alias("r")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored")
    )
    scored = _with_total(complete_stats, total).filter(F.col("n_total") != 0)
    return scored.join(per_total, "r", "left").select(
        "r", *STAT_NAMES, _class_probability().alias("prob"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
    )


def class_estimate_agreement(complete_stats: DataFrame) -> DataFrame:
    """How far the two halves of the split agree, per complete class ``r``.

    ``expected_0`` (``tr01 / nr0``) is the mean count in fold 1 of a trigram
    seen ``r`` times in fold 0, ``expected_1`` (``tr10 / nr1``) the same the
    other way round, and ``expected_deleted`` (``(tr01 + tr10) / (nr0 + nr1)``)
    the pooled count the deleted estimate scores with. ``fold_ratio`` is
    ``expected_0 / expected_1``, null when ``expected_1`` is 0. A narrow
    projection of the class table (one row per class).
    """
    e0 = F.col("tr01") / F.col("nr0")
    e1 = F.col("tr10") / F.col("nr1")
    return complete_stats.select(
        "r",
        "nr0",
        "nr1",
        e0.cast("double").alias("expected_0"),
        e1.cast("double").alias("expected_1"),
        ((F.col("tr01") + F.col("tr10")) / (F.col("nr0") + F.col("nr1")))
        .cast("double")
        .alias("expected_deleted"),
        F.when(F.col("tr10") != 0, e0 / e1).cast("double").alias("fold_ratio"),
    )


def unscored_trigrams(
    counts: DataFrame, stats: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_CLASSES
) -> DataFrame:
    """The trigrams scoring drops, with ``reason``: ``one_fold`` when exactly one
    of ``nr0(r)``, ``nr1(r)`` exists, ``no_fold`` when neither does."""
    incomplete = stats.filter(F.col("nr0").isNull() | F.col("nr1").isNull()).select(
        "r",
        F.when(F.col("nr0").isNull() & F.col("nr1").isNull(), F.lit("no_fold"))
        .otherwise(F.lit("one_fold"))
        .alias("reason"),
    )
    complete_r = bounded_broadcast(
        stats.filter(F.col("nr0").isNotNull() & F.col("nr1").isNotNull()).select("r"),
        max_broadcast_rows,
    )
    known = bounded_broadcast(incomplete, max_broadcast_rows)
    keyed = counts.withColumn("r", F.col("c0") + F.col("c1"))
    dropped = keyed.join(complete_r, "r", "left_anti")
    return dropped.join(known, "r", "left").select(
        "ngram", "c0", "c1", "r", F.coalesce(F.col("reason"), F.lit("no_fold")).alias("reason")
    )


def per_fold_estimate(
    counts: DataFrame,
    stats: DataFrame,
    total: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CLASSES,
) -> DataFrame:
    """Score every observed trigram: ``(tr01(c0)/nr0(c0) + tr10(c1)/nr1(c1)) / N``.

    The statistics are taken at the trigram's own per-fold counts, where they
    always exist, so nothing is dropped and the scores sum to one.
    """
    fold0 = bounded_broadcast(
        stats.filter(F.col("nr0").isNotNull()).select(
            F.col("r").alias("c0"), (F.col("tr01") / F.col("nr0")).alias("e0")
        ),
        max_broadcast_rows,
    )
    fold1 = bounded_broadcast(
        stats.filter(F.col("nr1").isNotNull()).select(
            F.col("r").alias("c1"), (F.col("tr10") / F.col("nr1")).alias("e1")
        ),
        max_broadcast_rows,
    )
    scored = counts.join(fold0, "c0", "inner").join(fold1, "c1", "inner")
    prob = F.when(
        F.col("n_total") != 0, (F.col("e0") + F.col("e1")) / F.col("n_total").cast("double")
    )
    return (
        _with_total(scored, total)
        .filter(F.col("n_total") != 0)
        .select("ngram", prob.cast("double").alias("prob"))
    )


def unscored_mass(unscored: DataFrame, total: DataFrame) -> DataFrame:
    """Per drop reason: trigrams, their occurrences and that share of ``N``
    (null when ``N`` is 0). Shows how much of the corpus the model leaves out."""
    per_reason = unscored.groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trigrams"),
        F.sum("r").cast("bigint").alias("occurrences"),
    )
    share = F.when(
        F.col("n_total") != 0, F.col("occurrences") / F.col("n_total").cast("double")
    )
    return _with_total(per_reason, total).select(
        "reason", "n_trigrams", "occurrences", share.alias("share_of_total")
    )


def calibration(counts: DataFrame, probs: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Each class's probability beside what new text shows: ``r, n_trigrams, prob,
    new_occurrences, observed``.

    ``counts`` and ``probs`` are those of a model, ``new_counts`` the counts (``ngram,
    c0, c1``) of text that it has not seen. ``observed`` is the mean share of the new text
    that a trigram of the class has, which ``prob`` should predict; null if the new text
    is empty. One more row, with a null ``r`` and ``prob``, has the new text's n-grams that
    the model doesn't score, if there are any.
    """
    total = (F.col("c0") + F.col("c1")).alias("r")
    known = materialize(probs.join(counts.select("ngram", total), "ngram"), "scored-totals")
    new = new_counts.select("ngram", (F.col("c0") + F.col("c1")).alias("n"))
    seen = new.join(known.select("ngram", "r"), "ngram", "left").groupBy("r")
    seen = materialize(seen.agg(F.sum("n").alias("new_occurrences"), F.count(F.lit(1)).alias("_ngrams")), "new-occurrences")
    size = seen.agg(F.coalesce(F.sum("new_occurrences"), F.lit(0)).alias("_size"))
    classes = known.groupBy("r").agg(F.count(F.lit(1)).alias("n_trigrams"), F.first("prob").alias("prob"))
    # A null class only comes from the new text.
    both = classes.join(seen.drop("_ngrams"), "r", "left").unionByName(
        seen.filter("r is null").withColumnRenamed("_ngrams", "n_trigrams"), allowMissingColumns=True
    )
    occurrences = F.coalesce("new_occurrences", F.lit(0)).cast("bigint")
    # One row with the size of the new text, a double in the product: that may exceed 64 bits.
    return both.crossJoin(F.broadcast(size)).select(
        "r",
        "n_trigrams",
        "prob",
        occurrences.alias("new_occurrences"),
        F.when(F.col("_size") != 0, occurrences / (F.col("_size").cast("double") * F.col("n_trigrams"))).alias("observed"),
    )
