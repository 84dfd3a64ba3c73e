"""The most probable phrase after a context, not only the most probable word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS, bounded_broadcast
from trigrove.session import materialize


def _word_steps(model: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """``prefix, w3, p, then``: the probability of each word after a context, and the
    context that it leads to."""
    words = materialize(
        model.filter("prob > 0").groupBy("prefix", "w3").agg(F.sum("prob").alias("mass")), "word-mass"
    )
    # Summed from the same numbers that are divided, so that p is never above 1.
    totals = materialize(words.groupBy("prefix").agg(F.sum("mass").alias("total")), "context-mass")
    then = F.concat(F.substring_index("prefix", " ", -1), F.lit(" "), F.col("w3"))
    steps = words.join(bounded_broadcast(totals, max_broadcast_rows), "prefix")
    return materialize(steps.select("prefix", "w3", (F.col("mass") / F.col("total")).alias("p"), then.alias("then")), "word-steps")


def _best(p: Column, phrase: Column) -> Column:
    """The phrase with the highest probability; ties go to the first in byte order."""
    return F.min(F.struct((-p).alias("minus_p"), phrase.alias("phrase"))).alias("best")


def likely_phrases(model: DataFrame, length: int = 3, max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS) -> DataFrame:
    """``prefix, n_words, phrase, prob``: for each context the most probable phrase of
    ``length`` words, or of the most words that the model can continue it by.

    The probability of a phrase is the product of those of its words, each after the two
    words before it. All phrases compete: the best phrase of n words after a context is
    one of its words and the best phrase of n - 1 words after the context that this
    leads to, so every further word costs one join with a row per context.
    """
    steps = _word_steps(model, max_broadcast_rows)
    best = steps.groupBy("prefix").agg(_best(F.col("p"), F.array("w3")))
    found = []
    for n in range(1, length + 1):
        if n > 1:
            rest = bounded_broadcast(found[-1].select(F.col("prefix").alias("then"), "best"), max_broadcast_rows)
            p, phrase = F.col("p") * -F.col("best.minus_p"), F.concat(F.array("w3"), F.col("best.phrase"))
            best = steps.join(rest, "then").groupBy("prefix").agg(_best(p, phrase))
        found.append(materialize(best.withColumn("n_words", F.lit(n)), "phrases"))
    every = found[0]
    for longer in found[1:]:
        every = every.unionByName(longer)
    longest = every.groupBy("prefix").agg(F.max_by("best", "n_words").alias("best"), F.max("n_words").alias("n_words"))
    return longest.select("prefix", "n_words", F.col("best.phrase").alias("phrase"), (-F.col("best.minus_p")).alias("prob"))
