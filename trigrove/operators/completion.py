"""Completing half-typed words: the best words for each context and the letters so far,
and how many keystrokes that saves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import third_word
from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS, bounded_broadcast
from trigrove.session import materialize


def _beginnings(word: str, shortest: int) -> Column:
    """The first characters of ``word``, from ``shortest`` of them to all."""
    return F.transform(F.sequence(F.lit(shortest), F.length(word)), lambda i: F.substring(F.col(word), F.lit(1), i))


def _completions(words: DataFrame, by: list[str], order: list[Column], k: int, shortest: int = 1) -> DataFrame:
    """The first ``k`` of each group's ``word`` for every beginning of them. The rank
    filter is planned as a window group limit, so only ``k`` rows per beginning and task
    are shuffled."""
    begun = words.filter("word != ''").withColumn("letters", F.explode(_beginnings("word", shortest)))
    rank = F.row_number().over(Window.partitionBy(*by, "letters").orderBy(*order))
    return begun.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def _order() -> list[Column]:
    """Best words first; ties go to the first in byte order."""
    return [F.desc("score"), F.asc("word")]


def _ranked_words(model: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``word`` and ``score``, per ``prefix`` of the model and without context."""
    known = model.groupBy("prefix", F.col("w3").alias("word")).agg(F.max("prob").alias("score"))
    anywhere = counts.groupBy(third_word("ngram").alias("word")).agg(F.sum(F.col("c0") + F.col("c1")).alias("score"))
    return known, anywhere


def word_completions(model: DataFrame, counts: DataFrame, k: int = 3) -> DataFrame:
    """``prefix, letters, rank, word``: up to ``k`` words that begin with ``letters``.

    For each ``prefix`` of ``model`` they are its most probable words, and with a null
    prefix, for unknown contexts, the most frequent third words of ``counts`` (``ngram,
    c0, c1``). Ties go to the first word in byte order. ``letters`` is any beginning of
    a word, up to the whole word, counted in Unicode code points. Null and empty words
    complete nothing.
    """
    known, anywhere = _ranked_words(model, counts)
    names = ["prefix", "letters", "rank", "word"]
    of_context = _completions(known, ["prefix"], _order(), k).select(*names)
    without = _completions(anywhere, [], _order(), k).withColumn("prefix", F.lit(None).cast("string"))
    return of_context.unionByName(without.select(*names))


def keystroke_savings(
    typed: DataFrame,
    model: DataFrame,
    counts: DataFrame,
    k: int = 3,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """``lang, n_eval, characters, keystrokes, saved`` of people who pick their word as
    soon as it is on offer.

    ``typed`` has a row per request: ``lang, prefix, next_word``. After each character,
    ``k`` words that begin with those typed are on offer: first those of the context, then
    the most frequent ones. Picking is one keystroke. A word that never comes up, or only
    with its last character, costs its length. ``saved`` is null without characters.
    """
    typed = materialize(typed.groupBy("lang", "prefix", "next_word").agg(F.count(F.lit(1)).alias("n")), "typed-words")
    known, anywhere = _ranked_words(model, counts)
    contexts = bounded_broadcast(typed.select("prefix").distinct(), max_broadcast_rows)
    # Other words are never on offer, so their beginnings needn't be looked up.
    words = typed.select("prefix", "next_word").distinct()
    words = words.join(anywhere.select(F.col("word").alias("next_word")), "next_word", "left_semi")
    begun = words.withColumn("letters", F.explode(_beginnings("next_word", 0)))

    def offered(found: DataFrame, by: list[str], name: str) -> DataFrame:
        ranked = F.array_sort(F.collect_list(F.struct("rank", "word")))
        return found.groupBy(*by, "letters").agg(F.transform(ranked, lambda x: x["word"]).alias(name))

    near = _completions(known.join(contexts, "prefix", "left_semi"), ["prefix"], _order(), k, 0)
    begun = begun.join(offered(near, ["prefix"], "near"), ["prefix", "letters"], "left")
    begun = begun.join(offered(_completions(anywhere, [], _order(), k, 0), [], "far"), "letters", "left")
    # A context with fewer than k such words has them all listed, so k of the others are enough.
    none = F.array().cast("array<string>")
    offer = F.slice(F.array_distinct(F.concat(F.coalesce("near", none), F.coalesce("far", none))), 1, k)
    picked = begun.filter(F.array_contains(offer, F.col("next_word"))).groupBy("prefix", "next_word")
    picked = picked.agg((F.min(F.length("letters")) + 1).alias("strokes"))
    length = F.length("next_word")
    costs = typed.join(picked, ["prefix", "next_word"], "left").select(
        "lang", "n", (F.col("n") * length).alias("characters"), (F.col("n") * F.least("strokes", length)).alias("keystrokes")
    )
    sums = costs.groupBy("lang").agg(
        F.sum("n").alias("n_eval"), F.sum("characters").alias("characters"), F.sum("keystrokes").alias("keystrokes")
    )
    return sums.withColumn("saved", F.when(F.col("characters") > 0, 1 - F.col("keystrokes") / F.col("characters")))
