"""Typed words that the corpus doesn't know, and the words probably meant.

A slip is one character inserted, removed or replaced, or two neighbours swapped.
Two words a slip apart share a key, so candidates come from an equi-join:

- Short words share a word that is left when at most one character is taken out.
- Long words would have too many of those. A slip leaves one half of a word as it is,
  so they share their beginning or their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.functions import context_words
from trigrove.operators.serving import distinct_requests
from trigrove.session import materialize

# Typed words of up to this many characters are found by taking characters out.
SHORT = 24


def _shortened(word: Column) -> Column:
    """A short ``word`` and every result of taking out one of its characters."""
    without = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    places = F.sequence(F.lit(1), F.least(F.length(word), F.lit(SHORT + 1)))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, without)))


def _ends(word: Column, length: Column) -> Column:
    """Beginning and end of ``word``, to be compared with typed words of ``length``."""
    half = F.floor(length / 2).cast("int") - 1
    size = length.cast("string")
    return F.array(
        F.concat(size, F.lit(" start "), F.substring(word, F.lit(1), half)),
        F.concat(size, F.lit(" end "), F.substring(word, F.length(word) - half + 1, half)),
    )


def _typed_keys(word: Column) -> Column:
    return F.when(F.length(word) <= SHORT, _shortened(word)).otherwise(_ends(word, F.length(word)))


def _corpus_keys(word: Column) -> Column:
    """Keys for typed words that are shorter or longer by one, or as long."""
    none = F.array().cast("array<string>")
    near = F.filter(F.array(*(F.length(word) + d for d in (-1, 0, 1))), lambda n: n > SHORT)
    return F.concat(
        F.when(F.length(word) <= SHORT + 1, _shortened(word)).otherwise(none),
        F.flatten(F.transform(near, lambda n: _ends(word, n))),
    )


def _shared_start(a: Column, b: Column) -> Column:
    """How many characters ``a`` and ``b`` begin with in common, found by halving, so
    that very long words are compared some 30 times and not once a character."""
    steps = F.array(*(F.lit(2**i) for i in range(30, -1, -1)))
    begin = lambda word, n: F.substring(word, F.lit(1), n)
    longer = lambda n, step: (n + step <= F.length(a)) & (begin(a, n + step) == begin(b, n + step))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(longer(n, step), n + step).otherwise(n))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one slip turns ``a`` into ``b``; equal words are not a slip apart.

    The slip is where the words first differ, and after it they must be equal.
    """
    char = lambda word, i: F.substring(word, i, F.lit(1))
    rest = lambda word, i: F.substring(word, i, F.length(word))
    longer = F.length(a) - F.length(b)
    swapped = lambda n: (char(a, n + 1) == char(b, n + 2)) & (char(a, n + 2) == char(b, n + 1)) & (rest(a, n + 3) == rest(b, n + 3))
    slip = lambda n: (
        F.when(longer == 1, rest(a, n + 2) == rest(b, n + 1))
        .when(longer == -1, rest(a, n + 1) == rest(b, n + 2))
        .otherwise((longer == 0) & ((rest(a, n + 2) == rest(b, n + 2)) | swapped(n)))
    )
    return (a != b) & F.exists(F.array(_shared_start(a, b)), slip)


def correct_words(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """``word, n_requests, n_candidates, correction`` for every word in the context of
    ``requests`` that is no part of an n-gram in ``counts`` (``ngram, c0, c1``).

    ``n_requests`` counts distinct requests, ``n_candidates`` the corpus words a slip away.
    ``correction`` is the most frequent of these, the first in byte order where several
    are, and null if there are none. Characters are Unicode code points, compared exactly.
    """
    parts = counts.select(F.explode(F.split("ngram", " ", -1)).alias("known"), (F.col("c0") + F.col("c1")).alias("n"))
    corpus = materialize(parts.filter("known != ''").groupBy("known").agg(F.sum("n").alias("weight")), "corpus-words")
    typed = distinct_requests(requests).select(F.explode(F.array_distinct(context_words("context"))).alias("word"))
    typed = typed.groupBy("word").agg(F.count(F.lit(1)).alias("n_requests"))
    unknown = materialize(typed.join(corpus, F.col("word") == F.col("known"), "left_anti"), "unknown-words")
    asked = unknown.select("word", F.explode(_typed_keys(F.col("word"))).alias("key"))
    keyed = corpus.select("known", "weight", F.explode(_corpus_keys(F.col("known"))).alias("key"))
    met = asked.join(keyed, "key").filter(one_slip_apart(F.col("word"), F.col("known")))
    candidates = met.groupBy("word", "known").agg(F.max("weight").alias("weight"))
    best = F.min(F.struct((-F.col("weight")).alias("minus_weight"), "known"))["known"]
    chosen = candidates.groupBy("word").agg(F.count(F.lit(1)).alias("n_candidates"), best.alias("correction"))
    return unknown.join(chosen, "word", "left").select(
        "word", "n_requests", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), "correction"
    )
