"""How far to trust long and short contexts when predicting the next word.

A typed word gets four probabilities: given the last two words, given the last word
alone, by its overall frequency, and the same for every word. Their weights are
fitted to what was typed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize

LEVELS = ("p3", "p2", "p1", "p0")


def typed_word_probabilities(evaluated: DataFrame, model: DataFrame) -> DataFrame | None:
    """``n`` requests with each combination of ``p3``, ``p2``, ``p1`` and ``p0``.

    ``evaluated`` has each request's ``prefix`` (its last two words) and ``next_word``.
    Probabilities are shares of the summed ``prob`` of ``model``; a context that the
    model doesn't have gives 0. None if the model has no row with a probability.
    """
    second = F.get(F.split("prefix", " ", -1), 1)
    typed = evaluated.groupBy("prefix", "next_word").agg(F.count(F.lit(1)).alias("n")).withColumn("last", second)
    words = model.filter("prob > 0").groupBy("prefix", F.col("w3").alias("next_word")).agg(F.sum("prob").alias("in_context"))
    words = materialize(words, "context-words")
    after = words.groupBy(second.alias("last"), "next_word").agg(F.sum("in_context").alias("after_last"))
    after = materialize(after, "following-words")
    overall = materialize(after.groupBy("next_word").agg(F.sum("after_last").alias("anywhere")), "all-words")
    total, vocabulary = overall.agg(F.sum("anywhere"), F.count(F.lit(1))).first()
    if not vocabulary:
        return None
    found = (
        typed.join(words, ["prefix", "next_word"], "left")
        .join(words.groupBy("prefix").agg(F.sum("in_context").alias("of_context")), "prefix", "left")
        .join(after, ["last", "next_word"], "left")
        .join(after.groupBy("last").agg(F.sum("after_last").alias("of_last")), "last", "left")
        .join(overall, "next_word", "left")
    )
    shares = [
        F.col("in_context") / F.col("of_context"),
        F.col("after_last") / F.col("of_last"),
        F.col("anywhere") / total,
        F.lit(1 / vocabulary),
    ]
    levels = [F.coalesce(share, F.lit(0.0)).alias(name) for share, name in zip(shares, LEVELS, strict=True)]
    return found.select("n", *levels).groupBy(*LEVELS).agg(F.sum("n").alias("n"))


def _sums(typed: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Requests, and the mean log probability with its first and second derivatives."""
    k = len(LEVELS)
    mixed = sum(F.col(level) * float(w) for level, w in zip(LEVELS, weights, strict=True))
    rows = typed.withColumn("mixed", mixed)
    log = F.when(F.col("mixed") > 0, F.ln("mixed")).otherwise(float("-inf"))
    parts = [F.col(level) / F.when(F.col("mixed") > 0, F.col("mixed")) for level in LEVELS]
    products = [parts[i] * parts[j] for i in range(k) for j in range(i, k)]
    sums = rows.agg(F.sum("n"), *[F.sum(F.col("n") * x) for x in (log, *parts, *products)]).first()
    n, value, *rest = [0.0 if x is None else x for x in sums]
    slope, curve = np.array(rest[:k]), np.zeros((k, k))
    curve[np.triu_indices(k)] = rest[k:]
    return int(n), value / max(n, 1), slope / max(n, 1), (curve + np.triu(curve, 1).T) / max(n, 1)


def _step(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The weights, none negative and 1 in all, where the quadratic approximation
    around ``weights`` is highest. Every choice of weights that are 0 is tried."""
    k, best = len(weights), (0.0, weights)
    for size in range(1, k + 1):
        for own in map(list, combinations(range(k), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size] = curve[np.ix_(own, own)]
            system[size, size] = 0
            solved = np.linalg.lstsq(system, np.append((slope + curve @ weights)[own], 1), rcond=None)[0]
            new = np.zeros(k)
            new[own] = solved[:size]
            move = new - weights
            gain = slope @ move - move @ curve @ move / 2
            if new.min() >= 0 and abs(new.sum() - 1) < 1e-9 and gain > best[0]:
                best = gain, new
    return best[1]


def fit_weights(typed: DataFrame, tolerance: float = 1e-7, max_steps: int = 200) -> tuple[np.ndarray, float, int] | None:
    """The weights of ``p3`` to ``p0`` that maximise the mean log of their sum, that
    mean, and the number of requests. None without requests.

    Each step needs one pass of sums over ``typed``. The mean is concave in the weights,
    so its distance from the maximum is at most the largest derivative minus 1; the
    search ends when that is within ``tolerance``.
    """
    weights = np.full(len(LEVELS), 1 / len(LEVELS))
    n, value, slope, curve = _sums(typed, weights)
    if not n:
        return None
    for _ in range(max_steps):
        if slope.max() - 1 <= tolerance:
            return weights, value, n
        move = _step(weights, slope, curve) - weights
        while True:
            new = _sums(typed, weights + move)
            if new[1] > value:
                break
            if np.abs(move).max() < 1e-9:
                # Shares of the gains always lead upwards, if slowly.
                move = weights * slope - weights
                new = _sums(typed, weights + move)
                break
            move = move / 2
        weights, (n, value, slope, curve) = weights + move, new
    raise RuntimeError(f"no maximum found in {max_steps} steps")
