"""Fallback suggestions, the monthly backtest and the weights of contexts, on made-up
requests."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from trigrove.operators.interpolation import fit_weights, typed_word_probabilities
from trigrove.operators.serving import answer_with_backoff
from trigrove.plans.backtest import backtest_months


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_backoff_fills_from_shorter_contexts(spark, max_rows):
    suggestions = spark.createDataFrame([("a b", ["c"]), ("x y", ["p", "q", "r"])], "prefix string, suggestions array<string>")
    counts = [("a b c", 9, 0), ("z b d", 2, 2), ("y b c", 1, 0), ("y b e", 4, 0), ("m n the", 50, 0), ("m n of", 0, 40), ("m n B", 40, 0)]
    requests = [
        (1, "so a b"), (1, "so a b"), (2, "x y"), (3, "b"), (4, None), (5, " \n"), (6, "never seen"), (7, "x b"),
    ]
    found = answer_with_backoff(
        spark.createDataFrame(requests, "request_id long, context string"),
        suggestions,
        spark.createDataFrame(counts, "ngram string, c0 long, c1 long"),
        max_broadcast_rows=max_rows,
    )
    # Words that follow b: c (10), d and e (4 each). Everywhere: the (50), B and of (40 each).
    anywhere = (["the", "B", "of"], [0, 0, 0])
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        1: (["c", "d", "e"], [2, 1, 1]), 2: (["p", "q", "r"], [2, 2, 2]), 3: (["c", "d", "e"], [1, 1, 1]),
        4: anywhere, 5: anywhere, 6: anywhere, 7: (["c", "d", "e"], [1, 1, 1]),
    }


def test_backoff_with_few_words(spark):
    requests = spark.createDataFrame([(1, "a b")], "request_id long, context string")
    none = spark.createDataFrame([], "prefix string, suggestions array<string>")
    counts = spark.createDataFrame([("x b c", 1, 0), ("x a d", 5, 0)], "ngram string, c0 long, c1 long")
    assert tuple(answer_with_backoff(requests, none, counts).first()) == (1, ["c", "d"], [1, 0])
    assert tuple(answer_with_backoff(requests, none, counts.limit(0)).first()) == (1, [], [])


def test_late_requests_are_not_learned(spark):
    """d is typed four times after each of two contexts in January, but the requests of
    one arrive only in March. The corpus knows neither context. Its trigrams occur 1 to 8
    times, in either fold, so that every trigram typed so often has a probability."""
    records = [(f"w{i} x y", "1", 1 + i % 8) for i in range(160)]
    records = spark.createDataFrame(records, "ngram string, unit string, occurrences long")
    typed = [(i, "2026-01-05 10:00:00", "2026-01-05 10:00:01", "g h", "d") for i in range(4)]
    typed += [(10 + i, "2026-01-31 23:59:59", "2026-03-01 00:00:00", "j k", "d") for i in range(4)]
    typed += [(20 + m, f"2026-0{m}-15 00:00:00", f"2026-0{m}-15 00:00:01", p, "d") for m, p in ((2, "g h"), (3, "j k"), (4, "j k"))]
    requests = spark.createDataFrame(typed, "request_id long, event string, received string, prefix string, next_word string")
    requests = requests.selectExpr("*", "timestamp(event) as event_time", "timestamp(received) as received_time")
    found = {str(r["month"]): tuple(r)[1:] for r in backtest_months(requests, records).collect()}
    # Month: requests, answered by the corpus and the adapted model, hits of both.
    assert {m: r[0] for m, r in found.items()} == {"2026-01-01": 8, "2026-02-01": 1, "2026-03-01": 1, "2026-04-01": 1}
    assert found["2026-01-01"] == (8, 0, 0, 0, 0)
    assert found["2026-02-01"] == (1, 0, 1, 0, 1)
    assert found["2026-03-01"] == (1, 0, 0, 0, 0), "requests that arrived in March were used for March"
    assert found["2026-04-01"] == (1, 0, 1, 0, 1)


def test_only_models_asked_are_ranked(spark):
    """Each context is ranked for the corpus and the months of its own requests. Requests
    without a month ask nothing, and copies of a request ask the same."""
    records = [(f"{p} w{i}", "1", 1 + i % 4) for p in ("a b", "c d", "e f", "g h") for i in range(40)]
    typed = [(1, "2026-01-05", "a b", "w1"), (2, "2026-03-05", "a b", "w2"), (3, "2026-02-05", "c d", "w3"), (3, "2026-02-05", "c d", "w3"), (4, None, "e f", "w1"), (5, "2026-02-07", "x y", "w1")]
    requests = spark.createDataFrame(typed, "request_id long, day string, prefix string, next_word string")
    requests = requests.selectExpr("*", "timestamp(day) as event_time", "timestamp(day) as received_time")
    result = backtest_months(requests, spark.createDataFrame(records, "ngram string, unit string, occurrences long"))
    ranked = spark.read.parquet(*[f for f in result.inputFiles() if "monthly-suggestions" in f])
    pairs = {(r["prefix"]["words"], r["prefix"]["variant"]) for r in ranked.collect()}
    assert pairs == {("a b", 0), ("a b", 1), ("a b", 3), ("c d", 0), ("c d", 2)}
    assert {str(r["month"]): tuple(r)[1:4] for r in result.collect()} == {"2026-01-01": (1, 1, 1), "2026-02-01": (3, 2, 2), "2026-03-01": (1, 1, 1)}


def mean_log(typed: list[tuple], weights) -> float:
    total = sum(r[-1] for r in typed)
    return sum(n * math.log(m) if (m := float(np.dot(p, weights))) > 0 else -math.inf for *p, n in typed) / total


@pytest.mark.parametrize(
    "typed",
    [
        [(0.5, 0.2, 0.1, 0.01, 6), (0.0, 0.3, 0.05, 0.01, 5), (0.0, 0.0, 0.2, 0.01, 3), (0.0, 0.0, 0.0, 0.01, 2)],
        [(0.9, 0.1, 0.1, 0.1, 100)],
        [(0.0, 0.0, 0.0, 0.5, 4)],
        [(0.3, 0.3, 0.0, 0.001, 50), (0.0, 0.1, 0.4, 0.001, 1)],
    ],
)
def test_weights_are_at_the_maximum(spark, typed):
    table = spark.createDataFrame(typed, "p3 double, p2 double, p1 double, p0 double, n long")
    weights, value, n = fit_weights(table)
    assert n == sum(r[-1] for r in typed)
    assert min(weights) >= 0 and math.isclose(sum(weights), 1)
    assert math.isclose(value, mean_log(typed, weights), rel_tol=1e-9)
    steps = 20
    grid = [np.array(x) / steps for x in itertools.product(range(steps + 1), repeat=4) if sum(x) == steps]
    best, size = max(grid, key=lambda w: mean_log(typed, w)), 1 / steps
    # The grid is refined around its best point.
    while size > 1e-7:
        moves = [best + size * (np.eye(4)[i] - np.eye(4)[j]) for i in range(4) for j in range(4)]
        better = max((m for m in moves if m.min() >= 0), key=lambda w: mean_log(typed, w))
        if mean_log(typed, better) > mean_log(typed, best):
            best = better
        else:
            size /= 2
    assert value >= mean_log(typed, best) - 1e-6


def test_probabilities_of_typed_words(spark):
    model = spark.createDataFrame(
        [("a b", "c", 0.1), ("a b", "c", 0.1), ("a b", "d", 0.2), ("x b", "d", 0.4), ("x y", "e", 0.2), ("x z", "f", 0.0)],
        "prefix string, w3 string, prob double",
    )
    typed = spark.createDataFrame([("a b", "c"), ("a b", "c"), ("q b", "d"), ("q q", "nothing")], "prefix string, next_word string")
    found = {tuple(round(x, 9) for x in r) for r in typed_word_probabilities(typed, model).collect()}
    third = round(1 / 3, 9)
    assert found == {(0.5, 0.25, 0.2, third, 2), (0.0, 0.75, 0.6, third, 1), (0.0, 0.0, 0.0, third, 1)}
    assert typed_word_probabilities(typed, model.filter("prob = 0")) is None
    assert fit_weights(typed_word_probabilities(typed.limit(0), model)) is None
