"""Completing half-typed words, pruning and calibration, on a made-up model worked out by
hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trigrove.operators.completion import word_completions
from trigrove.operators.pruning import prune
from trigrove.operators.records import document_occurrences
from trigrove.operators.scoring import calibration
from trigrove.plans.build import build_model, count_variants, model_in_one_shuffle

MODEL = "prefix string, w3 string, prob double"
COUNTS = "ngram string, c0 long, c1 long"


def test_completions_equal_a_scan(spark):
    words = ["the", "they", "then", "There", "tee", "é", "ét", "𝄞a", "x" * 400]
    model = [("a b", w, 0.1 + (i * 7 % 3) / 10) for i, w in enumerate(words)] + [("a b", "the", 0.05), ("c d", "the", 0.0), ("c d", "", 0.3)]
    counts = [(f"m n {w}", i % 4, 1) for i, w in enumerate(words)] + [("o p they", 9, 0)]
    found = word_completions(spark.createDataFrame(model, MODEL), spark.createDataFrame(counts, COUNTS)).collect()
    scores: dict = {}
    for prefix, word, p in model:
        scores[prefix, word] = max(p, scores.get((prefix, word), 0))
    for gram, c0, c1 in counts:
        word = gram.split(" ")[2]
        scores[None, word] = c0 + c1 + scores.get((None, word), 0)
    expected = set()
    for prefix in ("a b", "c d", None):
        own = [w for p, w in scores if p == prefix and w]
        for letters in {w[:i] for w in own for i in range(1, len(w) + 1)}:
            best = sorted((w for w in own if w.startswith(letters)), key=lambda w: (-scores[prefix, w], w.encode()))
            expected |= {(prefix, letters, rank, w) for rank, w in enumerate(best[:3], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_pruning(spark, max_rows):
    """After b, c has 0.3 of 0.6, d 0.2 and e 0.1. "a b" says the opposite of that;
    "x b" has all three words in just that proportion, so nothing is lost there."""
    model = [("a b", "e", 0.04), ("a b", "c", 0.01), ("x b", "c", 0.29), ("x b", "d", 0.2), ("x b", "e", 0.06), ("q r", "s", 0.1), ("q r", "t", 0.0)]
    model[1:1] = [("a b", "e", 0.0)]
    total = spark.createDataFrame([(1000,)], "n_total long")
    pruned = prune(spark.createDataFrame(model, MODEL), total, 20.0, max_rows)
    # Gains in "a b": 40 ln((1/6 + 1/3) / (1/6)) = 43.9 for e and 10 ln((1/2 + 1/3) / (1/2)) = 5.1 for c.
    rows = [tuple(r) for r in pruned.rows.collect()]
    assert rows == [("a b", "e", pytest.approx(0.8), pytest.approx(0.2 / (5 / 6)))]
    q = {(r["last"], r["w3"]): r["q"] for r in pruned.fallback.collect()}
    assert q == pytest.approx({("b", "c"): 1 / 2, ("b", "d"): 1 / 3, ("b", "e"): 1 / 6, ("r", "s"): 1.0})
    # Kept, and the fallback for all other words after b, sum to 1.
    assert rows[0][2] + rows[0][3] * (q["b", "c"] + q["b", "d"]) == pytest.approx(1)
    report = pruned.report().first()
    before = 0.04 * math.log(0.8) + 0.01 * math.log(0.2) + sum(p * math.log(p / 0.55) for p in (0.29, 0.2, 0.06))
    after = 0.04 * math.log(0.8) + 0.01 * math.log(0.12) + 0.29 * math.log(1 / 2) + 0.2 * math.log(1 / 3) + 0.06 * math.log(1 / 6)
    assert tuple(report) == (6, 1, pytest.approx(before / 0.7), pytest.approx(after / 0.7))
    everything = prune(spark.createDataFrame(model, MODEL), total, 0.0, max_rows).rows.collect()
    assert len(everything) == 6 and {r["backoff"] for r in everything} == {0.0}


def test_calibration(spark):
    counts = spark.createDataFrame([("a b c", 1, 0), ("a b d", 0, 1), ("a b e", 2, 1), ("not scored", 7, 7)], COUNTS)
    probs = spark.createDataFrame([("a b c", 0.1), ("a b d", 0.1), ("a b e", 0.3)], "ngram string, prob double")
    new = spark.createDataFrame([("a b c", 2, 1), ("unknown", 4, 0), ("not scored", 1, 0), ("a b c ", 2, 0)], COUNTS)
    found = {tuple(r) for r in calibration(counts, probs, new).collect()}
    assert found == {(1, 2, 0.1, 3, 3 / 20), (3, 1, 0.3, 0, 0.0), (None, 3, None, 7, 7 / 30)}
    assert {tuple(r) for r in calibration(counts, probs, new.limit(0)).collect()} == {(1, 2, 0.1, 0, None), (3, 1, 0.3, 0, None)}


def test_calibration_on_a_huge_text(spark):
    """Occurrences times trigrams need more than 64 bits."""
    counts = spark.createDataFrame([("a b c", 1, 0), ("a b d", 0, 1)], COUNTS)
    probs = spark.createDataFrame([("a b c", 0.1), ("a b d", 0.1)], "ngram string, prob double")
    new = spark.createDataFrame([("a b c", 2**62, 0), ("unknown", 0, 2**61)], COUNTS)
    found = {r["r"]: (r["new_occurrences"], r["observed"]) for r in calibration(counts, probs, new).collect()}
    assert found == {1: (2**62, pytest.approx(1 / 3)), None: (2**61, pytest.approx(1 / 3))}


@pytest.mark.parametrize("by", [(), ("lang",)])
def test_one_shuffle_gives_the_model_of_stored_counts(spark, by):
    """On documents with repeated and missing ids, null and short texts, and no language."""
    texts = ["a b c a b c d", "a b c", "é b\tc\n a b", " a  b c ", "a b", "", None, *[f"once {i} only" for i in range(60)]]
    rows = [(None if i % 5 == 4 else i % 7, t, (None, "en", "")[i % 3]) for i, t in enumerate(texts + texts[:7])]
    records = document_occurrences(spark.createDataFrame(rows, "doc_id long, text string, lang string"), extra=by)
    expected = build_model(records, by=by).model.orderBy(*by, "prefix", F.desc("prob"), "w3").collect()
    assert expected and model_in_one_shuffle(records, by=by).collect() == expected


def test_counts_of_variants_move_two_sums_each(spark, capsys):
    """A variant that holds only zero counts, or none that add up to more, still has the
    trigram; one without a usable record has not."""
    rows = [("a b c", "1", 0, True), ("a b c", "2", 5, False), ("a b d", "1", 3, None), ("a b d", "1", -3, None), ("a b e", "1", None, True), ("a b f", None, 2, True), ("a b f", None, None, False), ("a b", "1", 1, True)]
    records = spark.createDataFrame(rows, "ngram string, unit string, occurrences long, early boolean")
    counted = count_variants(records, [(1, F.col("early")), (1, None), (2, ~F.col("early"))])
    totals = {r["ngram"]: [c and (c["variant"], c["c0"] + c["c1"]) for c in r["counts"]] for r in counted.collect()}
    assert totals == {"a b c": [(0, 0), (1, 5), (2, 5)], "a b d": [None, (1, 0), None], "a b f": [(0, 2), (1, 2), None]}
    counted.explain()
    plan = capsys.readouterr().out
    assert "partial_sum" in plan and "partial_count" not in plan
