"""The worked example: 16 records with given folds, through every stage.

It covers both ways a trigram is dropped (its class seen in one fold only, or
in neither), a probability of exactly 0, ties, Hebrew text and the records the
trigram test rejects.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from trigrove.operators.classes import (
    class_stats,
    class_table,
    filter_complete_classes,
    frequency_of_frequencies,
    heldout_mass,
    pivot_class_stats,
)
from trigrove.operators.counting import corpus_total, count_by_fold, filter_trigrams
from trigrove.operators.model import number_rows, shard_model, sort_model, to_model
from trigrove.operators.scoring import (
    class_probability_table,
    deleted_estimate,
    join_class_stats,
    per_fold_estimate,
    unscored_trigrams,
)
from trigrove.plans.build import build_from_counts

FOLDED = [
    ("a b c", "2000", 1, 0),
    ("a b d", "2000", 1, 1),
    ("a b e", "2000", 1, 0),
    ("a b e", "2001", 1, 1),
    ("a c d", "2000", 1, 0),
    ("a c d", "2001", 1, 0),
    ("a c d", "2002", 1, 1),
    ("b c d", "2000", 1, 0),
    ("b c d", "2001", 2, 1),
    ("b c e", "2000", 3, 0),
    ("b c e", "2001", 2, 1),
    ("x y w", "2000", 4, 1),
    ("x y z", "2000", 4, 0),
    ("שלום עולם טוב", "2000", 2, 0),
    ("a b", "2000", 7, 0),
    ("a b c d", "2000", 9, 1),
]

COUNTS = {
    ("a b c", 1, 0), ("a b d", 0, 1), ("a b e", 1, 1), ("a c d", 2, 1), ("b c d", 1, 2),
    ("b c e", 3, 2), ("x y w", 0, 4), ("x y z", 4, 0), ("שלום עולם טוב", 2, 0),
}

STATS = {
    (0, 2, 3, 5, 7), (1, 3, 3, 3, 3), (2, 2, 2, 1, 4), (3, 1, None, 2, None), (4, 1, 1, 0, 0),
}

MODEL = [
    ("a b", "e", 0.05),
    ("a b", "c", 0.04),
    ("a b", "d", 0.04),
    ("x y", "w", 0.0),
    ("x y", "z", 0.0),
    ("שלום עולם", "טוב", 0.05),
]


def _counts(spark):
    folded = spark.createDataFrame(FOLDED, "ngram string, unit string, occurrences long, fold int")
    return count_by_fold(filter_trigrams(folded))


def test_counts_and_total(spark):
    counts = _counts(spark)
    assert {tuple(r) for r in counts.collect()} == COUNTS
    assert corpus_total(counts).first()["n_total"] == 25


def test_class_statistics(spark):
    counts = _counts(spark)
    assert {tuple(r) for r in class_table(counts).collect()} == STATS
    assert {tuple(r) for r in pivot_class_stats(class_stats(counts)).collect()} == STATS
    assert class_stats(counts).count() == 18
    nr = {(r["fold"], r["r"]): r["nr"] for r in frequency_of_frequencies(counts).collect()}
    assert nr[(0, 0)] == 2 and nr[(1, 0)] == 3 and (1, 3) not in nr
    tr = {(r["fold"], r["r"]): r["tr"] for r in heldout_mass(counts).collect()}
    assert tr[(0, 0)] == 5 and tr[(1, 0)] == 7


def test_scoring_drops_incomplete_classes(spark):
    counts = _counts(spark)
    complete = filter_complete_classes(class_table(counts))
    assert sorted(r["r"] for r in complete.collect()) == [0, 1, 2, 4]
    probs = deleted_estimate(join_class_stats(counts, complete), corpus_total(counts))
    got = {r["ngram"]: r["prob"] for r in probs.collect()}
    assert set(got) == {"a b c", "a b d", "a b e", "x y w", "x y z", "שלום עולם טוב"}
    assert got["a b c"] == (3 + 3) / (25.0 * 6)
    assert got["a b e"] == (1 + 4) / (25.0 * 4)
    assert got["x y w"] == 0.0
    dropped = {(r["ngram"], r["reason"]) for r in unscored_trigrams(counts, class_table(counts)).collect()}
    assert dropped == {("a c d", "one_fold"), ("b c d", "one_fold"), ("b c e", "no_fold")}


def test_model_order(spark):
    build = build_from_counts(_counts(spark), keep=False)
    ordered = [tuple(r) for r in sort_model(build.model.repartition(3)).collect()]
    assert [(p, w) for p, w, _ in ordered] == [(p, w) for p, w, _ in MODEL]
    for (_, _, got), (_, _, want) in zip(ordered, MODEL):
        assert abs(got - want) < 1e-15
    numbered = number_rows(build.model.repartition(3)).orderBy("pos").collect()
    assert [r["pos"] for r in numbered] == list(range(1, 7))
    assert [(r["prefix"], r["w3"]) for r in numbered] == [(p, w) for p, w, _ in MODEL]


def test_shards_keep_contexts_whole(spark):
    build = build_from_counts(_counts(spark), keep=False)
    sharded = shard_model(build.model, 4).collect()
    assert len(sharded) == 6
    shard_of = {}
    for r in sharded:
        assert shard_of.setdefault(r["prefix"], r["shard"]) == r["shard"]


def test_compact_forms(spark):
    counts = _counts(spark)
    stats = class_table(counts)
    table = {r["r"]: r for r in class_probability_table(
        filter_complete_classes(stats), corpus_total(counts), counts).collect()}
    assert table[1]["n_scored"] == 2 and table[4]["prob"] == 0.0 and table[0]["n_scored"] == 0
    per_fold = per_fold_estimate(counts, stats, corpus_total(counts))
    assert per_fold.count() == 9
    assert abs(per_fold.agg(F.sum("prob")).first()[0] - 1.0) < 1e-12


def test_empty_corpus_gives_empty_model(spark):
    folded = spark.createDataFrame([("a b", "1", 3, 0)], "ngram string, unit string, occurrences long, fold int")
    counts = count_by_fold(filter_trigrams(folded))
    build = build_from_counts(counts, keep=False)
    assert corpus_total(counts).first()["n_total"] == 0
    assert build.model.count() == 0


def test_to_model_keeps_duplicate_prefix_rows(spark):
    probs = spark.createDataFrame([("a b c", 0.1), ("a b c ", 0.2)], "ngram string, prob double")
    assert sorted(tuple(r) for r in to_model(probs).collect()) == [("a b", "c", 0.1), ("a b", "c", 0.2)]
