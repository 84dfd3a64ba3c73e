"""Edge cases: byte order of contexts, 64-bit counts, overflow-free scoring,
missing statistics, and raw-line parsing."""

from __future__ import annotations

import pytest

from trigrove.operators.counting import count_by_fold
from trigrove.operators.model import sort_model
from trigrove.operators.records import parse_records, validate_corpus_lines
from trigrove.operators.scoring import deleted_estimate
from trigrove.plans.build import build_model, count_trigrams


def test_contexts_sort_by_utf8_bytes(spark):
    # These would swap under UTF-16 order: U+FF5E sorts before U+1F600 in UTF-8.
    prefixes = ["\U0001f600 a", "～ a", "ש a", "é a", "a a", "Z a"]
    model = spark.createDataFrame([(p, "w", 0.5) for p in prefixes], "prefix string, w3 string, prob double")
    assert [r["prefix"] for r in sort_model(model.repartition(3)).collect()] == sorted(
        prefixes, key=lambda p: p.encode("utf-8"))


def test_sums_are_64_bit(spark):
    folded = spark.createDataFrame(
        [("a b c", "1", 2_000_000_000, 0), ("a b c", "2", 2_000_000_000, 0)],
        "ngram string, unit string, occurrences long, fold int",
    )
    assert count_by_fold(folded).first()["c0"] == 4_000_000_000


def test_scoring_does_not_overflow(spark):
    joined = spark.createDataFrame(
        [("a b c", 1, 1, 2, 200_000_000, 200_000_000, 5, 7)],
        "ngram string, c0 long, c1 long, r long, nr0 long, nr1 long, tr01 long, tr10 long",
    )
    total = spark.createDataFrame([(40_000_000_000,)], "n_total long")
    prob = deleted_estimate(joined, total).first()["prob"]
    assert prob == 12 / (4e10 * 4e8)


def test_missing_statistic_fails(spark):
    joined = spark.createDataFrame(
        [("a b c", 1, 1, 2, None, 2, 5, 7)],
        "ngram string, c0 long, c1 long, r long, nr0 long, nr1 long, tr01 long, tr10 long",
    )
    total = spark.createDataFrame([(10,)], "n_total long")
    with pytest.raises(Exception, match="missing class statistic"):
        deleted_estimate(joined, total).collect()


def test_line_parsing(spark):
    # Made-up raw lines covering each malformed form a file can hold.
    lines = [
        (1, 0, "a b c\t2000\t5\t4\t3"),
        (1, 1, "a b c\t2000\t5"),
        (1, 2, "a b c\tabc\t5"),
        (1, 3, "a b\t2000\tx"),
        (1, 4, ""),
        (1, 5, "a b c\t2000"),
        (1, 6, "a b c\t2000\tx"),
        (1, 7, "a b c\t2000\t5.0"),
        (1, 8, "a b c\t2000\t+5"),
        (1, 9, "a b c\t2000\t-5"),
        (1, 10, "a b c\t2000\t 5"),
        (1, 11, "a b c\t2000\t2147483648"),
        (1, 12, "\t\t"),
        (1, 13, "a b c\t2000\t5\r"),
    ]
    df = spark.createDataFrame(lines, "shard_id long, byte_offset long, value string")
    parsed = {r["byte_offset"]: r for r in parse_records(df).collect()}
    assert [parsed[i]["occurrences"] for i in range(14)] == [
        5, 5, 5, None, None, None, None, None, 5, -5, 5, 2147483648, None, 5]
    assert parsed[4]["ngram"] == "" and parsed[4]["unit"] is None
    assert parsed[2]["unit"] == "abc"
    status = {r["byte_offset"]: r["status"] for r in validate_corpus_lines(df).collect()}
    assert status == {
        0: "ok", 1: "ok", 2: "ok", 3: "not_trigram", 4: "empty", 5: "bad_count", 6: "bad_count",
        7: "bad_count", 8: "ok", 9: "ok", 10: "ok", 11: "ok", 12: "not_trigram", 13: "ok"}
    counts = {r["ngram"]: (r["c0"] + r["c1"]) for r in count_trigrams(parse_records(df)).collect()}
    assert counts == {"a b c": 5 + 5 + 5 + 5 - 5 + 5 + 2147483648 + 5}
    with pytest.raises(Exception, match="byte_offset=5"):
        build_model(parse_records(df.filter("byte_offset <= 5")), on_bad_count="raise",
                    keep=False).probs.collect()


def test_zero_corpus_total_gives_empty_model(spark):
    from trigrove.operators.scoring import (
        class_probability_table,
        per_fold_estimate,
    )

    cases = [
        [("a b a", "1999", 0)],
        # Made-up counts that cancel out: a kept trigram with 3 and another with -3.
        [("a b c", "1", 3), ("x y z", "2", -3)],
    ]
    for rows in cases:
        records = spark.createDataFrame(rows, "ngram string, unit string, occurrences long")
        build = build_model(records, keep=False)
        assert build.total.first()["n_total"] == 0
        assert build.model.count() == 0
        assert build.model_lines.count() == 0
        assert class_probability_table(build.complete, build.total, build.counts).count() == 0
        assert per_fold_estimate(build.counts, build.stats, build.total).count() == 0
