"""Files that repeat each other, and taking files out of stored counts. All n-grams are
made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from trigrove.operators.overlap import overlapping_files
from trigrove.plans.build import count_trigrams
from trigrove.plans.withdrawal import store_counts, withdraw_files, withdrawn_files

CONTENT = "shard_id long, ngram string, year int"


def overlaps(contents: dict[int, set], at_least: float) -> set[tuple]:
    """Every two files compared."""
    out = set()
    for a, b in combinations(sorted(contents), 2):
        shared, smaller = len(contents[a] & contents[b]), min(len(contents[a]), len(contents[b]))
        if shared / smaller >= at_least:
            out.add((a, b, len(contents[a]), len(contents[b]), shared, shared / smaller))
    return out


@pytest.fixture(scope="module")
def contents() -> dict[int, set]:
    """Three equal files, a part of one, neighbours that share some, and files that
    have hardly anything but n-grams that most files have."""
    rng = random.Random(5)
    common = [(f"common {i}", None) for i in range(30)]
    made = {i: {(f"own {i} {j}", 2000 + j % 3) for j in range(40)} | set(rng.sample(common, 12)) for i in range(1, 8)}
    made |= {11: made[1], 12: made[1], 13: set(list(sorted(made[2], key=str))[:15])}
    made |= {20 + i: set(rng.sample(common, 20)) | {(f"few {i}", 1)} for i in range(4)}
    made[30] = {(f"own {1 + j % 2} {j}", 2000 + j % 3) for j in range(40)}
    return made


@pytest.mark.parametrize("long_list", [100, 5, 1])
@pytest.mark.parametrize("at_least", [0.3, 0.5, 1.0])
def test_overlaps_equal_comparison_of_all_files(spark, contents, long_list, at_least):
    rows = [(i, *gram) for i, grams in contents.items() for gram in grams]
    found = overlapping_files(spark.createDataFrame(rows + rows[:50], CONTENT), at_least, long_list)
    expected = overlaps(contents, at_least)
    assert {(1, 11), (1, 12), (11, 12)} <= {r[:2] for r in expected}
    assert {tuple(r) for r in found.collect()} == expected


def test_overlap_of_nothing(spark):
    rows = spark.createDataFrame([], CONTENT)
    assert overlapping_files(rows).count() == 0
    for wrong in (0, 1.5):
        with pytest.raises(ValueError):
            overlapping_files(rows, wrong)


def test_files_are_withdrawn_once(spark, tmp_path):
    rows = [
        (1, "a b c", "2000", 5), (2, "a b c", "2000", 5),  # sent twice
        (2, "only in two", "1", 7), (1, "plus and minus", "1", 3), (3, "plus and minus", "1", -3), (2, "plus and minus", "1", 4),
        (3, "no count here", "1", None), (3, "two words", "1", 1),
    ]
    records = spark.createDataFrame(rows, "shard_id long, ngram string, unit string, occurrences long")
    table = str(tmp_path / "counts")
    store_counts(records, table)
    two = spark.createDataFrame([(2,), (2,), (99,)], "shard_id long")
    for _ in range(2):
        left = {r["ngram"]: r["c0"] + r["c1"] for r in withdraw_files(spark, records, two, table).collect()}
        # A count of 0 with rows behind it stays; an n-gram without rows goes.
        assert left == {"a b c": 5, "plus and minus": 0}
    assert {r[0] for r in withdrawn_files(spark, table).collect()} == {2, 99}
    both = spark.createDataFrame([(2,), (3,)], "shard_id long")
    found = {tuple(r) for r in withdraw_files(spark, records, both, table).collect()}
    assert found == {tuple(r) for r in count_trigrams(records.filter("shard_id = 1")).collect()}


def test_withdrawal_needs_stored_counts(spark, tmp_path):
    records = spark.createDataFrame([], "shard_id long, ngram string, unit string, occurrences long")
    with pytest.raises(ValueError, match="no stored counts"):
        withdraw_files(spark, records, records.select("shard_id"), str(tmp_path / "none"))
