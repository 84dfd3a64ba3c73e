"""The per-file balance of a sharded model, against a count in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from trigrove.operators.model import shard_balance, shard_model

SCHEMA = "prefix string, w3 string, prob double"


def _model(spark):
    # One hot context holding most rows, single-row contexts, an empty
    # context, Hebrew text and a repeated row.
    rows = [("the of", f"w{i}", 1.0 / (i + 1)) for i in range(300)]
    rows += [(f"ctx {i}", "x", 0.01) for i in range(20)]
    rows += [("", "y", 0.5), ("של את", "הוא", 0.25), ("a b", "c", 0.1), ("a b", "c", 0.1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _brute_force(sharded_rows, n):
    per_context = Counter((r["shard"], r["prefix"]) for r in sharded_rows)
    by_shard = defaultdict(list)
    for (shard, _), count in per_context.items():
        by_shard[shard].append(count)
    total = sum(per_context.values())
    out = {}
    for shard in range(n):
        counts = by_shard.get(shard, [])
        rows = sum(counts)
        out[shard] = (rows, len(counts), max(counts, default=0), rows / total if total else 0.0)
    return out


def _balance(df):
    return {
        r["shard"]: (r["rows"], r["contexts"], r["largest_context_rows"], r["row_share"])
        for r in df.collect()
    }


def test_balance_matches_a_plain_count(spark):
    for n in (4, 64):
        sharded = shard_model(_model(spark), n)
        got = _balance(shard_balance(sharded, n))
        want = _brute_force(sharded.collect(), n)
        assert set(got) == set(range(n))
        for shard in range(n):
            assert got[shard][:3] == want[shard][:3]
            assert abs(got[shard][3] - want[shard][3]) < 1e-12
        assert sum(v[0] for v in got.values()) == 324
        assert max(v[2] for v in got.values()) == 300


def test_many_shards_leave_some_empty(spark):
    got = _balance(shard_balance(shard_model(_model(spark), 64), 64))
    # 24 contexts cannot fill 64 files.
    assert sum(1 for v in got.values() if v[0] == 0) >= 40
    assert all(v == (0, 0, 0, 0.0) for v in got.values() if v[0] == 0)


def test_empty_model_gives_zero_rows_per_shard(spark):
    empty = shard_model(spark.createDataFrame([], SCHEMA), 4)
    assert _balance(shard_balance(empty, 4)) == {s: (0, 0, 0, 0.0) for s in range(4)}


def test_schema(spark):
    df = shard_balance(shard_model(_model(spark), 4), 4)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("shard", "int"),
        ("rows", "bigint"),
        ("contexts", "bigint"),
        ("largest_context_rows", "bigint"),
        ("row_share", "double"),
    ]
