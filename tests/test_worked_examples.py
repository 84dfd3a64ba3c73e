"""Serving and deliveries on small made-up tables with results worked out by hand,
with broadcast joins and with shuffled ones."""

from __future__ import annotations

import pytest

from trigrove.operators import deliveries, serving
from trigrove.operators.model import conditional_probability

MODEL = [
    ("a b", "e", 0.1), ("a b", "d", 0.4), ("a b", "c", 0.4), ("a b", "f", 0.1), ("x y", "z", 0.2), ("q r", "s", 0.0),
]
REQUESTS = [
    (1, "so a b", "d", "en"), (1, "so a b", "d", "en"), (2, "x y", "w", "en"), (3, "a", "b", None),
    (4, None, "c", "en"), (5, "n o", "p", None), (6, "x  y", None, "en"),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def max_rows(request, spark, monkeypatch):
    """The limit of rows to broadcast; 0 forces shuffle joins."""
    if request.param == "broadcast":
        yield 1000
        return
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_SHARDS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_requests(spark, max_rows):
    model = spark.createDataFrame(MODEL, "prefix string, w3 string, prob double")
    requests = spark.createDataFrame(REQUESTS, "request_id long, context string, next_word string, lang string")
    table = serving.asked_suggestions(requests, model, 3, max_rows)
    assert {r["prefix"]: r["suggestions"] for r in table.collect()} == {"a b": ["c", "d", "e"], "x y": ["z"]}
    answers = serving.answer_requests(requests, table, max_rows).collect()
    assert sorted((r["request_id"], r["suggestions"]) for r in answers) == [
        (1, ["c", "d", "e"]), (2, ["z"]), (3, []), (4, []), (5, []), (6, ["z"]),
    ]
    evaluated = serving.evaluated_requests(requests, table, max_rows)
    assert {tuple(r) for r in serving.prediction_hit_rate(evaluated).collect()} == {("en", 2, 0, 1), (None, 1, 0, 0)}
    assert tuple(serving.request_trigram_coverage(evaluated, model, max_rows).first()) == (3, 2, 1)


def test_conditional_probability(spark, max_rows):
    model = spark.createDataFrame(MODEL, "prefix string, w3 string, prob double")
    found = {(r["prefix"], r["w3"]): r["cond_prob"] for r in conditional_probability(model, max_rows).collect()}
    assert found.pop(("q r", "s")) is None
    expected = {("a b", "c"): 0.4, ("a b", "d"): 0.4, ("a b", "e"): 0.1, ("a b", "f"): 0.1, ("x y", "z"): 1.0}
    assert found == pytest.approx(expected)


def test_newest_release_wins(spark, max_rows):
    rows = [
        ("a b c", 2000, 5, 1, 9), ("a b c", 2000, 7, 2, 1), ("a b c", 2000, 99, 3, 1),
        ("a b c", 2001, 1, 1, 1), ("a b c", 2001, 2, 1, 2), ("d e f", None, 4, 3, 1),
    ]
    records = spark.createDataFrame(rows, "ngram string, year int, match_count long, shard_id long, line_no long")
    records = records.selectExpr("*", "match_count as page_count", "1L as volume_count")
    shards = spark.sql("select * from values (1L, 1, timestamp'2024-05-01'), (2L, 2, timestamp'2024-01-01') t(shard_id, version_id, delivered_at)")
    versions = spark.sql("select * from values (1, date'2012-07-01'), (2, date'2020-02-17') t(version_id, released_at)")
    current = deliveries.merge_corpus_delivery(records, shards, versions).collect()
    assert {tuple(r) for r in current} == {
        ("a b c", 2000, 7, 7, 1, 2), ("a b c", 2001, 2, 2, 1, 1), ("d e f", None, 4, 4, 1, 3),
    }


def test_delivered_files_are_audited(spark):
    shards = spark.sql("""select * from values
        (1L, 'records', 2L, 'u1', timestamp'2024-01-01'), (2L, 'records', 3L, 'u1', timestamp'2024-01-02'),
        (3L, 'lines', null, 'u2', null) t(shard_id, layout, declared_rows, uri, delivered_at)""")
    records = spark.createDataFrame([(1,), (1,), (2,)], "shard_id long")
    lines = spark.createDataFrame([(1,)], "shard_id long")
    found = deliveries.audit_shard_deliveries(shards, records, lines).collect()
    assert {tuple(r) for r in found} == {
        (1, "records", 2, 2, False, False), (2, "records", 1, 3, True, True), (3, "lines", 0, None, None, False),
    }
