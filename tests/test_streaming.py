"""Streaming jobs: files arrive in two waves with a restart in between; after
the last file, every output equals its batch counterpart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import rows_of
from trigrove.operators.classes import class_table
from trigrove.operators.records import convert_lines_to_records, quarantine_lines
from trigrove.plans import jobs
from trigrove.sources import tables
from trigrove.streaming.corpus import LINES_SCHEMA, CorpusStream, line_stream
from trigrove.streaming.ingest import start_line_quarantine, start_records_ingest
from trigrove.streaming.requests import (
    REQUESTS_SCHEMA,
    read_answers,
    read_hit_rate,
    start_hit_rate,
    start_prediction_answers,
    read_requests,
    start_request_dedup,
)
from trigrove.streaming.sinks import read_sink


def _two_waves(spark, lines, landing):
    """Split the lines at random into two waves of three files each."""
    wave = (F.xxhash64("shard_id", "byte_offset") % 2) == 0
    first = lines.filter(wave)
    second = lines.filter(~wave)
    return (lambda: first.repartition(3).write.mode("append").parquet(landing),
            lambda: second.repartition(3).write.mode("append").parquet(landing))


def test_corpus_stream_with_restart_equals_batch(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    work = tempfile.mkdtemp(prefix="trigrove-stream-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    write_first, write_second = _two_waves(spark, lines, landing)
    stream = CorpusStream(spark, out, refresh_model=True)
    write_first()
    stream.start(line_stream(spark, landing, 1), ckpt).awaitTermination()
    partial = stream.published_model().count()
    write_second()
    restarted = CorpusStream(spark, out, refresh_model=True)
    restarted.start(line_stream(spark, landing, 2), ckpt).awaitTermination()

    counts = jobs.split_to_groups(spark, odd)
    assert rows_of(restarted.counts()) == rows_of(counts)
    assert rows_of(restarted.total()) == rows_of(jobs.split_to_groups_total(spark, odd))
    assert rows_of(restarted.class_stats()) == rows_of(class_table(counts))
    assert rows_of(restarted.published_model()) == rows_of(jobs.build_model_from_lines(spark, odd))
    assert rows_of(restarted.quarantine()) == rows_of(quarantine_lines(lines))
    assert partial > 0


def test_replayed_batch_counts_once(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    out = tempfile.mkdtemp(prefix="trigrove-replay-")
    stream = CorpusStream(spark, out)
    stream.process_batch(lines, 0)
    stream.process_batch(lines, 0)
    assert rows_of(stream.counts()) == rows_of(jobs.split_to_groups(spark, odd))


def test_counts_without_class_tracking(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    stream = CorpusStream(spark, tempfile.mkdtemp(prefix="trigrove-counts-"), compact_every=2, track_classes=False)
    for i, part in enumerate(lines.randomSplit([1.0, 1.0, 1.0], seed=3)):
        stream.process_batch(part, i)
    assert rows_of(stream.counts()) == rows_of(jobs.split_to_groups(spark, odd))
    with pytest.raises(ValueError, match="track_classes"):
        stream.class_stats()


def test_ingest_and_quarantine_exactly_once(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    work = tempfile.mkdtemp(prefix="trigrove-ingest-")
    landing = os.path.join(work, "landing")
    write_first, write_second = _two_waves(spark, lines, landing)
    write_first()
    for _ in range(2):
        start_records_ingest(line_stream(spark, landing, 1), f"{work}/records",
                             f"{work}/records-ckpt").awaitTermination()
        start_line_quarantine(line_stream(spark, landing, 1), f"{work}/quarantine",
                              f"{work}/quarantine-ckpt").awaitTermination()
        write_second()
        write_second = _nothing
    typed = read_sink(spark, f"{work}/records",
                      "shard_id bigint, byte_offset bigint, ngram string, year int, "
                      "match_count bigint, page_count bigint, volume_count bigint")
    assert rows_of(typed) == rows_of(convert_lines_to_records(lines))
    assert rows_of(read_sink(spark, f"{work}/quarantine", LINES_SCHEMA)) == rows_of(
        quarantine_lines(lines))


def _nothing():
    return None


def _land_requests_in_order(spark, requests, landing):
    month = F.date_trunc("month", "received_time")
    for (m,) in requests.select(month).distinct().orderBy(1).collect():
        requests.filter(month == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)


def test_request_streams(spark, odd):
    requests = tables.load_table(spark, odd, "predict_requests")
    work = tempfile.mkdtemp(prefix="trigrove-requests-")
    _land_requests_in_order(spark, requests, f"{work}/landing")
    stream = spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{work}/landing")
    start_request_dedup(stream, f"{work}/dedup", f"{work}/dedup-ckpt").awaitTermination()
    assert rows_of(read_requests(spark, f"{work}/dedup")) == rows_of(
        requests.dropDuplicates(["request_id"]))
    start_prediction_answers(stream, jobs.suggestions(spark, odd), f"{work}/answers",
                             f"{work}/answers-ckpt").awaitTermination()
    answers = read_answers(spark, f"{work}/answers")
    assert rows_of(answers) == rows_of(jobs.answer_prediction_requests(spark, odd))


def test_compaction_keeps_results(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    out = tempfile.mkdtemp(prefix="trigrove-compact-")
    stream = CorpusStream(spark, out, compact_every=2)
    parts = lines.randomSplit([1.0, 1.0, 1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        stream.process_batch(part, i)
    counts = jobs.split_to_groups(spark, odd)
    assert rows_of(stream.counts()) == rows_of(counts)
    assert rows_of(stream.class_stats()) == rows_of(class_table(counts))
    assert rows_of(stream.quarantine()) == rows_of(quarantine_lines(lines))
    stream.process_batch(parts[4], 4)
    assert rows_of(stream.counts()) == rows_of(counts)


def test_running_hit_rate_ends_at_the_batch_rate(spark, odd):
    requests = tables.load_table(spark, odd, "predict_requests")
    work = tempfile.mkdtemp(prefix="trigrove-hit-rate-")
    _land_requests_in_order(spark, requests, f"{work}/landing")
    stream = spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{work}/landing")
    start_hit_rate(stream, jobs.suggestions(spark, odd), f"{work}/rate",
                   f"{work}/rate-ckpt").awaitTermination()
    running = read_hit_rate(spark, f"{work}/rate").collect()
    by_lang = {}
    for r in sorted(running, key=lambda r: r["batch_id"]):
        by_lang.setdefault(r["lang"], []).append(r)
    assert len(by_lang) > 0
    for rows in by_lang.values():
        for before, after in zip(rows, rows[1:]):
            assert before["n_eval"] < after["n_eval"]
            assert before["hits_at_3"] <= after["hits_at_3"]
            assert before["received_through"] <= after["received_through"]
        for r in rows:
            assert r["hits_at_1"] <= r["hits_at_3"] <= r["n_eval"]
            assert r["hit_rate_at_3"] == r["hits_at_3"] / r["n_eval"]
    final = [(lang, rows[-1]["n_eval"], rows[-1]["hits_at_1"], rows[-1]["hits_at_3"])
             for lang, rows in by_lang.items()]
    assert sorted(final, key=repr) == rows_of(jobs.prediction_hit_rate(spark, odd))
    # Running the finished stream again adds no batch.
    start_hit_rate(stream, jobs.suggestions(spark, odd), f"{work}/rate",
                   f"{work}/rate-ckpt").awaitTermination()
    assert read_hit_rate(spark, f"{work}/rate").count() == len(running)


def test_running_hit_rate_per_language(spark):
    from datetime import datetime

    from trigrove.streaming.requests import HIT_COUNTS_SCHEMA, running_hit_rate

    t = [datetime(2026, 1, d) for d in (1, 2, 3)]
    # Batch counts with a null language and a language absent from batch 1.
    counts = spark.createDataFrame(
        [
            (0, "he", t[0], 4, 1, 2),
            (0, None, t[0], 2, 0, 1),
            (1, None, t[1], 3, 3, 3),
            (2, "he", t[2], 1, 1, 1),
            (2, None, t[1], 5, 0, 0),
        ],
        HIT_COUNTS_SCHEMA,
    )
    got = {(r["lang"], r["batch_id"]): r for r in running_hit_rate(counts).collect()}
    assert set(got) == {("he", 0), ("he", 2), (None, 0), (None, 1), (None, 2)}
    he = got[("he", 2)]
    assert (he["n_eval"], he["hits_at_1"], he["hits_at_3"]) == (5, 2, 3)
    assert he["hit_rate_at_3"] == 3 / 5 and he["received_through"] == t[2]
    last = got[(None, 2)]
    assert (last["n_eval"], last["hits_at_1"], last["hits_at_3"]) == (10, 3, 4)
    # The latest received time never goes back, even when a batch's is older.
    assert last["received_through"] == t[1]


def test_replay_publishes_the_model_a_stopped_batch_left_out(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    out = tempfile.mkdtemp(prefix="trigrove-replay-")
    # Recorded, but stopped before the model was published.
    CorpusStream(spark, out).process_batch(lines, 0)
    stream = CorpusStream(spark, out, refresh_model=True)
    assert stream.published_model() is None
    stream.process_batch(lines, 0)
    assert rows_of(stream.published_model()) == rows_of(jobs.build_model_from_lines(spark, odd))


def test_late_requests_are_answered_once(spark):
    """Requests made up for the test: the last two files arrive months after newer
    ones, with a new request and a copy of an answered one."""
    work = tempfile.mkdtemp(prefix="trigrove-late-")
    suggestions = spark.createDataFrame([("a b", ["c"])], "prefix string, suggestions array<string>")
    files = ([(1, "2026-01-01"), (1, "2026-01-01")], [(2, "2026-06-01")], [(3, "2026-02-01")], [(1, "2026-01-01")])
    for rows in files:
        landed = spark.createDataFrame(rows, "request_id long, day string").selectExpr(
            "request_id", "1L as device_id", "cast(day as timestamp) as event_time",
            "cast(day as timestamp) as received_time", "'a b' as context", "'c' as next_word", "'en' as lang")
        landed.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(f"{work}/landing")
        start_prediction_answers(stream, suggestions, f"{work}/answers", f"{work}/ckpt").awaitTermination()
    assert rows_of(read_answers(spark, f"{work}/answers")) == [(1, ("c",)), (2, ("c",)), (3, ("c",))]
