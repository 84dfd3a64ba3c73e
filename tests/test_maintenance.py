"""Jobs that store tables: reruns replace, merges and deliveries apply once,
models are written per group and per shard in order."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import rows_of
from trigrove.operators.records import convert_lines_to_records, quarantine_lines
from trigrove.plans import jobs
from trigrove.plans.maintenance import (
    apply_delivery,
    build_lines_model,
    load_lines,
    store_deduplicated,
    store_quarantine,
    upsert_deliveries,
    write_models_by_group,
    write_sharded_model,
)
from trigrove.plans.runner import read_model_text
from trigrove.sources import tables
from trigrove.sources.published import append_batch, read_batches, read_published
from trigrove.sources.text import (
    class_stat_lines,
    count_lines,
    joined_lines,
    prob_lines,
    read_table,
    write_text_lines,
)


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="trigrove-store-"), name)


def test_reloading_replaces(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    table = _tmp("typed")
    load_lines(lines, table)
    load_lines(lines, table)
    assert rows_of(read_published(spark, table)) == rows_of(convert_lines_to_records(lines))


def test_cleaning_tables(spark, odd):
    loaded = tables.load_table(spark, odd, "ngram_records")
    q, d = _tmp("quarantine"), _tmp("dedup")
    store_quarantine(loaded, q)
    store_deduplicated(loaded, d)
    assert rows_of(read_published(spark, q)) == rows_of(jobs.quarantine_bad_records(spark, odd))
    assert rows_of(read_published(spark, d)) == rows_of(jobs.dedupe_loaded_records(spark, odd))


def test_upsert_twice_changes_nothing(spark, odd):
    args = [tables.load_table(spark, odd, t) for t in ("ngram_records", "corpus_shards", "corpus_versions")]
    table = _tmp("current")
    first = rows_of(upsert_deliveries(spark, *args, table).select(
        "ngram", "year", "match_count", "page_count", "volume_count", "shard_id"))
    second = rows_of(upsert_deliveries(spark, *args, table).select(
        "ngram", "year", "match_count", "page_count", "volume_count", "shard_id"))
    assert first == second == rows_of(jobs.merge_corpus_delivery(spark, odd))


def test_delivery_applied_once(spark, odd):
    counts, quarantine = _tmp("counts"), _tmp("quarantine")
    from trigrove.plans.build import count_trigrams
    from trigrove.sources.published import publish

    publish(count_trigrams(tables.corpus_records(spark, odd)), counts)
    lines = tables.corpus_lines(spark, odd)
    once = rows_of(apply_delivery(spark, lines, 7, counts, quarantine))
    twice = rows_of(apply_delivery(spark, lines, 7, counts, quarantine))
    assert once == twice == rows_of(jobs.incremental_count_update(spark, odd))


def test_lines_build_quarantines_or_fails(spark, odd):
    lines = tables.corpus_lines(spark, odd)
    out = _tmp("kb")
    report = build_lines_model(spark, lines, out)
    assert rows_of(read_model_text(spark, report.model_path)) == rows_of(
        jobs.build_model_from_lines(spark, odd))
    assert rows_of(read_published(spark, f"{out}/quarantine")) == rows_of(quarantine_lines(lines))
    strict_out = _tmp("strict")
    with pytest.raises(Exception, match="unusable count"):
        build_lines_model(spark, lines, strict_out, strict=True)
    assert not glob.glob(f"{strict_out}/model/v-*/part-*")


def _lines_in(folder):
    return [line.rstrip("\n") for f in sorted(glob.glob(f"{folder}/part-*"))
            for line in open(f, encoding="utf-8", newline="\n")]


def _order_key(line):
    gram, prob = line.rsplit("\t", 1)
    prefix, w3 = gram.rsplit(" ", 1)
    return (prefix.encode(), -float(prob), w3.encode())


def test_models_by_group_are_ordered(spark, small):
    model = jobs.build_model_per_version(spark, small)
    path = _tmp("per-version")
    write_models_by_group(model, "version_id", path)
    folders = sorted(glob.glob(f"{path}/version_id=*"))
    assert len(folders) == model.select("version_id").distinct().count()
    total = 0
    for folder in folders:
        lines = _lines_in(folder)
        total += len(lines)
        assert lines == sorted(lines, key=_order_key)
    assert total == model.count()


def test_null_and_empty_groups_have_folders_of_their_own(spark):
    rows = [(None, "a b", "c", 0.1), ("", "a b", "d", 0.2), ("he", "a b", "e", 0.3)]
    path = _tmp("per-language")
    write_models_by_group(spark.createDataFrame(rows, "lang string, prefix string, w3 string, prob double"), "lang", path)
    found = {os.path.basename(f): _lines_in(f) for f in glob.glob(f"{path}/lang=*")}
    assert sorted(len(lines) for lines in found.values()) == [1, 1, 1]
    assert "a b d" in found["lang=(empty)"][0]


def test_sharded_files(spark, small):
    model = jobs.build_model_from_records(spark, small)
    path = _tmp("sharded")
    write_sharded_model(model, path, 4)
    folders = sorted(glob.glob(f"{path}/shard=*"))
    assert 1 <= len(folders) <= 4
    files = sorted(glob.glob(f"{path}/shard=*/part-*"))
    assert len(files) == len(folders)
    shards = {r["prefix"]: r["shard"] for r in jobs.write_sharded_model(spark, small).collect()}
    seen = {}
    total = 0
    for i, f in enumerate(files):
        lines = [line.rstrip("\n") for line in open(f, encoding="utf-8", newline="\n")]
        total += len(lines)
        assert lines == sorted(lines, key=_order_key)
        for line in lines:
            prefix = line.rsplit("\t", 1)[0].rsplit(" ", 1)[0]
            assert seen.setdefault(prefix, i) == i
            assert f.split("shard=")[1].split("/")[0] == str(shards[prefix])
    assert total == model.count()


def test_stage_tables_read_back(spark, small):
    build_jobs = {
        "counts": (jobs.count_by_fold, count_lines),
        "stats_long": (jobs.calculate_vars, class_stat_lines),
        "probs": (jobs.calculate_prob, prob_lines),
    }
    for kind, (job, layout) in build_jobs.items():
        df = job(spark, small)
        path = _tmp(kind)
        write_text_lines(layout(df), path)
        assert rows_of(read_table(spark, path, kind)) == rows_of(df), kind
    joined = jobs.merge_groups_with_vars(spark, small)
    path = _tmp("joined")
    write_text_lines(joined_lines(joined), path)
    back = read_table(spark, path, "joined")
    assert rows_of(back) == rows_of(joined.select("ngram", "nr0", "nr1", "tr01", "tr10"))
    assert back.filter(F.col("ngram").isNull()).count() == 0


def test_delivery_survives_a_stop_between_its_writes(spark):
    lines = spark.createDataFrame(
        [(1, 0, "a b c\t2000\t5"), (1, 20, "a b d\t2000\tx")], "shard_id long, byte_offset long, value string"
    )
    folder = tempfile.mkdtemp(prefix="trigrove-delivery-")
    counts, quarantine = f"{folder}/counts", f"{folder}/quarantine"
    # A first run that set the unusable lines aside and was stopped there.
    append_batch(quarantine_lines(lines), quarantine, 1)
    for delivery in (1, 1, 2):
        stored = apply_delivery(spark, lines, delivery, counts, quarantine)
    assert [(r["ngram"], r["c0"] + r["c1"]) for r in stored.collect()] == [("a b c", 10)]
    assert read_batches(spark, quarantine).count() == 2
