"""The restartable build: stages reused after a stop, partial output ignored,
the same model either way."""

from __future__ import annotations

import os
import tempfile

import pytest

from trigrove.operators.counting import corpus_total
from trigrove.plans import jobs
from trigrove.plans.build import count_trigrams
from trigrove.plans.maintenance import build_lines_model
from trigrove.plans.runner import read_model_text, run_model_build
from trigrove.sources import tables
from trigrove.sources.published import publish, read_published, write_version


def _model_rows(spark, path):
    return [tuple(r) for r in read_model_text(spark, path).collect()]


def test_uninterrupted_build_matches_job(spark, small):
    out = tempfile.mkdtemp(prefix="trigrove-kb-")
    report = run_model_build(spark, tables.corpus_records(spark, small), out)
    expected = [tuple(r) for r in jobs.build_model_from_records(spark, small).collect()]
    assert _model_rows(spark, report.model_path) == expected
    assert report.n_total == jobs.corpus_total(spark, small).first()["n_total"]
    assert report.reused == ()


def test_resume_after_stop_inside_a_stage(spark, small):
    records = tables.corpus_records(spark, small)
    out = tempfile.mkdtemp(prefix="trigrove-kb-")
    # A first run that finished the counts and was stopped while writing the
    # class statistics: the counts are committed, a statistics folder is not.
    publish(count_trigrams(records), os.path.join(out, "counts"))
    write_version(spark.createDataFrame([(1, "nr0", 999)], "r long, stat string, value long"),
                  os.path.join(out, "class_stats"))
    report = run_model_build(spark, records, out)
    assert report.reused == ("counts",)
    expected = [tuple(r) for r in jobs.build_model_from_records(spark, small).collect()]
    assert _model_rows(spark, report.model_path) == expected
    again = run_model_build(spark, records, out)
    assert again.reused == ("counts", "class_stats", "probs", "model")
    assert again.model_path == report.model_path and again.n_total == report.n_total


def test_published_table_replaced_not_duplicated(spark):
    path = tempfile.mkdtemp(prefix="trigrove-pub-")
    publish(spark.range(3), path)
    publish(spark.range(5), path)
    assert read_published(spark, path).count() == 5
    write_version(spark.range(100), path)
    assert read_published(spark, path).count() == 5


def test_report_total_matches_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="trigrove-kb-")
    records = tables.corpus_records(spark, odd)
    report = run_model_build(spark, records, out)
    assert report.n_total == corpus_total(count_trigrams(records)).first()["n_total"]


def test_folder_refuses_another_job(spark, small, odd):
    records = tables.corpus_records(spark, small)
    out = tempfile.mkdtemp(prefix="trigrove-kb-")
    first = run_model_build(spark, records, out)
    assert run_model_build(spark, records, out).model_path == first.model_path
    with pytest.raises(ValueError, match="another seed"):
        run_model_build(spark, records, out, seed=7)
    with pytest.raises(ValueError, match="another error mode"):
        run_model_build(spark, records, out, on_bad_count="raise")
    with pytest.raises(ValueError, match="another input"):
        run_model_build(spark, tables.corpus_records(spark, odd), out)
    empty = spark.createDataFrame([], records.schema)
    with pytest.raises(ValueError, match="another input"):
        run_model_build(spark, empty, out)


def test_other_rows_of_the_same_files_are_another_input(spark, small, tmp_path):
    copy = str(tmp_path / "records")
    spark.read.parquet(f"{small}/ngram_records.parquet").write.parquet(copy)

    def records(condition: str = "true"):
        return spark.read.parquet(copy).filter(condition).selectExpr("ngram", "string(year) as unit", "match_count as occurrences")

    out = str(tmp_path / "kb")
    first = run_model_build(spark, records("year < 1900"), out)
    assert run_model_build(spark, records("year < 1900"), out).model_path == first.model_path
    with pytest.raises(ValueError, match="another input"):
        run_model_build(spark, records(), out)
    # The same files, written again with the same rows but at another time.
    for part in (tmp_path / "records").glob("part-*"):
        os.utime(part, (1, 1))
    with pytest.raises(ValueError, match="another input"):
        run_model_build(spark, records("year < 1900"), out)


def test_refused_build_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "kb")
    lines = [(1, 0, "a b c\t2000\t5"), (1, 20, "a b d\t2000\tx"), (1, 40, "a b c\t2001\t5")]
    schema = "shard_id long, byte_offset long, value string"
    build_lines_model(spark, spark.createDataFrame(lines, schema), out)
    with pytest.raises(ValueError, match="another input"):
        build_lines_model(spark, spark.createDataFrame(lines[:1], schema), out)
    assert read_published(spark, f"{out}/quarantine").count() == 1
