"""Text layouts: written and read back unchanged, in order, never over an
existing path."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from trigrove.functions import java_double_repr
from trigrove.operators.model import sort_model
from trigrove.plans import jobs
from trigrove.plans.runner import read_model_text
from trigrove.sources.text import (
    class_stat_lines,
    count_lines,
    joined_lines,
    model_lines,
    prob_lines,
    read_corpus,
    read_stage_stats,
    write_text_lines,
)


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="trigrove-test-"), name)


def test_stage_stats_round_trip(spark, small):
    stats = jobs.calculate_vars(spark, small)
    path = _fresh("stats")
    write_text_lines(class_stat_lines(stats), path)
    lines = [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8")]
    assert all(line.endswith("\t\n") and line.count("\t") == 3 for line in lines)
    assert sorted(read_stage_stats(spark, path).collect()) == sorted(stats.collect())


def test_stage_stats_value_layout(spark):
    path = _fresh("stats")
    spark.createDataFrame(
        [(0, "tr01", 12345678), (2, "tr10", 4)], "r long, stat string, value long"
    ).transform(class_stat_lines).coalesce(1).write.text(path)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*")))
    assert text == "0\ttr01\t1.2345678E7\t\n2\ttr10\t4.0\t\n"
    assert sorted(tuple(r) for r in read_stage_stats(spark, path).collect()) == [
        (0, "tr01", 12345678), (2, "tr10", 4)]


@pytest.mark.parametrize("line", ["1\tnr0\t3.0", "1\tfoo\t4.0\t", "1\tnr0\t4\t"])
def test_malformed_stage_line_fails(spark, line):
    path = _fresh("bad")
    spark.createDataFrame([(line,)], "value string").write.text(path)
    with pytest.raises(Exception, match="malformed class statistic line"):
        read_stage_stats(spark, path).collect()


def test_writer_refuses_existing_path(spark):
    path = _fresh("once")
    lines = spark.createDataFrame([("a",)], "value string")
    write_text_lines(lines, path)
    with pytest.raises(AnalysisException):
        write_text_lines(lines, path)


def test_text_is_not_quoted_or_trimmed(spark):
    path = _fresh("model")
    model = spark.createDataFrame(
        [('" a', "b", 0.001), (" a", "b", 0.0001), ("x y", "z", 2.5e-7), ("q r", "s", 0.0)],
        "prefix string, w3 string, prob double",
    )
    write_text_lines(model_lines(sort_model(model)), path)
    text = [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8")]
    assert text == [' a b\t1.0E-4\n', '" a b\t0.001\n', "q r s\t0.0\n", "x y z\t2.5E-7\n"]
    back = read_model_text(spark, path).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in sort_model(model).collect()]


def test_model_text_matches_probabilities(spark, small):
    model = jobs.build_model_from_records(spark, small)
    lines = jobs.write_model_text(spark, small).collect()
    expected = [f"{r['prefix']} {r['w3']}\t{java_double_repr(r['prob'])}" for r in model.collect()]
    assert [r["value"] for r in lines] == expected


def test_ordered_files_read_in_name_order(spark, small):
    path = _fresh("ordered")
    model = jobs.build_model_from_records(spark, small)
    write_text_lines(model_lines(model.repartition(4).transform(sort_model)), path)
    files = sorted(glob.glob(f"{path}/part-*"))
    text = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8", newline="\n")]
    expected = [r["value"] for r in model_lines(model).collect()]
    assert text == expected


def test_other_stage_layouts(spark):
    counts = spark.createDataFrame([("a b c", 1, 2)], "ngram string, c0 long, c1 long")
    assert count_lines(counts).first()["value"] == "a b c\t1\t2"
    joined = spark.createDataFrame(
        [("a b e", 1, 1, 2, 2, 2, 1, 4)],
        "ngram string, c0 long, c1 long, r long, nr0 long, nr1 long, tr01 long, tr10 long",
    )
    assert [r["value"] for r in joined_lines(joined).collect()] == [
        "a b e\t2.0\tnr0", "a b e\t2.0\tnr1", "a b e\t1.0\ttr01", "a b e\t4.0\ttr10"]
    probs = spark.createDataFrame([("a b e", 0.05)], "ngram string, prob double")
    assert prob_lines(probs).first()["value"] == "a b e\t0.05"


def test_plain_text_corpus(spark):
    path = _fresh("lines")
    rows = ["a b c\t2000\t5\t4\t3", "שלום עולם טוב\t1999\t2", "x y z\t1\t1\r"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(path)
    got = [r["value"] for r in read_corpus(spark, path, layout="text").collect()]
    assert got == rows
    assert read_corpus(spark, path, layout="text").filter(F.col("value").contains("\r")).count() == 1


def test_sequence_files_round_trip(spark):
    path = _fresh("seq")
    values = [
        "a b c\t2000\t1", "שלום עולם טוב\t2000\t2", "a b\t2000\t7", "a b c d\t2000\t9",
        "x y z\t1999\t3\r", "", "\t\t", "é é x\t2001\t4",
    ]
    pairs = spark.sparkContext.parallelize(list(enumerate(values)), 3)
    pairs.saveAsSequenceFile(path)
    got = [r["value"] for r in read_corpus(spark, path).collect()]
    assert sorted(got) == sorted(values)
