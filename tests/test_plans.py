"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from trigrove.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_model_join_is_broadcast_and_has_no_python(spark, small):
    plan = _plan(jobs.build_model_from_records(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.count_by_fold(spark, small))
    assert "ReadSchema: struct<ngram:string,year:int,match_count:bigint>" in plan


def test_year_filter_reaches_the_scan(spark, small):
    from trigrove.sources import tables
    from pyspark.sql import functions as F

    rows = tables.load_table(spark, small, "ngram_records").filter(F.col("year").between(1900, 1999))
    plan = _plan(rows.select("ngram"))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,1900), LessThanOrEqual(year,1999)]" in plan


def test_next_word_ranking_limits_before_the_shuffle(spark, small):
    plan = _plan(jobs.predict_next_word(spark, small))
    below_exchange = plan.split("Exchange hashpartitioning(prefix")[1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange


def test_counts_aggregate_partially(spark, small):
    plan = _plan(jobs.count_by_fold(spark, small))
    assert plan.count("HashAggregate") >= 2


def _assert_text_moves_once(model):
    """The model comes from the documents alone, with no stored counts between, and both
    its counts and its class table read one shuffle, in which an n-gram is one text."""
    assert all("documents.parquet" in f for f in model.inputFiles())
    model.collect()
    final = _plan(model).split("== Initial Plan ==")[0]
    ranges = [line for line in final.splitlines() if "Exchange rangepartitioning" in line]
    assert sum("ReusedExchange" not in line for line in ranges) == 1
    assert sum("ReusedExchange" in line for line in ranges) == 1
    assert all("substring_index(ngram" in line for line in ranges)


def test_document_model_moves_its_text_once(spark, small):
    _assert_text_moves_once(jobs.build_model_from_documents(spark, small))


def test_models_per_language_move_their_text_once(spark, small):
    _assert_text_moves_once(jobs.build_model_per_language(spark, small))
