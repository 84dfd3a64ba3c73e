"""Laws of the held-out statistics on random corpora: they hold for any split,
any seed and any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trigrove.operators.classes import class_table
from trigrove.operators.counting import corpus_total
from trigrove.plans.build import build_from_counts, count_trigrams

WORDS = st.sampled_from(["a", "b", "c", "א", "ב", "x", "", "é", "é"])
NGRAMS = st.builds(lambda ws: " ".join(ws), st.lists(WORDS, min_size=2, max_size=4))
RECORDS = st.lists(
    st.tuples(NGRAMS, st.sampled_from(["1999", "2000", "2001", None]), st.integers(0, 6)),
    min_size=0,
    max_size=40,
)

SCHEMA = "ngram string, unit string, occurrences long"


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(RECORDS, st.integers(0, 99))
def test_class_laws(spark, rows, seed):
    counts = count_trigrams(spark.createDataFrame(rows, SCHEMA), seed)
    c = counts.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("c0"), F.lit(0)).alias("s0"),
        F.coalesce(F.sum("c1"), F.lit(0)).alias("s1")).first()
    s = class_table(counts).fillna(0).agg(
        *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("nr0", "nr1", "tr01", "tr10")],
        F.coalesce(F.sum(F.col("r") * F.col("nr0")), F.lit(0)).alias("rn0"),
        F.coalesce(F.sum(F.col("r") * F.col("nr1")), F.lit(0)).alias("rn1"),
    ).first()
    assert s["nr0"] == s["nr1"] == c["n"]
    assert s["tr01"] == c["s1"] and s["tr10"] == c["s0"]
    assert s["rn0"] == c["s0"] and s["rn1"] == c["s1"]
    assert corpus_total(counts).first()["n_total"] == c["s0"] + c["s1"]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(RECORDS)
def test_model_ignores_fold_swap_and_partitioning(spark, rows):
    records = spark.createDataFrame(rows, SCHEMA)
    counts = count_trigrams(records)
    model = build_from_counts(counts, keep=False).model
    swapped = counts.select("ngram", F.col("c1").alias("c0"), F.col("c0").alias("c1"))
    again = build_from_counts(swapped, keep=False).model
    shuffled = build_from_counts(count_trigrams(records.repartition(5)), keep=False).model
    expected = sorted(tuple(r) for r in model.collect())
    assert sorted(tuple(r) for r in again.collect()) == expected
    assert sorted(tuple(r) for r in shuffled.collect()) == expected
    by_r = {}
    joined = build_from_counts(counts, keep=False)
    for r in joined.joined.join(joined.probs, "ngram").collect():
        assert 0.0 <= r["prob"] <= 1.0
        assert by_r.setdefault(r["r"], r["prob"]) == r["prob"]
