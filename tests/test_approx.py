"""Approximate reports against exact answers computed the plain way."""

from __future__ import annotations

import duckdb
import pytest

from support import duck, normalise
from trigrove.plans import jobs
from trigrove.plans import statements as sql


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_distinct_trigrams_within_two_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = duck(folder).execute(
        f"SELECT count(DISTINCT ngram) FROM ({sql.KEPT_CORPUS_ROWS})").fetchone()[0]
    est = jobs.approx_distinct_trigrams(spark, folder).first()["n_distinct"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_heavy_hitters(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    totals = dict(duck(folder).execute(
        f"SELECT ngram, occurrences FROM ({sql.TRIGRAM_TOTALS})").fetchall())
    grand = sum(totals.values())
    got = {r["ngram"]: r["occurrences_est"] for r in jobs.approx_top_trigrams(spark, folder).collect()}
    for gram, occ in totals.items():
        if occ >= 0.001 * grand:
            assert gram in got
        if occ < 0.0005 * grand:
            assert gram not in got
    for gram, est in got.items():
        assert abs(est - totals[gram]) <= 0.02 * abs(totals[gram])


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_count_quantiles_within_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    values = sorted(r[0] for r in duck(folder).execute(
        f"SELECT c0 + c1 FROM ({sql.FOLD_COUNTS})").fetchall())
    n = len(values)
    for row in jobs.approx_count_quantiles(spark, folder).collect():
        q, v = row["q"], row["value"]
        assert v in values
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        # Some rank held by the value lies within q n +- 0.001 n.
        assert lo - 0.001 * n <= q * n <= hi + 0.001 * n + 1


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_context_fanout_estimates(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = {r[0]: r[1] for r in duck(folder).execute(
        f"SELECT prefix, n_trigrams FROM ({sql.CONTEXT_FANOUT})").fetchall()}
    got = {r["prefix"]: r["n_trigrams_est"] for r in jobs.approx_context_fanout(spark, folder).collect()}
    assert set(got) == set(exact)
    for prefix, n in exact.items():
        bound = 0.05 * n if n >= 1000 else 50
        assert abs(got[prefix] - n) <= bound


def test_sampled_model_is_the_model_of_its_sample(spark, small):
    """The draft equals the full computation, done by DuckDB, over the very
    records the sample keeps (the sample is reproducible for a given input)."""
    from trigrove.sources import tables

    draft = jobs.sampled_model(spark, small)
    kept = tables.corpus_records(spark, small).sample(fraction=0.1, seed=7).toPandas()
    assert 0 < len(kept) < tables.corpus_records(spark, small).count()
    con = duckdb.connect()
    con.register("sampled", kept)
    records = "recs AS (SELECT ngram, unit, occurrences FROM sampled)"
    expected = sorted(
        tuple(normalise(v) for v in r)
        for r in con.execute(sql._chain(records) + "SELECT prefix, w3, prob FROM model").fetchall()
    )
    assert sorted(tuple(normalise(v) for v in r) for r in draft.collect()) == expected
