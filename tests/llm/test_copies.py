"""Exact and near duplicates against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from trigrove.llm.components import connected_components
from trigrove.llm.exact_dedup import drop_copies, group_copies
from trigrove.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, run int, digest string"


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest id reachable from each one, by comparing all pairs."""
    sets = {k: shingles(t) for k, t in texts.items()}
    part = {k: k for k in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {k: low if p == high else p for k, p in part.items()}
    return part


def family(seed: int, copies: int, words: int, edits: int) -> list[str]:
    """Versions of one random text with a few words replaced in each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10_000)}" for _ in range(words)]
    out = []
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"x{rng.randrange(10_000)}"
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    made = ["", None, " \t\n", "one", "One", "one two", "a b c d e", "A B C D E", "a b c d e f", "word " * 30_000]
    made += family(1, 25, 60, 3) + family(2, 12, 12, 1) + family(3, 30, 150, 4) + family(4, 5, 6, 1)
    made += ["café Été a b c", "café été a b c"]
    return dict(enumerate(made, start=3))


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    expected = components(texts)
    assert found == {k: (len(shingles(t)), expected[k]) for k, t in texts.items()}


def test_one_version_stays(spark, texts):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(components(texts).values())


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, keep):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, ""), (5, None), (6, "a"), (None, "a"), (7, "long " * 50_000), (8, "b"), (8, "b")]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], SCHEMA).repartition(5)
    found = group_copies(docs, keep=keep).collect()
    pick = min if keep == "smallest" else max
    for text in {t or "" for _, t in rows}:
        sha = hashlib.sha256(text.encode()).hexdigest()
        group = [r for r in found if r["text_sha256"] == sha]
        ids = [k for k, t in rows if (t or "") == text]
        assert sorted(map(repr, ids)) == sorted(repr(r["doc_id"]) for r in group)
        assert {r["group_size"] for r in group} == {len(ids)}
        assert {r["keep_id"] for r in group} == {pick(k for k in ids if k is not None)}
        assert [r["doc_id"] for r in group if r["kept"]] == [group[0]["keep_id"]]
    kept = drop_copies(docs, keep=keep)
    assert kept.columns == docs.columns
    assert kept.count() == len({t or "" for _, t in rows})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for found in (group_copies(docs), drop_copies(docs), near_duplicates(docs), drop_near_duplicates(docs)):
        assert found.count() == 0


def test_repeated_keys_with_different_texts(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text), (7, text + " more"), (7, "something else that stands alone"), (7, None), (9, text), (None, text)]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(0, 36, None), (3, 36, 3), (7, 0, 7), (7, 1, 7), (7, 37, 3), (9, 36, 3)]
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 3, 7, 7, 7]


def test_copies_with_clashing_columns(spark):
    columns = "doc_id long, text string, keep_id int, copied_sha string, _sha string, _rows int, kept int"
    docs = spark.createDataFrame([(k, "same" if k < 4 else f"t{k}", 1, "x", "y", 2, k) for k in range(6)], columns)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["kept"], r["_sha"]) for r in kept.collect()} == {(k, k, "y") for k in (0, 4, 5)}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 71), (71, 71)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 70: 70, 71: 70}
