"""Runs, licences and ranked search against brute force. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trigrove.llm import ranked_search
from trigrove.llm.license_templates import PHRASES, TEXTS, Template
from trigrove.llm.licenses import Automaton, find_licenses
from trigrove.llm.queries import benchmark_matches, document_licenses, run_digests
from trigrove.llm.ranked_search import search, top_of_shard
from trigrove.llm.repeats import collapse_runs, find_runs
from trigrove.llm.words import words_of

DOCS = "doc_id long, text string, places int, runs string, item_id int"


def runs_by_comparison(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, end and period of each run, by comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(shortest, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e, q) for (s, e), q in found.items())


def repeating_words(seed: int) -> list[int]:
    rng = random.Random(seed)
    n, kinds = rng.randrange(1, 250), rng.choice([1, 2, 3, 40])
    words = [rng.randrange(kinds) for _ in range(n)]
    if seed % 2:
        a, p = rng.randrange(n), rng.randrange(1, 40)
        words[a:] = [words[min(a + i % p, n - 1)] for i in range(n - a)]
    return words


def test_runs_equal_comparison_of_all_words():
    for seed in range(400):
        words = repeating_words(seed)
        found = find_runs(np.array([*words, 99]), len(words))
        assert [tuple(r) for r in found.tolist()] == runs_by_comparison(words), words


def test_runs_of_texts(spark):
    texts = [None, "", " \n", "a b " * 6, "a b " * 5 + "a", "la " * 200_000, "x " + "one two three " * 4 + "one y", "A a " * 3, "a b " * 6]
    rows = [(i // 2 * 2 if i < 8 else None, t, 0, "", 0) for i, t in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    runs = [[tuple(x) for x in r["runs"]] for r in found]
    assert runs == [[], [], [], [(0, 12, 2)], [], [(0, 200_000, 1)], [(1, 13, 3)], [], [(0, 12, 2)]]
    assert [r["collapsed"] for r in found] == ["", "", "", "a b", "a b a b a b a b a b a", "la", "x one two three y", "A a A a A a", "a b"]


def test_run_digests_name_the_longest_run(spark):
    text = "a b " * 6 + "- " + "c d e " * 5 + "- " + "f g h i j " * 3
    row = run_digests(spark.createDataFrame([(1, text, 0, "", 0), (2, None, 0, "", 0)], DOCS)).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 13, 15, 3, 5000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert run_digests(spark.createDataFrame([], DOCS)).count() == 0


def test_templates():
    text = 'Free<<beginOptional>> and open<<endOptional>> for <<var;name="who";match=".{1,3}">> under <<var;name="what";match="these terms|this deed">>'
    automaton = Automaton([Template("t", "free", text)])
    places = lambda t: [p[1:] for p in automaton.find(words_of(t))]
    assert places("It is FREE, and open for you under these terms.") == [(2, 8)]
    assert places("free for all of us under this deed") == [(0, 8)]
    for other in ("free for under these terms", "free for a b c d under these terms", "free and for us under this deed", "free for us under these"):
        assert places(other) == []
    # A template within itself counts once, places beside each other twice.
    twice = Automaton([Template("t", "x", "a <<beginOptional>>a<<endOptional>> b")])
    assert [p[1:] for p in twice.find(words_of("a a b a b"))] == [(0, 3), (3, 2)]
    for wrong in ("<<beginOptional>>a<<endOptional>>", "a <<beginOptional>> b", "a <<endOptional>>", 'a <<var;name="x">>', '<<var;name="x";match=".+">> a'):
        with pytest.raises(ValueError):
            Automaton([Template("t", "x", wrong)])


def test_known_licence_texts():
    automaton = Automaton(PHRASES + TEXTS)
    plain = lambda t: re.sub(r"<<var[^>]*match=\"(\.\{\d+,\d+\}|[^\"|]*)[^>]*>>", lambda m: "ACME" if m[1][0] == "." else m[1], re.sub("<<(begin|end)Optional>>", "", t))
    for number, template in enumerate(automaton.templates):
        assert number in {p[0] for p in automaton.find(words_of(plain(template.text)))}, template.name
    assert automaton.find(words_of("permission to use this under the terms of the mit")) == []


def test_licences_of_texts(spark):
    texts = [None, "", "under under the MIT-license, CC by nc!", "word " * 300_000 + "cc by-NC", "éapache license version 2"]
    found = find_licenses(spark.createDataFrame([(7, t, 0, "", 0) for t in texts], DOCS).coalesce(1)).collect()
    assert [(r["n_words"], r["n_license_words"], [(p["license"], p["start"]) for p in r["places"]]) for r in found] == [
        (0, 0, []),
        (0, 0, []),
        (8, 7, [("mit", 1), ("cc-by-nc", 5)]),
        (300_003, 3, [("cc-by-nc", 300_000)]),
        (4, 0, []),
    ]


def matches_by_scan(items: dict, docs: list, k: int) -> set[tuple]:
    """The search written plainly: every item with every document."""
    counts = [(i, Counter(words_of(t or ""))) for i, t in docs]
    texts, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            norm = 50 + 50 * sum(c.values()) * texts // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                for w in set(words_of(text or "")) & c.keys()
            )
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scan(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(600)] + [(700 + i, "same words here") for i in range(20)]
    docs += [(800, None), (801, ""), (802, "w1 " * 200_000)]
    items = {i: text(12) for i in range(30)} | {40: "same HERE", 41: None, 42: "...", 43: "nowhere", None: "w2 w3"}
    table = spark.createDataFrame([(i, t, 0, "", 0) for i, t in docs] + [(None, "w1 w2", 0, "", 0)], DOCS).repartition(5)
    asked = spark.createDataFrame([*items.items(), (3, items[3])], "item_id int, text string")
    # Small shards and blocks, so that there are several of both.
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 12)
    for k in (1, 10):
        assert {tuple(r) for r in search(asked, table, k).collect()} == matches_by_scan(items, docs, k)
    assert search(asked.limit(0), table).count() == search(asked, table.limit(0)).count() == 0


def test_search_stops_creating_accumulators():
    # The second word is worth less than the first document has, so only that one is updated.
    borders, places = np.array([0, 1, 4]), np.array([2, 0, 1, 2])
    found, scores = top_of_shard(np.array([0, 1]), borders, places, np.array([50, 9, 9, 7]), np.array([50, 9]), 3, 1, 1)
    assert (found.tolist(), scores.tolist()) == ([2], [57])


def test_queries_on_whole_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert document_licenses(spark, odd).count() == run_digests(docs).count() == docs.count()
    ranked = benchmark_matches(spark, odd)
    assert ranked.groupBy("item_id").count().filter("count > 50").count() == 0 < ranked.count()
