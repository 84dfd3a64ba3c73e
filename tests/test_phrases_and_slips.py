"""Phrases, slips of the finger and saved keystrokes, on made-up words and models."""

from __future__ import annotations

import itertools

import pytest

from trigrove.operators.completion import keystroke_savings
from trigrove.operators.corrections import correct_words
from trigrove.operators.phrases import likely_phrases

MODEL = "prefix string, w3 string, prob double"
COUNTS = "ngram string, c0 long, c1 long"
REQUESTS = "request_id long, context string"


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_phrases(spark, max_rows):
    """After "a b", c is likelier than d, but what follows d is certain."""
    model = [("a b", "c", 0.06), ("a b", "d", 0.04), ("b d", "e", 0.1), ("d e", "f", 0.2), ("a b", "x", 0.0)]
    model += [("b c", w, 0.01) for w in "pqrs"] + [("c p", "t", 0.1), ("d e", "f", 0.1)]
    found = {r["prefix"]: (r["n_words"], r["phrase"], r["prob"]) for r in likely_phrases(spark.createDataFrame(model, MODEL), 3, max_rows).collect()}
    assert found == {
        "a b": (3, ["d", "e", "f"], pytest.approx(0.4)),
        "b d": (2, ["e", "f"], pytest.approx(1.0)),
        "d e": (1, ["f"], 1.0),
        "b c": (2, ["p", "t"], pytest.approx(0.25)),
        "c p": (1, ["t"], 1.0),
    }


def slip(a: str, b: str) -> bool:
    """Whether one slip turns ``a`` into ``b``, by trying all slips but new letters."""
    without = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    if len(a) != len(b):
        return b in without(a) or a in without(b)
    if sum(x != y for x, y in zip(a, b)) == 1:
        return True
    return a != b and b in {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_corrections_equal_a_comparison_of_all_words(spark):
    long = "abcdefghijklmnopqrstuvwxyz"
    changed = lambda w, i: [w[:i] + w[i + 1 :], w[:i] + "#" + w[i:], w[:i] + "#" + w[i + 1 :], w[:i] + w[i + 1 : i + 2] + w[i : i + 1] + w[i + 2 :]]
    typed = {"".join(p) for n in (1, 2, 3, 4) for p in itertools.product("a𝄞", repeat=n)} | {"zz", "é"}
    known = {"a", "𝄞", "a𝄞𝄞", "aba", "aaab", "a𝄞a𝄞a", "É", long * 4000}
    for n in range(22, 28):
        word = (long * 2)[:n]
        known.add(word)
        typed |= {w for i in (0, 1, n // 2 - 2, n // 2 - 1, n // 2, n // 2 + 1, n - 2, n - 1) for w in changed(word, i)}
    typed |= {(long * 4000)[:-1], "b" + (long * 4000)[1:]}
    known = sorted(known)
    counts = [(f"{w} {w} -", i % 3, 1) for i, w in enumerate(known)]
    weight = {w: 2 * (i % 3 + 1) for i, w in enumerate(known)} | {"-": sum(i % 3 + 1 for i in range(len(known)))}
    requests = [(i, f"{w} {w}\tzz") for i, w in enumerate(sorted(typed))] + [(0, f"{min(typed)} {min(typed)}\tzz"), (-1, None)]
    found = correct_words(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(counts, COUNTS)).collect()
    expected = set()
    for word in typed - set(weight):
        near = sorted((w for w in weight if abs(len(w) - len(word)) < 2 and (len(w) < 99 or w[:9] == word[:9] or w[-9:] == word[-9:]) and (slip(word, w) if len(w) < 99 else True)), key=lambda w: (-weight[w], w.encode()))
        expected.add((word, len(typed) if word == "zz" else 1, len(near), near[0] if near else None))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_keystrokes(spark):
    """"to" and "tea" are on offer for "a b" at once, with "the" as the third."""
    model = spark.createDataFrame([("a b", "to", 0.2), ("a b", "tea", 0.1)], MODEL)
    counts = [("x y the", 9, 0), ("x y to", 8, 0), ("x y then", 7, 0), ("x y them", 6, 0), ("x y tea", 1, 0), ("x y of", 0, 1)]
    typed = [("en", "a b", w) for w in ("tea", "the", "then", "them", "of", "off")] + [("en", "a b", "tea"), (None, "q r", "to"), ("he", "a b", "")]
    saved = keystroke_savings(spark.createDataFrame(typed, "lang string, prefix string, next_word string"), model, spark.createDataFrame(counts, COUNTS))
    # tea 1 (twice), the 1, then "th" 3, them "th" 3, of "o" 2, off 3 as it never comes up.
    assert {r["lang"]: tuple(r)[1:] for r in saved.collect()} == {
        "en": (7, 22, 14, pytest.approx(1 - 14 / 22)),
        None: (1, 2, 1, 0.5),
        "he": (1, 0, 0, None),
    }
