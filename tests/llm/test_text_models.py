"""Language, quality, toxicity and secrets: learnt from small made-up texts."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trigrove.llm import language, quality, secrets, toxicity
from trigrove.session import materialize_counted

ENGLISH = "the a of and this that with from house water think there because light".split()
GERMAN = "der die das und nicht zwischen schule wasser häuser über durch licht weil".split()


def text(words: list[str], seed: int, n: int = 40) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", "x") for i in range(200)]
    rows += [(200, None, "en", None), (201, "", None, None), (202, "12 34 !?", "de", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_words_of_many_languages_are_counted_before_they_pile_up():
    n = language.WORDS_PER_COUNT // 5
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(n)]
    batch = [pa.record_batch({"text": [" ".join(words)], "lang": [lang]}) for lang in "abcdefgh"]
    waiting = iter(batch)
    first = next(language._count_partition(waiting))
    assert first["lang"][0].as_py() == "a" and len(list(waiting)) == 2


def test_one_text_of_a_batch_is_decoded_at_a_time():
    texts = pa.array([text(ENGLISH, i % 5, 2_000) for i in range(1_000)])
    batch = pa.record_batch({"text": texts, "lang": ["en"] * len(texts)})
    profiles = language.Profiles(("en",), np.array([97]), np.array([[0]]), 300)
    list(language._count_partition(iter([batch.slice(0, 5)])))
    tracemalloc.start()
    list(language._count_partition(iter([batch])))
    counting = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    found = language._classified(texts.slice(0, 200), profiles)
    classifying = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 200 and found[0]["lang"].as_py() == "en"
    assert max(counting, classifying) < texts.nbytes / 4


def test_language(spark, docs):
    profiles = language.learn_profiles(docs.filter("doc_id < 100 or doc_id >= 200"))
    found = docs.select("*", language.language_of(F.col("text"), profiles).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 < r["f"]["score"] <= 1 for r in found if r["doc_id"] < 200)
    assert [tuple(r["f"]) for r in found if r["doc_id"] >= 200] == [("und", 0.0)] * 3
    assert language.learn_profiles(docs.limit(0)).languages == ()
    assert language.classify("any text", language.learn_profiles(docs.limit(0))) == ("und", 0.0)


def test_ngrams_cross_no_word_end():
    codes, word = language.ngrams("Ab-c")
    one, bits = {"a": 97, "b": 98, "c": 99}, language.POINT_BITS
    pairs = [(0, one["a"]), (one["a"], one["b"]), (one["b"], 0), (0, one["c"]), (one["c"], 0)]
    assert set(one.values()) | {(a << bits) | b for a, b in pairs} <= set(codes.tolist())
    assert len(codes) == 3 + 5 + 3 and set(word.tolist()) <= {0, 1, 2}


def test_quality_learns_without_bad_labels(spark):
    junk = lambda i: " ".join(w + "###" for w in text(ENGLISH, i).split())
    rows = [(i, junk(i) if i % 4 == 0 else text(ENGLISH, i), 0) for i in range(800)] + [(800, None, 0), (801, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prediction int")
    good = docs.filter("doc_id % 4 > 0 and doc_id % 3 = 0 and doc_id < 800").select("doc_id")
    model = quality.learn_quality(docs, good)
    assert 0.55 < model.prior < 0.95
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality_of(F.col("text"), model).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 > 0) for i in range(800))
    assert right >= 780 and all(0 <= s <= 1 for s in scores.values())
    untrained = quality.learn_quality(docs, good.limit(0))
    assert untrained.score(quality.features("x")[None])[0] == pytest.approx(0.5)


def test_disguised_words_are_restored(spark):
    words = spark.createDataFrame([("stupid idiot moron trash the word is plain " * 5,), (None,)], "text string")
    model = toxicity.learn_characters(words)
    assert toxicity.restore("1d10t", model) == "idiot"
    assert toxicity.restore("stuuuupid", model) == "stupid"
    assert toxicity.restore("tr@$h", model) == "trash"
    assert toxicity.restore("plain", model) == "plain"
    assert toxicity.words_of("such m o r o n.") == ["such", "moron."]


def test_toxicity_finds_disguised_insults(spark):
    # The insults and their disguises are made up for the test.
    def made(i: int, insult: str) -> str:
        words = text(ENGLISH, i).split()
        return " ".join([*words[:20], insult, *words[20:]]) if i % 3 == 0 else " ".join(words)

    rows = [(i, made(i, ("idiot", "stupid")[i % 2]), int(i % 3 == 0)) for i in range(300)]
    rows += [(i, made(i, ("1d10t", "stuuupid")[i % 2]), None) for i in range(300, 330)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(330))
    assert scores[900] < 0.5
    labels = docs.select("doc_id", "toxic")
    assert toxicity.learn_toxicity(docs, labels.limit(0)).bias == pytest.approx(-12)
    assert toxicity.learn_toxicity(docs.limit(0), labels).bias == pytest.approx(-12)
    assert toxicity.learn_toxicity(docs.filter("toxic = 1"), labels).bias == pytest.approx(12)


def test_secret_filter(spark):
    # Values are hashes made up for the test; only the words before them differ.
    import hashlib

    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(f'{text(ENGLISH, i, 8)} {"token = " if i % 2 else "commit "}{value(i)} and so on', value(i), "src/a.py", i % 2) for i in range(300)]
    findings = spark.createDataFrame(rows, "text string, value string, path string, is_secret int")
    # Rows counted while they are written leave a listener in the session.
    materialize_counted(findings, "counted")
    judge = secrets.train_filter(findings)
    docs = spark.createDataFrame(
        [(1, f"see token = {value(999)} here", None), (2, f"see commit {value(998)} here", None), (3, None, None), (4, "", None)],
        "doc_id long, text string, start string",
    )
    found = {r["doc_id"]: r for r in secrets.find_secrets(docs, judge, F.lit("src/b.py")).collect()}
    assert {k: r["is_secret"] for k, r in found.items()} == {1: True, 2: False}
    assert (found[1]["start"], found[1]["end"]) == (12, 52)
    everything = secrets.find_secrets(docs, secrets.train_filter(findings.limit(0)), F.lit(None))
    assert everything.filter("is_secret").count() == 2


def test_numbers_of_a_candidate():
    found = dict(zip(secrets.NUMBERS, secrets.describe("abcdWORD12", frozenset({"word"})), strict=True))
    assert found["length"] == 10 and found["digits"] == 0.2 and found["known"] == 0.4
    assert math.isclose(found["changes"], 0.2)
