"""Mixing, packing, archives and vector search on small made-up tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trigrove.llm import archive, mixing, packing, vector_search


def test_mixing_meets_target_shares(spark):
    rows = [(i, "big" if i < 3000 else "small" if i < 3900 else None, i, "t") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_copy int, text string")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 2, None: 1}, copy_column="nth").collect()
    share = {s: sum(r["source"] == s for r in mixed) / 4000 for s in ("big", "small", None)}
    assert share == pytest.approx({"big": 0.25, "small": 0.5, None: 0.25}, abs=0.04)
    assert all(r["mix_copy"] == r["doc_id"] for r in mixed)
    ids = [r["doc_id"] for r in mixed]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 2, None: 1})
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(ids)
    assert again.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_one_document_of_a_source_can_be_repeated_often(spark):
    rows = [(i, "many", "x") for i in range(40_000)] + [(-1, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy string")
    mixed = mixing.mix_sources(docs.withColumn("text", F.lit("t")), copy_column="copy")
    copies = [r["_copy"] for r in mixed.filter("source = 'one'").collect()]
    # A Poisson draw with mean 20,000.5 and a standard deviation of 141.
    assert abs(len(copies) - 20_000) < 700 and sorted(copies) == list(range(1, len(copies) + 1))


@pytest.mark.parametrize("rate", [0.3, 1.0, 40.0, 1000.0])
def test_poisson_table(spark, rate):
    table = spark.range(1).select(mixing.poisson_table(F.lit(rate)).alias("t")).first()["t"]
    mean = sum(1 - p for p in table)
    assert mean == pytest.approx(rate, rel=1e-6) and table[-1] == pytest.approx(1, abs=1e-9)


def test_fullest_matches_all_combinations():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(1, 30, 8).tolist()
        counts = {s: sizes.count(s) for s in sizes}
        sums = {0}
        for s in sizes:
            sums |= {t + s for t in sums}
        found = packing.fullest(counts, 40)
        assert sum(found) == max(t for t in sums if t <= 40)
        assert all(found.count(s) <= counts[s] for s in found)


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "It's HERE, isn't it?", "Å café au lait\x1cx", "many words " * 3000, "12 times ###!!", "same", "same"]
    texts += ["A <|endoftext|> b<|startoftext|>", "x <|ENDOFTEXT|> y", "(dots...) y'S, İ. ß'. 12,5. 中文。x. a,\u0301"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = packing.pack_documents(docs, path, length=64).collect()
    tokenizer, expected = Tokenizer.from_file(path), {}
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], np.uint32)
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in packed} == expected
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_accented_words_go_straight_to_the_model(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["élève", "häuser", "größe", "слово", "中文", "plain"]
    expected = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_file(path).encode_batch(words)]
    tokenizer = packing.ChunkTokenizer(path)
    monkeypatch.setattr(tokenizer, "_encoded", lambda texts: pytest.fail(f"encoded as text: {texts}"))
    assert list(tokenizer.encode([w.encode() for w in words])) == expected


def test_letters_that_the_tokenizer_changes_are_encoded_as_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["ÉLÈVE", "e\u0301le\u0300ve", "ΟΔΟΣ", "İstanbul", "\u1100\u1161", "Ǆ"]
    expected = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_file(path).encode_batch(words)]
    assert list(packing.ChunkTokenizer(path).encode([w.encode() for w in words])) == expected


def test_the_tokenizer_remembers_the_first_chunks_only(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 4)
    monkeypatch.setattr(packing, "KEPT_CHUNKS", 2)
    texts = ["the house", "water, light! ends", "the house of water", "a b c d"]
    expected = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    tokenizer = packing.ChunkTokenizer(path)
    assert [next(tokenizer.encode([t.encode()])) for t in texts] == expected
    tokenizer.forget()
    assert set(tokenizer.known) == {b"the", b"house"}


def test_archive_round_trip(spark):
    page = "<html>" + "é\r\n\r\n" * 40
    rows = [(3, "http://a/\r\nX: y", page, "p"), (1, None, page, "p"), (2, "http://c", "tiny", "p"), (4, "http://c", "tiny", "p"), (5, "http://e", None, "p"), (6, "u", "z" * 3_000_000, "p"), (None, "n", page, "p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string").repartition(3)
    folder = archive.archive_folder(pages)
    index = archive.write_archives(pages, folder)
    found = {r["page_id"]: r for r in archive.read_records(index, folder).collect()}
    kinds = {k: (r["record_type"], r["refers_to"]) for k, r in found.items()}
    assert kinds == {3: ("revisit", 1), **{k: ("response", None) for k in (1, 2, 4, 5, 6, None)}}
    for key, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[key]["payload_bytes"] == len(payload)
        assert found[key]["payload"] == (None if key == 3 else payload)
    tasks = archive.read_records(index, folder).rdd.getNumPartitions()
    assert tasks >= spark.sparkContext.defaultParallelism
    some = archive.read_records(index.filter("page_id in (2, 6)"), folder)
    assert {r["page_id"] for r in some.collect()} == {2, 6}
    assert archive.read_records(archive.write_archives(pages.limit(0), folder), folder).count() == 0


@pytest.mark.parametrize("rows_at_a_time", [(8192, 256), (50, 16)])
def test_vector_search_matches_brute_force(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", rows_at_a_time[0])
    monkeypatch.setattr(vector_search, "QUERY_ROWS", rows_at_a_time[1])
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(400, 8)))]
    vectors += [(i, vectors[7][1], 0) for i in range(400, 420)]
    odd = [(500, None, 0), (501, [1.0, None], 0), (502, [float("nan")] * 8, 0), (503, [float("inf")] * 8, 0), (504, [2.0, -1.0], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, rank int")
    found = vector_search.top_vectors(table, F.col("vec_id") % 7 == 0, k=5)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.zeros(8, np.int64) for i, _, _ in [*vectors, odd[-1]]}
    for i, v, _ in [*vectors, odd[-1]]:
        whole[i][: len(v)] = np.floor(1024 * np.array(v))
    for query in (i for i in whole if i % 7 == 0):
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        assert got[query] == [(i, -s) for s, i in scores]
    assert len(got) == sum(i % 7 == 0 for i in whole)
    assert vector_search.top_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_vector_search_keeps_copied_queries_off_the_driver(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 10)
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(100)], "vec_id long, embedding array<double>")
    found = vector_search.top_vectors(table, F.col("vec_id") % 10 == 0, k=3)
    assert len(found.collect()) == 30
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
