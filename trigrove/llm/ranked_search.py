"""The best-matching documents for each of a set of texts, by weighted words.

Documents are tokenised once. Each batch of them becomes a stored shard: for every
word of the searched items, the documents that have it and how often. With the
counts over all documents known, each shard scores each item one word at a time, the
rarest first. A document gets an accumulator when a word first finds it. Once all
words left could not lift a new document to the k-th best partial score, no more are
created, and the existing ones are brought up to their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trigrove.llm.words import words_of
from trigrove.session import materialize

# Items that are searched in one pass over the documents.
BLOCK_ITEMS = 5_000
# Words that are counted at a time, and entries of a shard after which the next begins.
BATCH_WORDS, SHARD_ENTRIES = 200_000, 2_000_000

# ids, lengths: of the shard's documents. words: where the entries of each word begin.
# places, times: the document (by its place in ids) and the word's count in it.
SHARD = "ids binary, lengths binary, words binary, places binary, times binary, found array<int>"


class Items:
    """Texts to search for: their keys, the distinct words of all, and of each."""

    def __init__(self, rows: list[Row]):
        self.keys = [r["item"] for r in rows]
        self.numbers: dict[bytes, int] = {}
        self.words = [
            np.array([self.numbers.setdefault(w, len(self.numbers)) for w in dict.fromkeys(chain(*map(words_of, r["texts"])))], np.int64)
            for r in rows
        ]


def _shards(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The documents of one partition as rows of ``SHARD``."""
    ids, lengths, entries, pending = [], [], [], []

    def count() -> None:
        """Entries of the texts at hand: word, document and count."""
        first = len(lengths) - len(pending)
        word = np.fromiter(chain.from_iterable(pending), np.int64)
        place = np.repeat(np.arange(first, len(lengths)), np.array([len(p) for p in pending], np.int64))
        found, times = np.unique((word << 32 | place)[word >= 0], return_counts=True)
        entries.append(np.stack([found >> 32, found & 0xFFFFFFFF, times]))
        pending.clear()

    def shard() -> pa.RecordBatch:
        count()
        word, place, times = np.concatenate(entries, axis=1)
        order = np.argsort(word, kind="stable")
        borders = np.searchsorted(word[order], np.arange(len(numbers) + 1))
        columns = [np.array(ids, np.int64), np.array(lengths, np.int64), borders, place[order].astype(np.int32), times[order].astype(np.int32)]
        row = [pa.array([c.tobytes()], pa.binary()) for c in columns] + [pa.array([np.diff(borders)], pa.list_(pa.int32()))]
        ids.clear()
        lengths.clear()
        entries.clear()
        return pa.record_batch(row, ["ids", "lengths", "words", "places", "times", "found"])

    waiting = 0
    for batch in batches:
        for key, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
            words = words_of(text.as_py() or b"")
            ids.append(key)
            lengths.append(len(words))
            pending.append([numbers.get(w, -1) for w in words])
            waiting += len(words)
            if waiting > BATCH_WORDS:
                count()
                waiting = 0
                if sum(e.shape[1] for e in entries) > SHARD_ENTRIES:
                    yield shard()
    if ids:
        yield shard()


def top_of_shard(words: np.ndarray, borders: np.ndarray, places: np.ndarray, scores: np.ndarray, most: np.ndarray, size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the documents that can be among the best ``k``.

    ``words`` are the item's, the rarest first; the entries of word w are those from
    ``borders[w]`` to ``borders[w + 1]``, with at most ``most[w]`` as score. Documents
    below ``floor`` aren't needed.
    """
    total = np.zeros(size, np.int64)
    left = np.cumsum(most[words][::-1])[::-1]
    create = True
    for word, reachable in zip(words.tolist(), left.tolist(), strict=True):
        own = slice(borders[word], borders[word + 1])
        if create:
            kth = int(np.partition(total, size - k)[size - k]) if size >= k else 0
            create = reachable >= max(kth, floor)
        if create:
            total[places[own]] += scores[own]
        else:
            known = total[places[own]] > 0
            total[places[own][known]] += scores[own][known]
    found = np.flatnonzero(total >= max(floor, 1))
    return found, total[found]


def _best(shards: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, texts: int, length: int, k: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each item, the keys and scores of its best ``k`` documents in ``shards``."""
    best = {}
    for row in chain.from_iterable(b.to_pylist() for b in shards):
        ids, lengths, borders = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "words"))
        places, times = (np.frombuffer(row[c], np.int32) for c in ("places", "times"))
        norm = 50 + 50 * lengths * texts // length
        scores = np.repeat(weights, np.diff(borders)) * (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * norm[places]))
        most = np.zeros(len(weights), np.int64)
        filled = np.flatnonzero(np.diff(borders))
        if len(filled):
            most[filled] = np.maximum.reduceat(scores, borders[filled])
        for number, words in enumerate(items.words):
            old_ids, old_scores = best.get(number, (np.empty(0, np.int64),) * 2)
            floor = int(old_scores[-1]) if len(old_scores) == k else 1
            found, new = top_of_shard(words, borders, places, scores, most, len(ids), k, floor)
            if len(found):
                both, totals = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, new])
                order = np.lexsort((both, -totals))[:k]
                best[number] = both[order], totals[order]
    return best


def _search_block(rows: list[Row], docs: DataFrame, schema: StructType, k: int) -> DataFrame:
    items = Items(rows)
    shards = materialize(docs.mapInArrow(lambda batches: _shards(batches, items.numbers), SHARD), "search-shards")
    sums = shards.select(F.posexplode("found").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
    holding = np.zeros(len(items.numbers), np.int64)
    for r in sums.collect():
        holding[r["word"]] = r["n"]
    texts, length = _text_counts(shards)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    items.words = [w[np.lexsort((w, holding[w]))] for w in items.words]
    item_type = to_arrow_type(schema["item_id"].dataType)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, scores) in _best(batches, items, weights, texts, length, k).items():
            yield pa.record_batch([pa.array([items.keys[number]] * len(ids), item_type), pa.array(ids), pa.array(scores)], schema.names)

    return shards.drop("found").mapInArrow(rank, schema)


def _text_counts(shards: DataFrame) -> tuple[int, int]:
    """Documents with a word, and the words of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x.as_py(), np.int64) for x in batch[0]]
            yield pa.record_batch([pa.array([int((n > 0).sum()) for n in lengths], pa.int64()), pa.array([int(n.sum()) for n in lengths], pa.int64())], ["texts", "words"])

    total = shards.select("lengths").mapInArrow(count, "texts long, words long").agg(F.sum("texts"), F.sum("words")).first()
    return total[0] or 0, total[1] or 0


def search(
    items: DataFrame, docs: DataFrame, k: int = 50, item_key: str = "item_id", item_text: str = "text", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``, above 0. Equal scores are ordered by key.

    A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in
    lower case. It weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, where N documents
    have a word and df have this one. A document with n words scores, for each of the
    item's words, weight * (10^9 tf div (1000 tf + 20 m)); m = 50 + 50 n N div L, where
    L are the words of all documents.

    Texts that are null or have no word find nothing and aren't found. Rows that repeat
    an item's key are one item with the words of all. Documents without key are left
    out, and those that repeat a key are documents of their own. Items go through the
    driver, ``BLOCK_ITEMS`` at a time.
    """
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).filter("doc_id is not null")
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
    asked = materialize(asked.groupBy("item").agg(F.collect_set("text").alias("texts")), "searched-items")
    schema = StructType().add("item_id", asked.schema["item"].dataType).add("doc_id", "long").add("score", "long")
    found, rows = items.sparkSession.createDataFrame([], schema), asked.toLocalIterator()
    while block := list(islice(rows, BLOCK_ITEMS)):
        found = found.unionByName(_search_block(block, source, schema, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
