"""Packing tokenised documents into sequences of a fixed length.

Longer documents are cut; the pieces fill sequences by the minimum bin slack
heuristic: for the longest piece left, subset sums over the lengths still
available (one bit per total) find the fullest combination that fits with it,
which is then removed. The choice depends on lengths alone, so it is made once
on the number of pieces per length, a table no larger than a sequence is long,
and a combination is used as often as its lengths last. Pieces then look up
their places in parallel.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trigrove.llm.memory import release_memory
from trigrove.session import materialize

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
# Chunks of text whose ids a worker remembers, about 250 bytes each, and how many of them
# it keeps when there are more and between tasks.
CACHED_CHUNKS, KEPT_CHUNKS = 300_000, 50_000
# Text whose new chunks are encoded together.
BATCH_BYTES = 500_000
PUNCTUATION = string.punctuation.encode()
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, run int, place_in_run long"
)


class Spelling(dict):
    """A translation table from letters to the characters that the tokenizer's model
    knows them by; a space stands for what the tokenizer changes or splits off."""

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, point: int) -> str:
        letter = chr(point)
        pieces = self.pre_tokenizer.pre_tokenize_str("a" + letter)
        same = self.normalizer.normalize_str(letter) == letter and len(pieces) == 1 and pieces[0][0][0] == "a"
        self[point] = pieces[0][0][1:] if same else " "
        return self[point]

    def of(self, text: str) -> str:
        """The spelling of a word of letters, or nothing if the model can't take the text as it is."""
        if not text.isalpha() or not unicodedata.is_normalized("NFC", text):
            return ""
        spelt = text.translate(self)
        return "" if " " in spelt else spelt


class ChunkTokenizer:
    """Ids of texts by a tokenizer that lower-cases, drops white space and never joins
    characters across it, or letters with punctuation after them. Each chunk between
    white space is encoded once, without such punctuation, and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.spelling = Spelling(self.tokenizer)
        self.known: dict[bytes, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: set[bytes]) -> None:
        ended, parts = [], set()
        for chunk in chunks:
            word = chunk.rstrip(PUNCTUATION)
            # A letter may end in a mark, which belongs to what follows, in lower case.
            if word != chunk and word and word.decode("utf-8", "surrogatepass")[-1].lower()[-1].isalpha():
                after = chunk[len(word) :]
                ended.append((chunk, word, after))
                parts |= {word, after}
            else:
                parts.add(chunk)
        others = []
        for part in parts.difference(self.known):
            text = part.decode("utf-8", "surrogatepass")
            # The model can take words at once that the tokenizer only spells in its own way.
            if spelt := text if part.isalpha() else self.spelling.of(text):
                self.known[part] = array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()
            else:
                others.append((part, text))
        if others:
            self.known.update(zip([p for p, _ in others], self._encoded([t for _, t in others]), strict=True))
        for chunk, word, after in ended:
            self.known[chunk] = self.known[word] + self.known[after]

    def forget(self) -> None:
        """Keep only the chunks that were met first, which most of the common ones are among."""
        self.known = dict(islice(self.known.items(), KEPT_CHUNKS))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        lower = [t.translate(LOWER) for t in texts]
        # Special tokens count only in the case in which they are written.
        whole = [bool(self.special and self.special.search(t)) for t in lower]
        split = [[] if w else t.split() for t, w in zip(lower, whole, strict=True)]
        if len(self.known) > CACHED_CHUNKS:
            self.forget()
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        for text, chunks, w in zip(texts, split, whole, strict=True):
            yield self._encoded([text.decode("utf-8", "surrogatepass")])[0] if w else b"".join(map(self.known.__getitem__, chunks))


@cache
def _tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    and its place among the pieces of that length in its run (the input partition).

    A document is its ids and then id 0. Null text counts as empty.
    """
    end = np.uint32(END_OF_DOCUMENT).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, run = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        used = [0] * (length + 1)
        def encoded(texts: pa.Array) -> Iterator[bytes]:
            waiting, size = [], 0
            for text in texts.cast(pa.binary()):
                waiting.append(text.as_py() or b"")
                size += len(waiting[-1])
                if size > BATCH_BYTES:
                    yield from tokenizer.encode(waiting)
                    waiting, size = [], 0
            yield from tokenizer.encode(waiting)

        for batch in batches:
            rows = []
            for doc, found in zip(batch[0].to_pylist(), encoded(batch[1]), strict=True):
                ids = memoryview(found + end)
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    n = len(part) // 4
                    rows.append((doc, piece, start // 4, n, zlib.crc32(part), run, used[n]))
                    used[n] += 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "run", "place_in_run")
            types = (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        tokenizer.forget()
        release_memory()

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(pieces, PIECES)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most ``counts`` times, whose sum is as near to
    ``room`` as possible without passing it. Longer lengths are preferred."""
    reachable, steps = 1, []
    within = (1 << (room + 1)) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, block = min(counts[size], room // size), 1
        while left > 0:
            taken = min(block, left)
            steps.append((size, taken, reachable))
            reachable |= (reachable << (size * taken)) & within
            left, block = left - taken, block * 2
            if reachable >> room:
                break
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, []
    for size, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen += [size] * taken
            total -= size * taken
    return chosen


def fill_sequences(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each of them."""
    left, filled = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        if not left[longest]:
            del left[longest]
        combination = [longest, *fullest(left, length - longest)]
        left[longest] = left.get(longest, 0) + 1
        uses = {size: combination.count(size) for size in set(combination)}
        times = min(left[size] // n for size, n in uses.items())
        for size, n in uses.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        filled.append((combination, times))
    return filled


def _slots(filled: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, for each entry of a combination: the first piece it takes, the
    first sequence it fills and the offset there."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for combination, times in filled:
        offset = 0
        for size in combination:
            slots.setdefault(size, []).append((taken.get(size, 0), sequence, offset))
            taken[size] = taken.get(size, 0) + times
            offset += size
        sequence += times
    return {size: tuple(np.array(rows, np.int64).T) for size, rows in slots.items()}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """All documents in sequences of at most ``length`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they
    occur; a null key stays null. An empty table gives an empty result. The driver
    sees at most ``length`` counts. ``tokenizer_path`` must exist on every executor.
    """
    pieces = materialize(cut_documents(docs, tokenizer_path, key, text, length), "pieces")
    per_run = materialize(pieces.groupBy("length", "run").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_run.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(fill_sequences(counts, length))
    earlier = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_run.select("length", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(size)), np.int64)
        sizes, numbers = size.to_numpy(), number.to_numpy()
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(rows):
                first, sequence, offset = slots[int(sizes[rows[0]])]
                at = np.searchsorted(first, numbers[rows], "right") - 1
                out[:, rows] = sequence[at] + numbers[rows] - first[at], offset[at]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = pieces.join(bases, ["length", "run"]).withColumn(
        "at", place("length", F.col("base") + F.col("place_in_run"))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
