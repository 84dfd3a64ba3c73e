"""Periodic runs: stretches of a text where the same words come again and again.

For every period q, the words at each multiple of q are compared with those q words
later; how far the two agree in both directions gives the run around them. These
agreements come from a difference cover: only the suffixes at 4 of 13 positions are
sorted. Any two positions are at most 12 words before a pair of sampled ones, so a
few words are compared, and a range minimum over the sorted suffixes gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Every difference modulo 13 is one between two of these.
SPACING, COVER = 13, np.array([0, 1, 3, 9])
_SLOT = np.full(SPACING, -1)
_SLOT[COVER] = np.arange(len(COVER))
# Words from two positions to the next ones that are both sampled.
_GAP = np.array(
    [[min(g for g in range(SPACING) if _SLOT[(a + g) % SPACING] >= 0 <= _SLOT[(b + g) % SPACING]) for b in range(SPACING)] for a in range(SPACING)]
)
# Words and pairs of positions that are worked on at a time, but for longer texts.
BATCH_WORDS, BATCH_PAIRS = 150_000, 1_000_000

RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Agreements:
    """How many words agree from two positions on. ``words`` are numbers from 0."""

    def __init__(self, words: np.ndarray):
        self.blocks = len(words) // SPACING + 1
        self.words = np.full((self.blocks + 1) * SPACING, -1, np.int32)
        self.words[: len(words)] = words
        self.places: np.ndarray | None = None

    def _sort(self) -> None:
        """Sorts the sampled suffixes: by 13 words, then by twice as many each time."""
        at = (np.arange(self.blocks)[:, None] * SPACING + COVER).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(self.words + 1, SPACING)
        heads = np.ascontiguousarray(windows[at], ">i4").view(f"S{4 * SPACING}").ravel()
        ranks, n, step = [np.unique(heads, return_inverse=True)[1].ravel()], len(at), len(COVER)
        while step < n and ranks[-1].max() < n - 1:
            after = np.zeros(n, np.int64)
            after[:-step] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
            step *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.places = np.empty(n, np.int64)
        self.places[order] = np.arange(n)
        # Words that neighbours in this order have in common.
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(n - 1, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < n
            same = inside & (ranks[level][a * inside] == ranks[level][b * inside])
            a, b = a + same * (len(COVER) << level), b + same * (len(COVER) << level)
            common += same * (SPACING << level)
        inside = np.maximum(a, b) < n
        common += (windows[at[a * inside]] != windows[at[b * inside]]).argmax(1) * inside
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from ``i`` and ``j`` on, for each pair of different positions."""
        gap = _GAP[i % SPACING, j % SPACING]
        found, left = gap.copy(), np.arange(len(i))
        for t in range(SPACING - 1):
            left = left[gap[left] > t]
            differ = self.words[i[left] + t] != self.words[j[left] + t]
            found[left[differ]] = t
            left = left[~differ]
        at = np.flatnonzero(found == gap)
        if len(at):
            if self.places is None:
                self._sort()
            places = [self.places[x // SPACING * len(COVER) + _SLOT[x % SPACING]] for x in (i[at] + gap[at], j[at] + gap[at])]
            low, high = np.minimum(*places), np.maximum(*places)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                own = level == k
                minima = self.minima[k]
                found[at[own]] += np.minimum(minima[low[own]], minima[high[own] - (1 << k)])
        return found


def _grid(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equal words at a multiple of a period and one period later, and the periods."""
    periods = np.arange(1, longest // 2 + 1)
    pairs = (len(words) - 1) // periods
    group = np.cumsum(pairs) // BATCH_PAIRS
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(group)) + 1):
        period = np.repeat(periods[part], pairs[part])
        first = np.repeat(np.cumsum(pairs[part]) - pairs[part], pairs[part])
        at = (np.arange(len(period)) - first) * period
        same = np.flatnonzero(words[at] == words[at + period])
        yield at[same], period[same]


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, end and smallest period, sorted, of every run in ``words``.

    Runs have at least ``min_words`` words and two periods, and no neighbouring word
    continues them. ``longest`` bounds their length. Texts may follow each other if
    words that occur only once separate them.
    """
    forward, backward, runs = Agreements(words), Agreements(words[::-1]), [np.empty((0, 3), np.int64)]
    for at, period in _grid(words, longest):
        end = at + period + forward.common(at, at + period)
        start = at - backward.common(len(words) - at, len(words) - at - period)
        long = end - start >= np.maximum(min_words, 2 * period)
        runs.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    found = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a run's period give the same stretch again.
    return found[np.any(np.diff(found[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _collapse(texts: list[bytes | None], min_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without repetitions."""
    known = WordNumbers()
    split = [(t or b"").split() for t in texts]
    counts = np.array([len(w) for w in split])
    starts = np.cumsum(counts + 1) - counts - 1
    numbers = np.empty(int(counts.sum()) + len(texts), np.int32)
    for start, words in zip(starts.tolist(), split, strict=True):
        numbers[start : start + len(words)] = list(map(known.__getitem__, words))
    numbers[starts + counts] = len(known) + np.arange(len(texts))
    runs = find_runs(numbers, int(counts.max()), min_words)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    for t in np.unique(text).tolist():
        split[t] = list(compress(split[t], kept[starts[t] : starts[t] + counts[t]].tolist()))
    columns = [runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN_TYPE))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), listed), pa.array([b" ".join(w) for w in split], pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and compared exactly. ``runs`` lists, by
    start and then period, every stretch of at least ``min_words`` words that repeats
    its first ``period`` words at least twice and that no neighbouring word continues;
    ``start`` counts words from 0. ``collapsed`` has the words, joined by one space,
    that aren't a repetition within a run. Null and empty texts have no runs and an
    empty ``collapsed``. Keys may be null or repeat; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[1].cast(pa.binary()).to_pylist()
            # About six bytes a word.
            part = np.cumsum([len(t or b"") for t in texts]) // (6 * BATCH_WORDS)
            borders = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                yield pa.record_batch([batch[0].slice(a, b - a), *_collapse(texts[a:b], min_words)], ["doc_id", "runs", "collapsed"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {RUNS}")
