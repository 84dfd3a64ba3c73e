"""Toxicity of texts whose insults may be disguised.

Disguised words ("1d10t", "stuuupid", "m o r o n") are read as a noisy channel: each
character could stand for several letters, a repeated letter for one or two, and
spaced letters for a word. The likeliest word is found by Viterbi search under a
character model that is counted over the whole corpus. A linear model then
scores the restored text by the words and word beginnings that set labelled toxic
texts apart.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that a character is used for in place of.
STANDS_FOR = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
DISGUISE = re.escape("".join(STANDS_FOR))
# A disguised character counts only with letters after it, or at the end of a word
# if it isn't punctuation; a letter three times in a row is a repetition.
DISGUISED = re.compile(rf"[^\W\d_][{DISGUISE}]+[^\W\d_]|^[{DISGUISE}]+[^\W\d_]{{2}}|[^\W\d_][0-9@$]{{1,2}}$|([^\W\d_])\1\1")
SPACED = re.compile(r"(?<![^\s])(?:[^\W_][ .\-_*]){3,}[^\W_](?![^\s.,;:!?])")
EDGES = ".,;:!?\"'()[]{}<>#%&*$|~`^_-=+/\\"

MAX_FIT_ROWS = 8_000
# Words that a worker remembers the features of.
CACHED_WORDS = 400_000
BEGINNINGS = (4, 5, 6, 7, 8)
FEATURES = 500
# A feature can mean something else if it occurs again and again.
LEVELS = (1, 2, 4)


@dataclass(frozen=True)
class CharacterModel:
    """Log-probabilities of a letter after the two before it, with back-off to
    one; a space stands for either end of a word."""

    triples: dict[str, float]
    pairs: dict[str, float]
    unseen: float

    def log_p(self, before: str, letter: str) -> float:
        known = self.triples.get(before + letter)
        if known is None:
            known = self.pairs.get(before[-1] + letter, self.unseen) - 1.0
        return known


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter = Counter()
        for text in batch[0].to_pylist():
            words.update((text or "").lower().split())
        grams: Counter = Counter()
        for word, n in words.items():
            word = f"  {word.strip(EDGES)} "
            if word.strip().isalpha():
                for i in range(len(word) - 2):
                    grams[word[i : i + 3]] += n
        yield pa.record_batch([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], ["gram", "n"])


def learn_characters(docs: DataFrame, text: str = "text", max_grams: int = 100_000) -> CharacterModel:
    """Counts letter triples over all texts; the driver gets the ``max_grams`` most
    frequent ones, and rarer ones fall back to pairs."""
    counts = (
        docs.select(F.col(text).cast("string")).mapInArrow(_count_grams, "gram string, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(max_grams)
    )
    triples = {r["gram"]: r["n"] for r in counts.collect()}
    pairs, before_pair, before_one = Counter(), Counter(), Counter()
    for gram, n in triples.items():
        pairs[gram[1:]] += n
        before_pair[gram[:2]] += n
        before_one[gram[1]] += n
    return CharacterModel(
        {g: math.log(n / before_pair[g[:2]]) for g, n in triples.items()},
        {g: math.log(n / before_one[g[0]]) for g, n in pairs.items()},
        math.log(1e-6),
    )


def _lattice(word: str) -> list[tuple[str, ...]]:
    """For each place of a word, the strings that it may stand for."""
    places = []
    for run in re.finditer(r"(.)\1*", word):
        char, n = run[1], len(run[0])
        options = STANDS_FOR.get(char, char if char.isalpha() else "")
        if char.isalpha() and n < 3:
            places += [(char,)] * n
        elif options and char != "*":
            places.append(tuple(options) + tuple(o * 2 for o in options if n > 1))
        elif options:  # a masked letter is never repeated as one
            places += [tuple(options)] * n
    return places


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest reading of a disguised lower-case word. Characters that stand
    for no letter are dropped. A word without disguise is returned as it is."""
    if not DISGUISED.search(word):
        return word
    best = {"  ": (0.0, "")}
    for options in _lattice(word):
        reached: dict[str, tuple[float, str]] = {}
        for before, (score, text) in best.items():
            for option in options:
                p, state = score, before
                for letter in option:
                    p += model.log_p(state, letter)
                    state = state[1] + letter
                if state not in reached or p > reached[state][0]:
                    reached[state] = (p, text + option)
        best = reached
    return max((p + model.log_p(before, " "), text) for before, (p, text) in best.items())[1]


def grams_of(word: str, model: CharacterModel) -> tuple[int, ...]:
    """Hashes of a word and its beginnings, after restoring it."""
    word = restore(word.strip(EDGES.replace("$", "").replace("*", "")), model).strip(EDGES)
    if len(word) < 3 or not word.isalpha():
        return ()
    parts = [word[:n] for n in BEGINNINGS if n < len(word)]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) for p in [*parts, f"{word} "])


class _Remembered(dict):
    """What a word gives, computed once per worker while memory lasts."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = self.compute(word)
        return found


def words_of(text: str | None) -> list[str]:
    """Lower-case chunks of a text, with spaced-out words put together."""
    text = (text or "").lower()
    return SPACED.sub(lambda m: re.sub(r"[ .\-_*]", "", m[0]), text).split()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features (a gram seen at least so many times), by column."""

    characters: CharacterModel
    grams: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts (texts by grams) as 0/1 columns, one block per level."""
    return np.concatenate([counts >= level for level in LEVELS], axis=1).astype(np.float32)


def _fit(rows: list[tuple[np.ndarray, np.ndarray, int]], toxic: np.ndarray, weight: np.ndarray):
    """Chooses the grams that differ most between classes, then logistic regression."""
    gram, text, n = (np.concatenate(x) for x in zip(*[(g, np.full(len(g), i, np.int32), c) for i, (g, c, _) in enumerate(rows)], strict=True))
    found, place = np.unique(gram, return_inverse=True)
    strength = np.zeros(len(found))
    share = toxic.mean()
    for level in LEVELS:
        seen = n >= level
        all_texts = np.bincount(place[seen], minlength=len(found))
        bad = np.bincount(place[seen], toxic[text[seen]], minlength=len(found))
        strength = np.maximum(strength, (bad - share * all_texts) / np.sqrt(share * (1 - share) * all_texts + 3))
    chosen = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    column = np.full(len(found), -1)
    column[chosen] = np.arange(len(chosen))
    counts = np.zeros((len(rows), len(chosen)), np.int32)
    kept = column[place] >= 0
    counts[text[kept], column[place[kept]]] = n[kept]
    length = np.log1p(np.array([r[2] for r in rows], np.float32)) / 5
    x = np.concatenate((_levels(counts), length[:, None]), axis=1)
    at = np.zeros(x.shape[1] + 1)
    first, second = at.copy(), at.copy()
    weight = weight / weight.sum()
    for step in range(1, 501):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ at[:-1] + at[-1], -30, 30))) - toxic)
        slope = np.append(error @ x + 2e-5 * at[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        at -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return found[chosen], at


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = MAX_FIT_ROWS
) -> ToxicityModel:
    """Fits on about ``max_rows`` labelled texts, half of them toxic if there are so
    many. ``labels`` has ``key`` and ``toxic`` (1 or 0; null rows are ignored). The
    character model is counted over all ``docs``. Without labels of both kinds every
    text scores the share of toxic labels."""
    characters = learn_characters(docs, text)
    usable = labels.filter(F.col("toxic").isin(0, 1)).groupBy(key).agg(F.max("toxic").cast("int").alias("is_toxic"))
    sizes = {r["is_toxic"]: r["count"] for r in usable.groupBy("is_toxic").count().collect()}
    if len(sizes) < 2:
        share = 1.0 if 1 in sizes else 0.0
        return ToxicityModel(characters, np.empty(0, np.int64), np.empty(0), 0.0, 12.0 * (2 * share - 1))
    kept = {k: min(1.0, max_rows / 2 / n) for k, n in sizes.items()}
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), key), 11) * F.lit(2.0**-53)
    sample = usable.filter(draw < F.when(F.col("is_toxic") == 1, kept[1]).otherwise(kept[0]))
    rows = docs.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(sample), key)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Remembered(lambda w: grams_of(w, characters))
        for batch in batches:
            out = []
            for value in batch[0].to_pylist():
                words = words_of(value)
                grams, n = np.unique([g for w in words for g in known[w]], return_counts=True)
                out.append((grams.astype(np.uint32).tobytes(), np.minimum(n, 255).astype(np.uint8).tobytes(), len(words)))
            columns = list(zip(*out, strict=True)) or [()] * 3
            kinds = (pa.binary(), pa.binary(), pa.int64())
            yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), batch[1]], ["grams", "n", "words", "is_toxic"])

    found = rows.select("text", "is_toxic").mapInArrow(extract, "grams binary, n binary, words long, is_toxic int").collect()
    toxic = np.array([r["is_toxic"] for r in found], float)
    if len(np.unique(toxic)) < 2:
        # Only texts of one kind, or none, have a label.
        return ToxicityModel(characters, np.empty(0, np.int64), np.empty(0), 0.0, 12.0 if toxic.any() else -12.0)
    texts = [(np.frombuffer(r["grams"], np.uint32), np.frombuffer(r["n"], np.uint8), r["words"]) for r in found]
    grams, at = _fit(texts, toxic, np.where(toxic == 1, 1 / kept[1], 1 / kept[0]))
    return ToxicityModel(characters, grams, at[:-2], float(at[-2]), float(at[-1]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, for every whole text. Null counts as
    empty."""
    column = {int(g): i for i, g in enumerate(model.grams)}

    def columns_of(word: str) -> tuple[int, ...]:
        return tuple(column[g] for g in grams_of(word, model.characters) if g in column)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Remembered(columns_of)
        for texts in batches:
            margins = []
            for value in texts:
                words = words_of(value)
                seen = Counter([c for w in words if (found := known[w]) for c in found])
                margin = model.bias + model.length_weight * math.log1p(len(words)) / 5
                for c, n in seen.items():
                    margin += sum(model.weights[c + i * len(column)] for i, level in enumerate(LEVELS) if n >= level)
                margins.append(margin)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return score(text.cast("string"))
