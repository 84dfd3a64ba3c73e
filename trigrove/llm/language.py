"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, word ends
included) of a language by rank. A document is given the language whose profile
differs least from the document's own: each of the document's most frequent
n-grams adds the number of places between its two ranks, and an n-gram that the
profile lacks adds the full length of a profile (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigrove.llm.memory import release_memory

PROFILE_LENGTH = 300
UNDETERMINED = "und"
# Bits of one code point: three of them fit a signed 64-bit integer.
POINT_BITS = 21
# Distinct words, of all languages together, gathered before their n-grams are counted:
# about 20 MB in a worker.
WORDS_PER_COUNT = 30_000


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams per language: ``ranks[i, j]`` is the place of n-gram
    ``grams[j]`` in language ``languages[i]``, or ``length`` if it has none."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a lower-cased text as integers, with the number of the
    word (a run of letters) that each one starts in. Zero stands for a word end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.int64)
    points = np.concatenate(([0], points, [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.cumsum(points == 0) - 1
    one = points != 0
    pairs = (points[:-1] << POINT_BITS) | points[1:]
    inner = one[1:-1]
    triples = (pairs[:-1][inner] << POINT_BITS) | points[2:][inner]
    codes = np.concatenate((points[one], pairs, triples))
    return codes, np.concatenate((word[one], word[:-1], word[:-2][inner]))


def _count_words(words: Counter) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts over distinct words, each as often as it occurs."""
    codes, word = ngrams(" ".join(words))
    if not len(codes):
        return codes, codes
    times = np.fromiter(words.values(), np.int64, len(words))
    grams, place = np.unique(codes, return_inverse=True)
    return grams, np.bincount(place, times[np.minimum(word, len(times) - 1)]).astype(np.int64)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, Counter] = {}
    held = 0

    def flush(lang: str) -> pa.RecordBatch:
        # Only runs of letters are words here, so each one keeps its own number.
        grams, n = _count_words(seen.pop(lang))
        return pa.record_batch(
            {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n}
        )

    for batch in batches:
        # One text at a time: a batch of strings takes several times its memory.
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            words = seen.setdefault(lang, Counter())
            held -= len(words)
            words.update(_only_letters(text.as_py()).split())
            held += len(words)
            if held > WORDS_PER_COUNT:
                yield from map(flush, list(seen))
                held = 0
    for lang in list(seen):
        yield flush(lang)
    release_memory()


class _Spaced(dict):
    """A translation table that turns every character but letters into a space."""

    def __missing__(self, point: int) -> int:
        self[point] = point if chr(point).isalpha() else 32
        return self[point]


@cache
def _spaced() -> _Spaced:
    return _Spaced()


def _only_letters(text: str) -> str:
    return text.lower().translate(_spaced())


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles from the columns ``text`` and ``lang`` of every row that has both.

    All texts are counted. The driver gets ``length`` n-grams per language. Ties
    in frequency go to the smaller n-gram. No usable row gives no language, and
    then every document is undetermined.
    """
    rows = docs.select(F.col("text"), F.col("lang")).dropna()
    counts = (
        rows.mapInArrow(_count_partition, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= length)
    found = top.select("lang", "gram", "place").toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    grams = np.unique(found["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), length, np.int64)
    row = np.searchsorted(np.array(languages, object), found["lang"].to_numpy(object))
    ranks[row.astype(int), np.searchsorted(grams, found["gram"])] = found["place"] - 1
    return Profiles(languages, grams, ranks, length)


def classify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and its closeness, 1 for equal profiles and 0 for
    profiles without a common n-gram. Ties go to the first language by name."""
    codes = ngrams(text)[0] if text else ()
    if not len(codes) or not profiles.languages:
        return UNDETERMINED, 0.0
    grams, n = np.unique(codes, return_counts=True)
    top = grams[np.argsort(-n, kind="stable")[: profiles.length]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[at] == top
    places = np.abs(profiles.ranks[:, at[known]] - np.flatnonzero(known))
    missing = profiles.ranks[:, at[known]] == profiles.length
    apart = np.where(missing, profiles.length, places).sum(1)
    apart = apart + profiles.length * (len(top) - known.sum())
    best = int(apart.argmin())
    return profiles.languages[best], 1 - float(apart[best]) / (profiles.length * len(top))


def _classified(texts: pa.Array, profiles: Profiles) -> pa.Array:
    """``lang`` and ``score`` of each text. One is decoded at a time."""
    found = [classify(t.as_py(), profiles) for t in texts]
    langs, scores = zip(*found, strict=True) if found else ((), ())
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter gets ``und`` and 0. The distance of a
    repeated text is the same each time; no other column takes part.
    """

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _classified(texts, profiles)
        release_memory()

    return predict(text)
