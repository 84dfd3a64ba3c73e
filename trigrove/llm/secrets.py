"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long token that looks random, or the value after a word such as
"password". Commit hashes, order numbers and checksums look the same, so a forest
trained on labelled findings judges each candidate by its length, its changes
between letters and digits, how much of it is made of known words, the path of
the text and the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize, scratch_path

LONG_TOKEN = re.compile(r"[A-Za-z0-9_+/=\-]{16,}")
NAMED_VALUE = re.compile(r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"']{6,})")
NAMES = ("passw", "secret", "token", "key")
AROUND = 40
MAX_FINDINGS = 20_000
MAX_DICTIONARY = 5_000
NUMBERS = ("length", "digits", "capitals", "changes", "distinct", "known")
CANDIDATES = (
    "row_key string, path string, start long, end long, value string, "
    + ", ".join(f"{n} double" for n in NUMBERS)
    + ", words array<string>, places array<string>"
)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may hold a secret, in order, without overlaps."""
    spans = []
    for m in LONG_TOKEN.finditer(text):
        token = m[0]
        if sum(map(str.isdigit, token)) > 1 or not (token[1:].islower() or token.isupper() or token.istitle()):
            spans.append(m.span())
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [m.span(1) for m in NAMED_VALUE.finditer(text)]
    kept: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end))
    return kept


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.isalpha() else 3


def describe(value: str, dictionary: frozenset[str]) -> tuple[float, ...]:
    """The numbers in ``NUMBERS`` for one candidate."""
    n, lower, known = len(value), value.lower(), 0
    at = 0
    while at < n:
        word = next((k for k in range(min(12, n - at), 3, -1) if lower[at : at + k] in dictionary), 0)
        known, at = known + word, at + (word or 1)
    kinds = [_kind(c) for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return (float(n), kinds.count(0) / n, kinds.count(1) / n, changes / n, len(set(value)) / min(n, 64), known / n)


def find_candidates(texts: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """A row per candidate in ``texts`` (``row_key``, ``path``, ``text``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, path, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                places = re.findall(r"\w+", (path or "").lower())
                for start, end in candidates(text or ""):
                    before = re.findall(r"\w+|[=:]", text[max(0, start - AROUND) : start].lower())[-3:]
                    after = re.findall(r"\w+", text[end : end + AROUND].lower())[:1]
                    words = [f"-{w}" for w in before] + [f"+{w}" for w in after]
                    value = text[start:end]
                    rows.append((key, path, start, end, value, *describe(value, dictionary), words, places))
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.float64()] * len(NUMBERS), *[pa.list_(pa.string())] * 2)
            names = ("row_key", "path", "start", "end", "value", *NUMBERS, "words", "places")
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return texts.select("row_key", "path", "text").mapInArrow(scan, CANDIDATES)


class SecretFilter:
    """A trained forest and the dictionary its features use."""

    def __init__(self, forest: PipelineModel | None, dictionary: frozenset[str]):
        self.forest, self.dictionary = forest, dictionary


def train_filter(findings: DataFrame, max_findings: int = MAX_FINDINGS, seed: int = 7) -> SecretFilter:
    """Trains on labelled findings: ``text`` with the ``value`` found in it, its
    ``path``, and ``is_secret`` (1 or 0).

    At most about ``max_findings`` rows are used, chosen by a hash. Rows with a null
    text, value or label are ignored. Without findings of both labels nothing can be
    told apart, and every candidate is kept.
    """
    rows = findings.select("text", "value", "path", F.col("is_secret").cast("double").alias("label")).dropna(subset=["text", "value", "label"])
    draw = F.shiftrightunsigned(F.xxhash64("text", "value"), 11) * F.lit(2.0**-53)
    rows = materialize(rows.filter(draw < max_findings / max(rows.count(), 1)), "findings")
    if rows.select("label").distinct().count() < 2:
        return SecretFilter(None, frozenset())
    words = rows.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w")).filter("length(w) between 4 and 12")
    common = words.groupBy("w").count().filter("count > 2").orderBy(F.desc("count"), "w").limit(MAX_DICTIONARY)
    dictionary = frozenset(r["w"] for r in common.collect())
    keyed = rows.select(F.concat_ws("\t", F.col("label"), F.col("value")).alias("row_key"), "path", "text")
    found = find_candidates(keyed, dictionary).filter(F.substring_index("row_key", "\t", -1) == F.col("value"))
    found = found.withColumn("label", F.substring_index("row_key", "\t", 1).cast("double"))
    steps = [
        HashingTF(inputCol="words", outputCol="near", numFeatures=128, binary=True),
        HashingTF(inputCol="places", outputCol="where", numFeatures=16, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near", "where"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]
    fitted, path = Pipeline(stages=steps).fit(materialize(found, "training-candidates")), scratch_path(findings.sparkSession, "forest")
    # A fitted forest holds on to its training session, which can't be sent to executors;
    # a loaded one doesn't.
    fitted.save(path)
    return SecretFilter(PipelineModel.load(path), dictionary)


def find_secrets(
    docs: DataFrame, judge: SecretFilter, path: Column, key: str = "doc_id", text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """A row per candidate in the whole texts of ``docs``: ``doc_id``, ``start``, ``end``
    (in characters), ``value_sha256``, ``score`` and ``is_secret``.

    The value itself is left out. Null and empty texts have no candidates; rows that
    repeat are scanned each time.
    """
    texts = docs.select(F.col(key).cast("string").alias("row_key"), path.cast("string").alias("path"), F.col(text).cast("string").alias("text"))
    found = find_candidates(texts, judge.dictionary)
    if judge.forest:
        found = judge.forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    else:
        found = found.withColumn("score", F.lit(1.0))
    return found.select(
        F.col("row_key").cast(docs.schema[key].dataType).alias("doc_id"),
        "start",
        "end",
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )
