"""Text quality from trusted good texts and unlabelled ones.

No text is labelled bad. A linear model is fitted by non-negative
positive-unlabelled learning (Kiryo et al., 2017): the risk on bad texts is what
unlabelled texts show beyond the good ones expected among them, and it can't
fall below zero. The share of good texts (the class prior) is estimated first,
from how unlabelled and trusted texts compare where a classifier is surest that
a text looks trusted (Garg et al., 2021).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm.columns import fold_of

# Texts of either kind that a model is fitted on.
MAX_FIT_ROWS = 8_000
STEPS = 400
# Features of a text: 256 bytes and 8 measures of its words.
WIDTH = 264


def features(text: str | None) -> np.ndarray:
    """Shape of a whole text: how often each byte occurs, and how words repeat,
    how long they are and how they are written."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    n = max(len(words), 1)
    letters = bytes_seen[65:91].sum() + bytes_seen[97:123].sum() + bytes_seen[128:].sum()
    shape = [
        len(set(words)) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        min(len(data) / n, 40) / 10,
        np.log1p(len(words)) / 5,
        letters,
        bytes_seen[65:91].sum() / max(letters, 1e-9),
        bytes_seen[48:58].sum(),
        float(not words),
    ]
    return np.concatenate((np.sqrt(bytes_seen), shape)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model on scaled features, and the class prior it was fitted with."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that a text is good, 0 to 1."""
        margin = ((rows - self.mean) / self.scale).clip(-8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _descend(gradient, width: int, steps: int = STEPS, rate: float = 0.03) -> np.ndarray:
    """Adam from zero; the last entry is the bias."""
    at, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        slope = gradient(at)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        at -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return at


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of texts like the trusted ones among unlabelled ones.

    A classifier tells the two samples apart on one half of the rows. Among the
    other half's most trusted-looking texts hardly any are bad, so the share of
    unlabelled texts there over that of trusted texts is the prior; of all cuts,
    the one with the lowest upper bound is taken.
    """
    order = np.random.default_rng(1).permutation
    trusted, unlabelled = trusted[order(len(trusted))], unlabelled[order(len(unlabelled))]
    fit_t, held_t, fit_u, held_u = trusted[::2], trusted[1::2], unlabelled[::2], unlabelled[1::2]

    def slope(at: np.ndarray) -> np.ndarray:
        pull_t = -_sigmoid(-(fit_t @ at[:-1] + at[-1])) / len(fit_t)
        pull_u = _sigmoid(fit_u @ at[:-1] + at[-1]) / len(fit_u)
        return np.append(pull_t @ fit_t + pull_u @ fit_u + 1e-3 * at[:-1], pull_t.sum() + pull_u.sum())

    at = _descend(slope, trusted.shape[1])
    score_t, score_u = np.sort(held_t @ at[:-1]), np.sort(held_u @ at[:-1])
    cuts = score_t[: int(len(score_t) * 0.95)]
    above_t = 1 - np.searchsorted(score_t, cuts) / len(score_t)
    above_u = 1 - np.searchsorted(score_u, cuts) / len(score_u)
    error = np.sqrt(np.log(40) / 2) * (len(score_t) ** -0.5 + len(score_u) ** -0.5)
    best = np.argmin((above_u + error) / above_t)
    return float(np.clip(above_u[best] / above_t[best], 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """A model from feature rows. Without trusted or unlabelled rows nothing can be
    learnt, and every text scores the prior (0.5 if not given)."""
    width = (trusted if len(trusted) else unlabelled).shape[1] if len(trusted) + len(unlabelled) else WIDTH
    if len(trusted) < 4 or len(unlabelled) < 4:
        share = 0.5 if prior is None else prior
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(share / (1 - share))), share)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    good, mixed = (((x - mean) / scale).clip(-8, 8) for x in (trusted, unlabelled))
    share = estimate_prior(good, mixed) if prior is None else prior

    def slope(at: np.ndarray) -> np.ndarray:
        on_good, on_mixed = good @ at[:-1] + at[-1], mixed @ at[:-1] + at[-1]
        # Logistic losses for the labels good and bad.
        bad_risk = np.logaddexp(0, on_mixed).mean() - share * np.logaddexp(0, on_good).mean()
        pull_good = -share * _sigmoid(-on_good) / len(good)
        push_good = -share * _sigmoid(on_good) / len(good)
        push_mixed = _sigmoid(on_mixed) / len(mixed)
        if bad_risk < 0:  # overfitted: go back until the risk is possible again
            pull_good, push_good, push_mixed = 0 * pull_good, -push_good, -push_mixed
        rows_good = pull_good + push_good
        penalty = 1e-4 * at[:-1]
        return np.append(rows_good @ good + push_mixed @ mixed + penalty, rows_good.sum() + push_mixed.sum())

    at = _descend(slope, width)
    return QualityModel(mean, scale, at[:-1], float(at[-1]), share)


def feature_rows(docs: DataFrame) -> np.ndarray:
    """Features of the column ``text``, computed in parallel, on the driver."""

    @F.pandas_udf("binary")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    rows = docs.select(extract(F.col("text").cast("string")).alias("f")).toPandas()["f"]
    return np.frombuffer(b"".join(map(bytes, rows)), np.float32).reshape(len(rows), -1 if len(rows) else WIDTH)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_FIT_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Fits on about ``max_rows`` texts whose ``key`` is in ``labels`` (trusted good
    texts) and as many of all ``docs`` (unlabelled), chosen by a hash of the key."""

    def sample(rows: DataFrame, seed: int) -> DataFrame:
        kept = max_rows / max(rows.count(), 1)
        return rows.filter(F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53) < kept)

    texts = docs.select(key, F.col(text).alias("text"))
    trusted = F.broadcast(sample(labels.select(key).distinct(), 1))
    return fit(
        feature_rows(texts.join(trusted, key, "left_semi")), feature_rows(sample(texts, 2)), prior
    )


def quality_of(text: Column, model: QualityModel) -> Column:
    """The score of every whole text, 0 to 1. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text.cast("string"))


def held_out(key: Column) -> Column:
    """Whether a row is kept from learning: one of five folds is."""
    return fold_of(key) == 0
