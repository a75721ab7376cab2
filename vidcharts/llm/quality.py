"""Rank documents by quality with a Bradley-Terry model of pairwise preferences.

Every labelled good document is preferred to labelled poor ones.  The chance of
a preference is the logistic function of the difference of two scores, each a
weighted sum of a text's features, so the weights come from logistic loss on
feature differences.  A quantile of the learned scores marks the cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, sample_rows
from vidcharts.llm.words import SPACED, code_points, hash_words, mix, pieces

#: The score that a document at the cut gets.
CUT_SCORE = 0.3
#: Words are counted in so many groups by their hash, a power of two.
WORD_GROUPS = 256

_UPPER, _DIGIT, _MARK, _SYMBOL, _STOP = (np.zeros(128, bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
for _table, _chars in ((_STOP, ".,;:?"), (_MARK, "!|"), (_SYMBOL, "#$%&*+<=>@[\\]^_`{}~/")):
    _table[[ord(c) for c in _chars]] = True


def text_features(texts: list[str]) -> np.ndarray:
    """One row of features for each text: shares and logarithms of its form, then how much of it each group of words makes up."""
    points, starts = code_points(texts)
    words = hash_words(texts, SPACED)
    n_chars, n_words = np.maximum(np.diff(starts) - 1, 1), np.maximum(np.diff(words.first), 1)
    low = np.minimum(points, 127)

    def share(marked: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marked.astype(np.int64), starts[:-1]) / n_chars

    text_of = words.text_of()
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    _, once = np.unique(words.hashes ^ mix(text_of.astype(np.uint64)), return_index=True)
    distinct = np.bincount(text_of[once], minlength=len(texts)) / np.sqrt(n_words)
    shares = [share(t[low]) for t in (_UPPER, _DIGIT, _MARK, _SYMBOL, _STOP)]
    shares.append(np.bincount(text_of[again], minlength=len(texts)) / n_words)
    lines = [t.split("\n") for t in texts]
    shares.append(np.array([1 - len(set(x)) / len(x) for x in lines]))
    length = np.log1p(np.diff(starts) - 1)
    mean = n_chars / n_words
    smooth = [np.sqrt(s) for s in shares]
    marked = [s > at for s in shares for at in (0.01, 0.05)]
    form = np.stack([length, np.log1p(np.diff(words.first)), np.log(mean), np.log1p(distinct), *smooth, *marked], 1)
    group = (words.hashes % np.uint64(WORD_GROUPS)).astype(np.int64)
    used = np.bincount(text_of * WORD_GROUPS + group, minlength=len(texts) * WORD_GROUPS).reshape(-1, WORD_GROUPS)
    return np.concatenate([form, np.sqrt(used / n_words[:, None])], 1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = 50_000, penalty: float = 1e-2) -> QualityModel:
    """Learn weights from ``pairs`` preferences of a good row to a poor one, by Newton's method.

    Without rows of both kinds all weights are 0, so every document is at the cut.
    """
    width = features.shape[1]
    if good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width))
    mean, scale = features.mean(0), np.maximum(features.std(0), 1e-6)
    x = (features - mean) / scale
    draw = np.random.default_rng(7)
    better, worse = (draw.choice(np.flatnonzero(rows), pairs) for rows in (good, ~good))
    weights = np.zeros(width)
    for _ in range(15):
        slope, bend = penalty * weights, penalty * np.eye(width)
        for at in range(0, pairs, 5_000):  # a few thousand differences in memory at a time
            gaps = x[better[at : at + 5_000]] - x[worse[at : at + 5_000]]
            p = 1 / (1 + np.exp(-np.clip(gaps @ weights, -30, 30)))
            slope = slope + gaps.T @ (p - 1) / pairs
            bend += (gaps * (p * (1 - p))[:, None]).T @ gaps / pairs
        weights = weights - np.linalg.solve(bend, slope)
    return QualityModel(mean, scale, weights)


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", max_docs: int = 4000) -> QualityModel:
    """Learn from the labels that are 0 or 1 (NULL texts as empty).

    The weights come from about ``max_docs`` labelled documents, picked by a hash of the
    whole row.  The cut comes from all of them: it is the quantile of their scores that
    leaves the share of poor documents below it.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("q"))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("t")).join(F.broadcast(sample_rows(known, max_docs)), key).collect()
    features = [text_features(own) for _, own in pieces([r.t for r in rows])]
    if not features:
        features = [text_features([""])[:0]]
    model = fit_preferences(np.concatenate(features), np.array([r.q == 1 for r in rows], bool))
    if model.weights.any():
        model.cut = _cut(docs.select(key, text), known, model, text, key)
    return model


def _cut(docs: DataFrame, known: DataFrame, model: QualityModel, text: str, key: str) -> float:
    # Scores meet the labels, so no text is shuffled; rounded, they are a bounded number of values to count.
    scores = add_text_columns(docs, text, "__raw double", lambda texts: [np.clip(model.raw(text_features(texts)), -100, 100)], [key])
    poor = known.join(docs.select(key), key).agg(1 - F.avg("q")).first()[0]
    counts = scores.join(known, key).groupBy(F.round("__raw", 3).alias("__raw")).agg(F.count("*").alias("n"))
    return counts.agg(F.percentile("__raw", poor, F.col("n"))).first()[0]


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep=None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts; NULL counts as an empty text) and ``predicted``, 1 from the cut on."""
    at_cut = np.log(CUT_SCORE / (1 - CUT_SCORE))

    def compute(texts: list[str]):
        raw = model.raw(text_features(texts)) - model.cut
        score = 1 / (1 + np.exp(-np.clip(raw + at_cut, -30, 30)))
        return score, (raw >= 0).astype(np.int32)

    return add_text_columns(docs, text, "score double, predicted int", compute, keep)
