"""Text quality from trusted good texts and unlabelled web text (positive-unlabelled learning).

No negative examples are needed. With a share p of good texts among all, the risk on bad texts is the risk of calling
unlabelled texts good less p times that of calling good ones good. That difference cannot be below zero in truth, so
when a fit pushes it there, the step goes back up instead of following it down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.common import sampled

BYTES = 256


def text_features(text: str | None) -> np.ndarray:
    """Roots of the shares of each byte, then length, word length, and shares of distinct words and lines."""
    raw = (text or "").encode()
    shares = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=BYTES) / max(len(raw), 1))
    words, lines = raw.split(), raw.splitlines()
    shape = [np.log1p(len(raw)), np.log1p(len(raw) / max(len(words), 1)), len(set(words)) / max(len(words), 1) ** 0.9,
             len(set(lines)) / max(len(lines), 1), 1.0]
    return np.concatenate([shares, shape]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """A linear model over ``text_features``."""

    def __init__(self, positives: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500,
                 rate: float = 0.02, decay: float = 1e-4):
        self.mean, self.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
        self.mean[-1], self.scale[-1] = 0, 1  # the constant
        good, other = self.scaled(positives), self.scaled(unlabelled)
        self.weights = np.zeros(good.shape[1])
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, rounds + 1):
            as_good, as_other = sigmoid(good @ self.weights), sigmoid(other @ self.weights)
            called_good = prior * good.T @ (as_good - 1) / len(good)
            called_bad = other.T @ as_other / len(other) - prior * good.T @ as_good / len(good)
            bad_risk = prior * np.log(1 - as_good).mean() - np.log(1 - as_other).mean()
            slope = (called_good + called_bad if bad_risk >= 0 else -called_bad) + decay * self.weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            self.weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scaled(features) @ self.weights)


def _features(text: Column) -> Column:
    @F.pandas_udf("binary")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t).tobytes() for t in texts], dtype=object)

    return compute(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000) -> QualityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``), of which ``labels`` (``doc_id``, ``quality``) trusts some as good.

    Reads a sample of about ``sample_rows`` documents, chosen by id and the same in every run: all are unlabelled text,
    those with quality 1 are the trusted ones. The class prior is the share of quality 1 among the labelled. Without a
    trusted document there is no model (None).
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    total = docs.count()
    part = docs.where(sampled(F.col("doc_id"), sample_rows, total)).select("doc_id", "text")
    rows = (part.join(labels.where(sampled(F.col("doc_id"), sample_rows, total)), "doc_id", "left")
            .select("quality", _features(F.col("text")).alias("features")).toPandas())
    known = docs.select("doc_id").join(labels, "doc_id").agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = (rows.quality == 1).to_numpy()
    if not good.any():
        return None
    features = np.frombuffer(b"".join(map(bytes, rows.features)), np.float32).reshape(len(rows), -1).astype(float)
    return QualityModel(features[good], features, min(known, 0.99))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """How likely each text is good, 0 to 1; null counts as empty text, and without a model every score is 0.5."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(0.5, index=texts.index, dtype=float)
            else:
                yield pd.Series(model.score(np.array([text_features(t) for t in texts])))

    return score(text)
