"""Text quality classifier: a linear support vector machine over naive Bayes features.

A text is described by which character trigrams occur in it. Each trigram's indicator is scaled
by the log-ratio of its frequencies in good and in bad text, then a hinge-loss linear model is
fitted by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.common import bounded_sample, per_text, with_fields

FEATURE_BITS = 18
#: Labelled texts that the model is fitted on, chosen by a hash of their ids if there are more.
TRAIN_ROWS = 6_000


def trigrams(text: str) -> np.ndarray:
    """Numbers of the byte trigrams that occur in a text, ascending.

    A word or line that repeats the one before is first replaced by a mark of its own, so that
    repetition looks the same whatever is repeated.
    """
    lines = text.encode().split(b"\n")
    lines = [b"\2" if a == b and a else a for a, b in zip(lines, [b"", *lines])]
    words = b"\n".join(lines).split(b" ")
    data = b" ".join([b"\1" if a == b else a for a, b in zip(words, [None, *words])])
    codes = np.frombuffer(b"\0" + data + b"\0", np.uint8).astype(np.uint32)
    codes = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    return np.unique(codes * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray, size: int = 1 << FEATURE_BITS) -> np.ndarray:
    """For each trigram, the log of its share of good text over its share of bad text."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or [np.zeros(0, int)]),
                          minlength=size) + 1.0 for side in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, size: int, *,
              cost: float = 1.0, passes: int = 30, tolerance: float = 0.01, seed: int = 0) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + cost x hinge losses, by dual coordinate descent.

    Stops when no coordinate breaks its optimality by more than `tolerance`, or after `passes`.
    """
    weights, duals = np.zeros(size), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    squares = np.array([v @ v for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        worst = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(duals[i] - slope / squares[i], 0.0), cost)
            if new != duals[i]:
                worst = max(worst, abs(new - duals[i]) * squares[i])
                weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                duals[i] = new
        if worst < tolerance:
            break
    return weights


class QualityModel:
    """Scores texts from 0 to 1; without training rows, every text scores 0.5."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray):
        size = 1 << FEATURE_BITS
        self.ratio = log_count_ratio(rows, good, size).astype(np.float32)
        self.weights = np.zeros(size + 1, np.float32)
        scaled = [self._scaled(r) for r in rows]
        if rows:
            self.weights = fit_hinge([np.r_[r, size] for r in rows], scaled, good, size + 1).astype(np.float32)

    def _scaled(self, row: np.ndarray) -> np.ndarray:
        """Feature values of unit length, and a constant."""
        values = self.ratio[row]
        return np.r_[values / max(float(np.linalg.norm(values)), 1e-9), np.float32(1)]

    def score(self, text: str) -> float:
        row = trigrams(text)
        margin = self._scaled(row) @ np.r_[self.weights[row], self.weights[-1]]
        return float(1 / (1 + np.exp(-np.clip(3 * margin, -50, 50))))


def fit_quality(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                max_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on texts labelled 1 (good) or 0; rows without a label are left out, null texts count as empty."""
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("good"))

    def start():
        return lambda texts: pd.DataFrame({"found": [trigrams(t) for t in texts]})

    train = bounded_sample(rows, "id", max_rows)
    train = with_fields(train, per_text(train["text"], "found array<int>", start), ["found"])
    train = train.select("id", "good", "found").toPandas().sort_values("id", kind="stable")
    # An empty text has no trigram; an empty list alone would become an array of floats.
    return QualityModel([np.asarray(x, np.int32) for x in train["found"]], train["good"].to_numpy(int))


def with_score(docs: DataFrame, model: QualityModel, *, text_col: str = "text") -> DataFrame:
    """`docs` plus `score`, how likely each whole text is good.

    A null text scores as an empty one, texts of any length are read in full, equal texts score
    alike, and an empty table gives an empty one. Other columns are kept; one called score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: pd.DataFrame({"score": [shared.value.score(t) for t in texts]})

    return with_fields(docs, per_text(docs[text_col], "score double", start), ["score"])
