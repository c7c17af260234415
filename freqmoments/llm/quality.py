"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics. Each class is a Gaussian over
them, its covariance shrunk towards the pooled diagonal. A score is the
difference of the two log densities, from Mahalanobis distances under Cholesky
factors that are inverted once when the model is fitted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqmoments.llm.frames import labelled_sample

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 12_000
#: Share of the pooled diagonal in each class covariance.
SHRINKAGE = 0.1
#: Fewer examples of a class than this don't make a model.
LEAST = 5

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
CLASSES = np.stack([
    np.isin(np.arange(256), chars)
    for chars in (
        [*range(65, 91)],  # capitals
        [*range(48, 58)],  # digits
        [*b" \t"],
        [*b"\r\n"],
        [*b".,;:'\"-()"],  # punctuation of prose
        [*b"!?"],
        [*b"#$%&*+/<=>@[\\]^_`{|}~"],  # other symbols
    )
]).astype(np.float64)


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text: log sizes, and square roots of shares."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, n_words = max(1, len(data)), max(1, len(words))
    distinct = len(set(words))
    lines = data.split(b"\n")
    shares = np.sqrt(CLASSES @ counts / n)
    return [
        np.log1p(len(data)),
        np.log1p(counts[LETTERS].sum() / n_words),
        np.sqrt(distinct / n_words),
        np.log1p(n_words) - np.log1p(distinct),
        np.log1p(len(lines) - len(set(lines))),
        np.log1p(n_words / len(lines)),
        *shares,
    ]


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray  # inverted Cholesky factors
    offset: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, both classes being equally likely beforehand."""
        rows = (rows - self.centre) / self.scale
        near = np.stack([o - 0.5 * (((rows - m) @ w.T) ** 2).sum(1) for m, w, o in zip(self.means, self.whiten, self.offset)])
        return 1 / (1 + np.exp(np.clip(near[0] - near[1], -500, 500)))


def fit_rows(rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Model | None:
    """The model of two labelled classes; None if either has under `LEAST` rows."""
    if min((labels == 0).sum(), (labels == 1).sum()) < LEAST:
        return None
    centre, scale = rows.mean(0), rows.std(0) + 1e-3
    rows = (rows - centre) / scale
    groups = [rows[labels == k] for k in (0, 1)]
    own = [np.cov(g.T, bias=True) for g in groups]
    pooled = np.diag(np.diag(sum(c * len(g) for c, g in zip(own, groups)) / len(rows))) + 1e-3 * np.eye(rows.shape[1])
    factors = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * pooled) for c in own]
    return Model(
        centre, scale, np.stack([g.mean(0) for g in groups]), np.stack([np.linalg.inv(f) for f in factors]),
        np.array([-np.log(np.diag(f)).sum() for f in factors]),
    )


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Model | None:
    """Fits `labels.quality` on the statistics of up to `rows` labelled documents."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    found = labelled_sample(docs, labels, "quality", rows).select(measure("text").alias("x"), "label").toPandas()
    return fit_rows(np.array(found["x"].tolist()), found["label"].to_numpy()) if len(found) else None


def score(text: Column, model: Model | None) -> Column:
    """Double column: probability that a text is good. A null text counts as
    empty. Without a model every text gets 0.5, which keeps it."""

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(0.5, index=texts.index)
        return pd.Series(model.score(np.array([statistics(t or "") for t in texts])))

    return apply(text)
