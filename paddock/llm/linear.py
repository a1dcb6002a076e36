"""Sparse linear text models: hashed features, a bounded labelled sample, and
an L1-regularised fit. Training data is small by its row bound and fits in one
process; scoring runs inside Spark tasks over whole texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import WordHashes
from paddock.llm.storage import short_batches

FEATURES = 1 << 20
SAMPLE_ROWS = 8_000  # labelled documents that a model learns from, about
MIN_DOCS = 4  # a feature in fewer sampled documents gets no weight

Features = Callable[[str], np.ndarray]  # text to one feature number per occurrence


def word_features(split: Callable[[str], list[bytes]]) -> Features:
    """Each word's hash as a feature number."""
    known = WordHashes()
    return lambda text: (known.of(split(text)) % np.uint64(FEATURES)).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and the label columns of about ``rows`` labelled documents,
    or of all if there are fewer, chosen by a hash of their ids.

    ``labels`` has one row per ``doc_id``. The chosen label rows are bounded
    by ``rows``, so they are broadcast and the texts are not shuffled.
    """
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return short_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


class Matrix:
    """Feature counts of the sampled texts, one row per text."""

    def __init__(self, n_rows: int, rows: np.ndarray, cols: np.ndarray, values: np.ndarray):
        self.n_rows, self.rows, self.cols, self.values = n_rows, rows, cols, values

    @classmethod
    def collect(cls, sample: DataFrame, features: Callable[[], Features], labels: list[str],
                mean: bool = False) -> tuple[Matrix, pd.DataFrame]:
        """Counts (or, with ``mean``, shares of the text's features)."""

        def count(batches):
            number = features()
            for batch in batches:
                found = [np.unique(number(t or ""), return_counts=True) for t in batch["text"]]
                yield batch[labels].assign(cols=[c.astype(np.int32) for c, _ in found],
                                           counts=[n.astype(np.int32) for _, n in found])

        kinds = ", ".join(f"{c} {dict(sample.dtypes)[c]}" for c in labels)
        got = sample.mapInPandas(count, f"{kinds}, cols array<int>, counts array<int>").toPandas()
        sizes = np.array([len(c) for c in got["cols"]], dtype=np.int64)
        flat = lambda c: np.concatenate([*got[c], []])  # an empty text's array has no integer type
        values = flat("counts").astype(np.float32)
        rows = np.repeat(np.arange(len(got)), sizes)
        if mean:
            values /= np.bincount(rows, weights=values, minlength=len(got))[rows]
        return cls(len(got), rows, flat("cols").astype(np.int32), values), got[labels]

    def keep(self, wanted: np.ndarray) -> Matrix:
        """Only the features marked in ``wanted``."""
        at = wanted[self.cols]
        return Matrix(self.n_rows, self.rows[at], self.cols[at], self.values[at])


def fit(x: Matrix, slope: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        free: np.ndarray, l1: float, refit_l1: float, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature, and the free parameters (bias or thresholds).

    ``slope(scores, free)`` gives the loss's derivative by each row's score
    and by each free parameter. An accelerated proximal gradient selects
    features at penalty ``l1`` and refits the selected ones at ``refit_l1``.
    """
    weights = np.zeros(FEATURES)
    if not x.n_rows:
        return weights, free
    x = x.keep(np.bincount(x.cols, minlength=FEATURES) >= MIN_DOCS)
    for penalty in (l1, refit_l1):
        names, cols = np.unique(x.cols, return_inverse=True)
        k, n = len(names), x.n_rows
        if not k:
            break
        scale = np.sqrt(np.bincount(cols, weights=x.values.astype(np.float64) ** 2, minlength=k) / n)
        values = x.values / scale[cols]
        forward = lambda w: np.bincount(x.rows, weights=values * w[cols], minlength=n)
        back = lambda r: np.bincount(cols, weights=values * r[x.rows], minlength=k) / n
        v = np.ones(k)
        for _ in range(15):  # largest curvature, by power iteration
            v = back(forward(v / np.linalg.norm(v)))
        step = 1 / (0.3 * np.linalg.norm(v) + 0.3)
        w = ahead = np.zeros(k)
        b = b_ahead = free
        t = 1.0
        for _ in range(steps):
            by_score, by_free = slope(forward(ahead), b_ahead)
            moved = ahead - step * back(by_score)
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            b_new = b_ahead - step * by_free / n
            t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
            ahead, b_ahead = new + (t - 1) / t_new * (new - w), b_new + (t - 1) / t_new * (b_new - b)
            w, b, t = new, b_new, t_new
        free = b
        weights = np.zeros(FEATURES)
        weights[names] = w / scale
        x = x.keep(weights != 0)
    return weights, free


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
