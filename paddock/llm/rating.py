"""Quality grades by ordinal regression.

Rated documents carry one of several ordered grades. A cumulative-link model
shares one weight per hashed text feature between all grades and learns the
ordered thresholds between them: P(grade >= k) = sigmoid(score - threshold k).
It gives each text an expected grade, and a tail probability to select by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.hashing import WordHashes
from paddock.llm.linear import FEATURES, Features, Matrix, fit, labelled_sample, sigmoid
from paddock.llm.storage import corpus_table

SELECT_FROM = 1  # the lowest grade worth training on
SELECT_AT = 0.5  # its tail probability from which a document is selected

_SHAPE = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"))


def word_shape(word: bytes) -> bytes:
    """Letters and digits as one sign per run: ``Licence,`` is ``Aa,``."""
    for kind, sign in _SHAPE:
        word = kind.sub(sign, word)
    return word


class Shapes(WordHashes):
    """Word to the hash of its shape."""

    def __missing__(self, word: bytes) -> int:
        value = WordHashes.__missing__(self, b"\0" + word_shape(word))
        self[word] = value
        return value


def writing_features() -> Features:
    """Words, their shapes, and how often a word repeats the one before."""
    words, shapes = WordHashes(), Shapes()
    modulus = np.uint64(FEATURES)

    def numbers(text: str) -> np.ndarray:
        found = text.encode("utf-8", "replace").split()
        own = words.of(found)
        again = np.zeros(np.count_nonzero(own[1:] == own[:-1]), dtype=np.uint64)
        return (np.concatenate([own, shapes.of(found), again]) % modulus).astype(np.int64)

    return numbers


@dataclass
class RatingModel:
    """``weights`` per feature; ``thresholds`` in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, text: Column) -> Column:
        """A struct per text: ``expected_grade``, and ``tail``, where entry k-1
        is the probability of grade k or better. NULL counts as empty."""
        weights, thresholds = self.weights.astype(np.float32), self.thresholds

        @F.pandas_udf("expected_grade double, tail array<double>")
        def rated(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            number = writing_features()
            for texts in batches:
                found = (number(t or "") for t in texts)
                scores = np.array([weights[f].mean() if len(f) else 0.0 for f in found], dtype=float)
                tail = sigmoid(scores[:, None] - thresholds)
                yield pd.DataFrame({"expected_grade": tail.sum(axis=1), "tail": list(tail)})

        return rated(text)


def train_rating(docs: DataFrame, ratings: DataFrame) -> RatingModel:
    """A model from ``ratings`` (``doc_id``, ``grade`` from 0 up; NULL grades
    are left out, and of repeated ids the lowest grade counts)."""
    usable = (ratings.where(F.col("grade").isNotNull())
                     .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")))
    x, y = Matrix.collect(labelled_sample(docs, usable), writing_features, ["grade"], mean=True)
    grade = y["grade"].to_numpy(dtype=int)
    top = int(grade.max(initial=1))
    tails = np.array([(grade >= k).mean() if len(grade) else 0.5 for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)

    def slope(scores: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(top))
        edges = np.concatenate([[-40.0], thresholds, [40.0]])
        at_least, above = sigmoid(scores - edges[grade]), sigmoid(scores - edges[grade + 1])
        own = np.maximum(at_least - above, 1e-9)
        by_edge = (np.bincount(grade, weights=at_least * (1 - at_least) / own, minlength=top + 2)
                   - np.bincount(grade + 1, weights=above * (1 - above) / own, minlength=top + 2))
        return at_least + above - 1, by_edge[1:top + 1]

    weights, thresholds = fit(x, slope, -np.log(tails / (1 - tails)), l1=0.01, refit_l1=1e-4)
    return RatingModel(weights, np.maximum.accumulate(thresholds))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from two yes/no judgements: 0 badly written, 1 well written but
    toxic, 2 well written and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                                    .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rating: ``doc_id, expected_grade, tail_probability,
    selected``."""
    docs = corpus_table(spark, folder, "documents")
    model = train_rating(docs, graded(corpus_table(spark, folder, "labels")))
    rated = docs.select("doc_id", model.rate(F.col("text")).alias("_r"))
    tail = F.element_at("_r.tail", SELECT_FROM)
    return rated.select("doc_id", "_r.expected_grade", tail.alias("tail_probability"), (tail >= SELECT_AT).alias("selected"))
