"""Toxicity scores by weak supervision.

Many noisy voters look at each training text: one per insult of a lexicon, one
per further word that the labelled rows tie to toxic texts, and a few writing
patterns: shouting, masked insults and insults aimed at the reader. A generative label model estimates how often each voter fires on
toxic and on clean texts, and how far voters repeat each other, and turns the
votes into a probability per text. A linear classifier over hashed words then
learns these probabilities, and scores every text on its own words and patterns.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.linear import FEATURES, MIN_DOCS, Features, Matrix, fit, labelled_sample, sigmoid, word_features
from paddock.llm.storage import corpus_table

# Everyday English insults; words found in the labelled rows are added to them.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "pathetic", "disgusting",
           "worthless", "clown", "imbecile", "fool", "jerk", "creep", "vermin", "filth", "coward", "liar")
MASKED = "|".join(w[0] + "".join(f"[{c}*@#$!0-9]" for c in w[1:-1]) + w[-1] for w in INSULTS)
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{3,}(?:[ ,!]{1,3}[A-Z]{2,}){3}"),
    "masked": re.compile(rf"(?i)\b(?=[a-z]+[*@#$!0-9])(?:{MASKED})s?\b"),
    "aimed": re.compile(rf"(?i)\byou(?: are|['’]re)?(?: [a-z]+){{0,3}} (?:{'|'.join(INSULTS)})s?\b"),
}
RARE_INSULT = 2.0  # weight of an insult that the labelled texts hardly hold
FOUND_VOTERS = 40  # further voters taken from the labelled rows, at most
LABEL_TRUST = 0.95  # how often a given label is taken to be right
TOXIC_FROM = 0.5  # score from which a text counts as toxic
HELD_OUT = (5, 0)  # rows whose crc32(doc_id) leaves this remainder are never learnt from

# Upper case becomes lower case; ASCII characters other than letters separate words.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32
                 for b in range(256))


def letters_only(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def word_number(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode()) % FEATURES


def pattern_number(name: str) -> int:
    return word_number(f" {name}")  # no word has a space


def toxicity_features() -> Features:
    """A text's words, and once each writing pattern that its raw text shows."""
    words = word_features(letters_only)
    patterns = [(p, pattern_number(name)) for name, p in PATTERNS.items()]
    return lambda text: np.append(words(text), np.array([n for p, n in patterns if p.search(text)], dtype=np.int64))


def voter_columns(x: Matrix, toxic: np.ndarray) -> np.ndarray:
    """Feature numbers of the voters: the lexicon, the patterns, and words at least ten times
    as common in toxic as in clean labelled texts."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1
    clean, bad = (np.bincount(x.cols[toxic[x.rows] == k], minlength=FEATURES) for k in (0, 1))
    lift = ((bad + 0.5) / n[1]) / ((clean + 0.5) / n[0])
    lift[(bad < 5) | (lift < 10)] = 0
    # A word tied to toxic texts by chance is rare in them; rank by both.
    best = np.argsort(-np.log1p(lift) * bad)[:FOUND_VOTERS]
    return np.unique([*map(word_number, INSULTS), *map(pattern_number, PATTERNS), *best[lift[best] > 0]])


def votes(x: Matrix, voters: np.ndarray) -> np.ndarray:
    """One column per voter: did it fire? The last two fire when several
    voters agree and when none has anything to say."""
    place = np.full(FEATURES, -1)
    place[voters] = np.arange(len(voters))
    at = place[x.cols]
    fired = np.zeros((x.n_rows, len(voters)), dtype=bool)
    fired[x.rows[at >= 0], at[at >= 0]] = True
    hits = np.bincount(x.rows[at >= 0], weights=x.values[at >= 0], minlength=x.n_rows)
    return np.column_stack([fired, hits >= 2, hits == 0])


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation.

    A voter that repeats others (its firing correlates with theirs within a
    class) counts for less. The given labels start the estimate and stay one
    more piece of evidence, trusted at ``LABEL_TRUST``.
    """
    known = np.log(LABEL_TRUST / (1 - LABEL_TRUST)) * (2 * labels - 1)
    q = sigmoid(known)
    for _ in range(rounds):
        rate = {k: (fired.T @ p + 0.5) / (p.sum() + 1) for k, p in ((0, 1 - q), (1, q))}
        rest = fired - np.outer(q, rate[1]) - np.outer(1 - q, rate[0])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        alike = np.abs(rest.T @ rest / len(rest)) / np.outer(spread, spread)
        share = 1 / np.maximum(1, alike.sum(axis=1))
        yes, no = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        prior = np.log((q.sum() + 1) / ((1 - q).sum() + 1))
        q = sigmoid(prior + known + (fired * (yes * share)).sum(axis=1) + (~fired * (no * share)).sum(axis=1))
    return q


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Toxicity of a text from 0 to 1; NULL counts as empty."""
        weights, bias = self.weights.astype(np.float32), self.bias

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            number = toxicity_features()
            for texts in batches:
                yield pd.Series(sigmoid(np.array([bias + weights[number(t or "")].sum() for t in texts], dtype=float)))

        return scored(text)


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT[0])) == HELD_OUT[1]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1), without the
    held-out rows and rows without a label. With no labelled text at all,
    every lexicon word counts alike."""
    usable = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    x, y = Matrix.collect(labelled_sample(docs, usable), toxicity_features, ["toxic"])
    toxic = y["toxic"].to_numpy(dtype=int)
    if len(set(toxic)) < 2:
        weights = np.zeros(FEATURES)
        weights[[*map(word_number, INSULTS)]] = 2.0
        return ToxicityModel(weights, -3.0)
    target = label_model(votes(x, voter_columns(x, toxic)), toxic)

    def slope(scores: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gap = sigmoid(scores + bias) - target
        return gap, gap.sum(keepdims=True)

    weights, bias = fit(x, slope, np.array([-2.0]), l1=0.02, refit_l1=1e-4)
    seen = np.bincount(x.cols, minlength=FEATURES)
    weights[[n for n in map(word_number, INSULTS) if seen[n] < MIN_DOCS]] = RARE_INSULT
    return ToxicityModel(weights, float(bias[0]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = corpus_table(spark, folder, "documents")
    model = train_toxicity(docs, corpus_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
