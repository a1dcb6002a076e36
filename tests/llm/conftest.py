"""Small document tables that the tests build. All texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    common = ["the", "of", "and", "a"]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Random texts with exact and near copies, a shared passage, and odd rows:
    NULL, empty, blank, very short, very long and one-word-repeated texts."""
    rng = random.Random(5)
    passage = sentence(rng, 40)
    texts = [None, "", " \n\t ", "One", "one two three", "ONE two three", "the " * 400, sentence(rng, 9000)]
    for _ in range(12):
        base = sentence(rng, rng.randrange(30, 300)).split()
        texts += [" ".join(base)] * 2
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join([" ".join(near), "tail"]))
        texts.append(" ".join([*base[:8], passage, *sentence(rng, 60).split()]))
    return [(i * 3 + 1, t, rng.choice(["en", "de", None]), rng.choice(["src0", "src1", None]), len(t or ""))
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
