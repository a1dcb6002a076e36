"""How far sources differ, against a brute-force version in exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from conftest import DOCS
from pyspark.sql import functions as F

from paddock.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {65 + k: 97 + k for k in range(26)}


def brute_force(rows, min_docs, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        words = TERM.findall((r["text"] or "").translate(LOWER))
        counts[r["lang"] or "", r["source"] or ""].update(words)
        seen[r["lang"] or ""].update(set(words))
    out = set()
    for lang, docs in seen.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def prices(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        own, whole = {s: prices(c) for s, c in groups.items()}, prices(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(o, sum(f(own[s][t], own[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, f(own[s][t], whole[t])) for t in kept if groups[s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(order, 1)}
    return out


def test_divergence(spark, docs, no_docs):
    # Made-up texts: accents, signs inside words, a source without terms.
    extra = [(2000 + k, t, "fr", f"s{k % 5}", 0) for k, t in enumerate(["Été ÉTÉ l'eau", "ete eau-vive été", "ÇA va \x85\x7fça", "eau"] * 9)]
    extra += [(3000, "123 ...", "fr", "none", 0), (3001, None, "xx", "a", 0), (3002, "rare", "xx", None, 0)]
    every = docs.unionByName(spark.createDataFrame(extra, DOCS)).withColumn("term", F.lit("clash")).withColumn("total", F.lit(1))
    for min_docs in (10, 2):
        got = divergence.divergence(every, min_docs=min_docs)
        assert {tuple(r) for r in got.collect()} == brute_force(every.collect(), min_docs, 10)
    assert divergence.divergence(no_docs).count() == 0


def test_tree_prices_every_cell_once():
    rng = np.random.default_rng(7)
    for rows, cols, filled in ((1, 5, 0.5), (2, 1, 1.0), (5, 37, 0.1), (20, 300, 0.02), (9, 64, 0.0)):
        counts = rng.integers(1, 10**12, (rows, cols)) * (rng.random((rows, cols)) < filled)
        totals = counts.sum(axis=1) + 2 * cols
        p = [[1 + 10**9 * (int(n) + 2) // int(t) for n in row] for row, t in zip(counts, totals)]
        got = divergence.pair_sums(counts, totals)
        for a in range(rows):
            for b in range(a + 1, rows):
                assert got[a, b] == sum((x - y) ** 2 // (x + y) for x, y in zip(p[a], p[b]))
