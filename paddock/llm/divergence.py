"""How far the sources of each language differ in their words.

The corpus is a matrix per language, with a row for each source, a column for
each term and counts as cells. Most cells are zero, and zeros of one source all
have the same price, so the matrix is read as a K2-tree: a quadrant without any
count is one node. Two sources are compared by walking their rows down the tree
together. Where both are in empty quadrants, the whole area is priced at once;
only cells where one of them has a count are looked at singly.

Terms are dealt to blocks, each with its own tree, and the sums of the blocks
are added up. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.exchange import as_bytes
from paddock.llm.storage import corpus_table, stored

MIN_DOCS = 10  # of a language that a term must occur in
TOP_TERMS = 10
COUNTS_AT_ONCE = 800_000  # distinct (source, term) counts that a task holds
COUNTS_PER_BLOCK = 1_000_000  # matrix cells with a count in one block, about
CELLS_AT_ONCE = 4_000_000  # pairs of cells compared at a time

# Letters and all bytes beyond ASCII make terms; A to Z become lower case.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents with the term.

    Tasks have summed up their own texts, so the rows go straight to where all
    sources of a term meet."""

    def rows(counts: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (ns, seen) in counts.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(ns), "n": list(ns.values()), "docs": [seen[t] for t in ns]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                ns, seen = counts[lang, source]
                terms = (text or b"").translate(TO_TERMS).split()
                held -= len(ns)
                ns.update(terms)
                seen.update(set(terms))
                held += len(ns)
                if held > COUNTS_AT_ONCE:
                    yield from rows(counts)
                    counts.clear()
                    held = 0
        yield from rows(counts)

    found = as_bytes(docs).mapInPandas(count, "lang string, source string, term binary, n bigint, docs bigint")
    return found.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (n + 2) / total), in two steps that stay within 64 bits."""
    part = (n + 2) * 31_250
    return 1 + part // total * 32_000 + part % total * 32_000 // total


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each two rows a < b of ``counts``, the summed differences of their
    shares over all columns. ``totals`` divides each row's counts."""
    n_rows, n_cols = counts.shape
    steps_r, steps_c = (int(n - 1).bit_length() for n in (n_rows, n_cols))
    depth = max(steps_r, steps_c)
    # Level by level from the cells up: which quadrants hold a count at all.
    full = [np.zeros((1 << steps_r, 1 << steps_c), dtype=bool)]
    full[0][:n_rows, :n_cols] = counts > 0
    for _ in range(depth):
        last = full[0]
        if last.shape[0] > 1:
            last = last[::2] | last[1::2]
        if last.shape[1] > 1:
            last = last[:, ::2] | last[:, 1::2]
        full.insert(0, last)

    shares, none = share(counts, totals[:, None]), share(np.zeros(n_rows, dtype=np.int64), totals)
    sums, empty = np.zeros((n_rows, n_rows), dtype=np.int64), np.zeros((1, 1), dtype=np.int64)
    a = b = c = np.zeros(1, dtype=np.int64)
    for level, there in enumerate(full):
        some = there[a, c] | there[b, c]
        # Columns of each empty quadrant that the matrix really has.
        width = (1 << steps_c) // there.shape[1]
        np.add.at(empty, (a[~some], b[~some]), np.clip(n_cols - c[~some] * width, 0, width))
        a, b, c = a[some], b[some], c[some]
        if level == depth:
            break
        below = full[level + 1]
        if below.shape[0] > there.shape[0]:
            empty = empty.repeat(2, axis=0).repeat(2, axis=1)
            a, b, c = (np.concatenate(x) for x in ([2 * a, 2 * a, 2 * a + 1, 2 * a + 1], [2 * b, 2 * b + 1, 2 * b, 2 * b + 1], [c] * 4))
        if below.shape[1] > there.shape[1]:
            a, b, c = np.tile(a, 2), np.tile(b, 2), np.concatenate([2 * c, 2 * c + 1])
        size = (1 << steps_r) // below.shape[0]
        wanted = (a <= b) & (b * size < n_rows)
        a, b, c = a[wanted], b[wanted], c[wanted]
    np.add.at(sums, (a, b), difference(shares[a, c], shares[b, c]))
    sums += empty[:n_rows, :n_rows] * difference(none[:, None], none[None, :])
    return sums


def block_sums(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """``pair_sums`` of one block of a language's terms: one row per two sources."""
    groups = groups.sort_values("source", ignore_index=True)
    n_rows, at = len(groups), {s: k for k, s in enumerate(groups["source"])}
    totals = groups["total"].to_numpy(np.int64)
    sums = np.zeros((n_rows, n_rows), dtype=np.int64)
    step = max(1, CELLS_AT_ONCE // n_rows ** 2)
    for k in range(0, len(terms), step):
        part = terms.iloc[k:k + step]
        counts = np.zeros((n_rows, len(part)), dtype=np.int64)
        for c, (sources, ns) in enumerate(zip(part["sources"], part["ns"])):
            counts[[at[s] for s in sources], c] = ns
        sums += pair_sums(counts, totals)
    a, b = np.triu_indices(n_rows, 1)
    names = groups["source"].to_numpy(object)
    return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": sums[a, b]})


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source, how far it is from each other source (``part``
    "pair"), and its ``top_terms`` most over-used terms against the whole
    language ("term"): ``lang, source, part, item, value, rank``.

    Terms in fewer than ``min_docs`` documents of a language are left out. A
    source without terms still has its rows; where a language has no term left,
    all its sources are 0 apart. NULL ``lang``, ``source`` and ``text`` count
    as "". Repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    groups = docs.select("lang", "source").distinct()
    # One row per term: the column of its counts, and the language's own count.
    terms = stored(term_counts(docs).groupBy("term", "lang")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("cells"))
                   .where(F.col("docs") >= min_docs).select("lang", "term", "n", "cells"), "term-columns")
    langs = terms.groupBy("lang").agg((F.sum("n") + 2 * F.count(F.lit(1))).alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("cells"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = stored(groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                          .select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("n_terms", F.lit(0))).alias("total"), "lang_total"),
                    "source-totals")

    blocks = 1 + (terms.agg(F.sum(F.size("cells"))).first()[0] or 0) // COUNTS_PER_BLOCK
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), F.col("cells.source").alias("sources"), F.col("cells.n").alias("ns"))
    held = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    sums = dealt.groupBy("lang", "block").cogroup(held.groupBy("lang", "block")).applyInPandas(
        block_sums, "lang string, source string, item string, value bigint")
    sums = stored(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    pairs = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    price = lambda n, total: F.expr(f"1 + ({n} + 2) * 31250 div {total} * 32000 + ({n} + 2) * 31250 % {total} * 32000 div {total}")
    used = (cells.join(groups, ["lang", "source"])
                 .select("lang", "source", F.decode("term", "UTF-8").alias("item"), price("n", "total").alias("p"), price("lang_n", "lang_total").alias("q"))
                 .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", used).where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of a folder."""
    return divergence(corpus_table(spark, folder, "documents"))
