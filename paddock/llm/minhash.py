"""Near-duplicate groups by MinHash, with each comparison as short as it can be.

1. Each text becomes a signature: the smallest value of its word shingles under
   each of many hash functions. Two signatures agree at any place with a
   probability equal to the similarity of the two sets.
2. Signatures are cut into bands, and texts with an equal band are candidates.
   Texts at the threshold miss each other in all bands about once in 20 million.
3. A candidate pair's signatures are compared in batches. After each batch, the
   pair is dropped if, given the agreement so far, a similarity at the threshold
   or above is less likely than ``MISS``.
4. The full sets of the pairs that stay decide.

Equal sets count as one. Each text first meets the most typical ones in its
bands, and pairs inside the groups that come of it are not compared. Of the
others, only pairs with one of their rarest shingles in common can link, so
large groups of copies cost little more than their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exchange import as_bytes, marked, meet, range_count, text_slices
from paddock.llm.hashing import WordHashes
from paddock.llm.links import grouped, with_hubs
from paddock.llm.similar import from_rare, sent_shingles, shared_shingles, shingles, sides
from paddock.llm.storage import corpus_table, stored

SHINGLE = 2
PERCENT = 80  # of the union that two linked documents share at least
HASHES = 128
BAND = 4  # values of a signature that must all agree
BATCH = 16  # values compared at a time
MISS = 1e-6  # chance of dropping a pair that should link, per batch

MIX = np.random.default_rng(20240501).integers(1 << 63, size=(2, HASHES), dtype=np.uint64) | np.uint64(1)


def signature(own: np.ndarray) -> np.ndarray:
    """The upper halves of the smallest hashes of a set of 64-bit values."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(own), 2048):
        least = np.minimum(least, ((own[k:k + 2048, None] ^ MIX[0]) * MIX[1]).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, two checksums that tell sets apart, and the
    ``signature`` of each text."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                own = shingles(text, known, SHINGLE)
                mixed = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                rows.append((doc_id, len(own), own.sum(dtype=np.uint64).astype(np.int64),
                             (mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64), signature(own).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "signature"])

    return as_bytes(docs.select("doc_id", "text")).mapInPandas(
        sign, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, signature binary")


def bands(signatures: DataFrame) -> DataFrame:
    """``doc_id, key``: the bands that several signatures have."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
                      lambda k: F.xxhash64(k, F.substring("signature", k * (4 * BAND) + 1, F.lit(4 * BAND))))
    every = signatures.select("doc_id", F.explode(cut).alias("key"))
    shared = stored(every.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key"), "shared-bands")
    return marked(every, shared, "key").where("_maybe").join(shared, "key").select("doc_id", "key")


def least_matches() -> list[int]:
    """Per number of batches compared, how many places must agree for the pair
    to stay. With every similarity equally likely beforehand, the chance that it
    is t or more, given m matches of n, is that of m or fewer hits in n + 1
    draws at probability t."""
    t, out = PERCENT / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = (1 - t) ** (n + 1), 0
        while chance < MISS:
            m += 1
            chance += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with a band in common whose signatures leave
    a link possible."""
    needed = least_matches()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(-1, HASHES) for c in ("_sign_a", "_sign_b"))
            left = np.flatnonzero((a == b).reshape(-1, HASHES // BAND, BAND).all(axis=2).any(axis=1))
            matches = np.zeros(len(batch), dtype=np.int64)
            for k, least in enumerate(needed):
                span = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (a[left, span] == b[left, span]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.iloc[left][["a", "b"]]

    side = lambda c: signatures.select(F.col("doc_id").alias(c), F.col("signature").alias(f"_sign_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "_sign_a", "_sign_b").mapInPandas(compare, "a bigint, b bigint")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets share enough. Only their sets move."""
    pairs = stored(pairs, "likely-pairs")
    paired = marked(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).where("_maybe")
    side = lambda c: paired.select(F.col("doc_id").alias(c), F.col("n").alias(f"_n_{c}"), F.flatten("fragments").alias(f"_set_{c}"))
    both = F.size(F.array_intersect("_set_a", "_set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
                 .where((100 + PERCENT) * both >= PERCENT * (F.col("_n_a") + F.col("_n_b"))).select("a", "b"))


def between_groups(at_bands: DataFrame, place: DataFrame) -> DataFrame:
    """The ``doc_id`` of documents with a band that another group has too;
    ``place`` has the ``component`` of each."""
    at = at_bands.select("doc_id", "key").join(place, "doc_id")
    mixed = at.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    return at.join(mixed.select("key"), "key").select("doc_id").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``: its set size, the
    smallest id that links lead to, and whether that is its own. Texts without
    words link with nothing. Repeated ids count as one document with equal
    texts. Other columns of ``docs`` play no part."""
    texts = docs.select("doc_id", "text")
    read = stored(signed(texts), "signatures")
    alike = ["n_shingles", "sum_a", "sum_b"]
    firsts = stored(read.where("n_shingles > 0").groupBy(*alike)
                        .agg(F.min("doc_id").alias("doc_id"), F.min_by("signature", "doc_id").alias("signature")), "distinct-sets")
    shared_bands = stored(bands(firsts), "bands")

    # Only texts with a band in common with another are read again.
    banded = stored(shared_bands.select("doc_id").distinct(), "able-to-link")
    able = stored(marked(firsts, banded).where("_maybe").join(banded, "doc_id").select("doc_id", "signature"), "able-signatures")
    rest = marked(texts, banded).where("_maybe").join(banded, "doc_id").dropDuplicates(["doc_id"])
    ranges = range_count(texts)
    shared = meet(sent_shingles(rest, ranges, short=False, width=SHINGLE), shared_shingles, ranges, ("hashes", "common"))
    sets = stored(from_rare(shared, PERCENT), "shared-sets")

    at_bands = shared_bands.join(sets.select("doc_id", "typical"), "doc_id")
    group = grouped(sets, with_hubs(at_bands, at_bands), sides, PERCENT,
                    lambda pairs: confirmed(likely(pairs, able), sets), lambda place: between_groups(shared_bands, place))
    named = (firsts.withColumnRenamed("doc_id", "id").join(group, "id", "left")
                   .select(*alike, F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return read.join(named, alike, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents of a folder."""
    return near_copies(corpus_table(spark, folder, "documents"))
