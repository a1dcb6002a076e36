"""Near duplicates: an exact Jaccard join on word shingles, and its groups.

The order of all shingles is cut into fragments, so every shingle is counted
beside its equals and no document is ever needed whole in one place:

1. Per fragment, count how many of a document's shingles some other document
   has too, and sum the counts per document. Most documents fall short of the
   share that any link needs and are done.
2. The others sort their shingles from rare to common. Two linked documents
   must share one near the start, so those few make the candidate pairs. How
   near depends on both sizes: the closer they are, the more must be shared.
   Documents therefore look for partners of each size class apart, and those
   with too many shingles of their own for a class find none there.
3. Per fragment, count the overlap of each candidate pair, and sum per pair.

Documents with equal shingle sets count as one. Links are only needed between
different groups: every document first meets the most typical ones it shares a
rare shingle with, and then pairs inside a group are skipped, so a large group
of near copies costs little more than its size. No link between groups is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exchange import as_bytes, by_range, marked, meet, range_count, text_slices, unpacked, unpacked_docs
from paddock.llm.hashing import WordHashes, run_hashes
from paddock.llm.links import grouped, partner_classes, with_hubs
from paddock.llm.storage import corpus_table, stored

SHINGLE = 5
PERCENT = 75  # of the union that two linked documents share at least
FRAGMENTS = 8  # parts in which the overlap of a pair is counted


def shingles(text: bytes | None, known: WordHashes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes; a text of fewer words is one shingle."""
    words = known.of((text or b"").lower().split())
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


def least_overlap(n: np.ndarray | int) -> np.ndarray | int:
    """How many of ``n`` shingles any linked document must share."""
    return -(-n * PERCENT // 100)


def search_keys(n: int, shared: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Two arrays of keys for a set of ``n`` shingles: where it looks for
    partners of its own or a larger size class, and where those of its own or a
    smaller one look for it. Of two sets that link, the second keys of one hold
    a first key of the other. After each array comes how many shared shingles
    are left from each key on. ``shared`` has the shingles that other sets have
    too, the rarest first.

    Sets of sizes n and m link if they share percent / (100 + percent) of n + m,
    so one of them is among the first n + 1 less that number. Shingles that
    nobody shares come first and find no partner.
    """
    up, down = [shared[:0]], [shared[:0]]
    left = np.arange(len(shared), 0, -1)
    up_left, down_left = [left[:0]], [left[:0]]
    for is_up, is_down, code, least in partner_classes(n, percent):
        first = len(shared) + 1 - least
        if first > 0:
            keys = (shared[:first] ^ np.uint64(code)) * np.uint64(0xD6E8FEB86659FD93)
            if is_up:
                up.append(keys)
                up_left.append(left[:first])
            if is_down:
                down.append(keys)
                down_left.append(left[:first])
    return tuple(np.concatenate(x) for x in (up, up_left, down, down_left))


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and two checksums that tell sets apart."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                own = shingles(text, known)
                mixed = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                rows.append((doc_id, len(own), own.sum(dtype=np.uint64).astype(np.int64),
                             (mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b"])

    return as_bytes(docs.select("doc_id", "text")).mapInPandas(
        measure, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint")


def sent_shingles(docs: DataFrame, ranges: int, short: bool, width: int = SHINGLE) -> DataFrame:
    """All shingles by hash range; ``short`` sends half of each hash, which
    overstates what is shared by a little."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(batches):
            sets = [shingles(t, known, width) for t in part["text"]]
            if sum(map(len, sets)):
                sent = by_range(np.repeat(part["doc_id"].to_numpy(np.int64), [*map(len, sets)]), np.concatenate(sets), ranges)
                if short:
                    sent["hashes"] = [np.frombuffer(h, np.uint64).astype(np.uint32).tobytes() for h in sent["hashes"]]
                yield sent

    return as_bytes(docs.select("doc_id", "text")).mapInPandas(
        send, "part int, docs binary, runs binary, hashes binary")


def spread(hashes: np.ndarray) -> np.ndarray:
    """How often each hash occurs, in place."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(starts, append=len(hashes))
    out = np.empty(len(hashes), dtype=np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def shared_counts(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Of one hash range, how many shingles of each document others have."""
    shared = spread(unpacked(rows, "hashes", np.uint32)) > 1
    ids, counts = np.unique(unpacked_docs(rows)[shared], return_counts=True)
    return {"docs": ids, "shared": counts.astype(np.int64)}


def summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of all ranges per document."""
    counted = pd.DataFrame({"doc_id": unpacked_docs(rows), "shared": unpacked(rows, "shared", np.int64)})
    return counted.groupby("doc_id", as_index=False)["shared"].sum()


def shared_shingles(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Of one hash range, each document's shingles and how common they are. Of
    those that nobody shares only the number counts, so they go as zeros, which
    take next to no room on the way."""
    hashes, docs = unpacked(rows, "hashes", np.uint64), unpacked_docs(rows)
    common = spread(hashes)
    return {"docs": docs, "hashes": np.where(common > 1, hashes, np.uint64(0)), "common": common}


def from_rare(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n, typical, fragments`` and the search keys of each document
    that can still link. ``typical`` is how many documents have each of its
    shingles on average, and ``fragments`` has its shared shingles. ``rows`` has
    what ``shared_shingles`` found, by document."""

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, hashes, common in zip(*(batch[c] for c in ("doc_id", "hashes", "common"))):
                hashes, common = np.frombuffer(hashes, np.uint64), np.frombuffer(common, np.int64)
                n = len(hashes)
                hashes, common = hashes[common > 1], common[common > 1]
                up, up_left, down, down_left = search_keys(n, hashes[np.lexsort((hashes, common))], percent)
                if len(up) or len(down):
                    pieces = hashes % np.uint64(FRAGMENTS)
                    out.append((doc_id, n, common.sum() / n, up.view(np.int64), up_left, down.view(np.int64), down_left,
                                [hashes[pieces == k].view(np.int64) for k in range(FRAGMENTS)]))
            yield pd.DataFrame(out, columns=["doc_id", "n", "typical", "up", "up_left", "down", "down_left", "fragments"])

    return rows.mapInPandas(order, "doc_id bigint, n bigint, typical double, up array<bigint>, up_left array<bigint>, "
                                   "down array<bigint>, down_left array<bigint>, fragments array<array<bigint>>")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents that are similar enough."""
    pieces = sets.select("doc_id", "n", F.posexplode("fragments").alias("fragment", "own"))
    left = pieces.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("own").alias("own_a"))
    right = pieces.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("own").alias("own_b"))
    overlap = F.size(F.array_intersect("own_a", "own_b"))
    counted = (pairs.join(left, "a").join(right, ["b", "fragment"])
                    .groupBy("a", "b", "n_a", "n_b").agg(F.sum(overlap).alias("both")))
    return counted.where(100 * F.col("both") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def sides(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The up and the down keys of all documents in ``sets``, one per row."""
    known = [c for c in ("doc_id", "n", "typical", "component") if c in sets.columns]
    up, down = (sets.select(*known, F.inline(F.arrays_zip(F.col(side).alias("key"), F.col(f"{side}_left").alias("left"))))
                for side in ("up", "down"))
    return up, down


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``: its set size and the
    smallest id that links lead to. Texts without words link with nothing.
    Repeated ids count as one document with equal texts."""
    texts = docs.select("doc_id", "text")
    sizes = stored(set_sizes(texts), "set-sizes")
    ranges = range_count(texts)
    alike = ["n_shingles", "sum_a", "sum_b"]
    firsts = sizes.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"))
    counts = meet(sent_shingles(texts, ranges, short=True), shared_counts, ranges, ("shared",), summed,
                  "doc_id bigint, shared bigint")
    able = stored(firsts.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("n")).join(counts, "doc_id")
                        .where(100 * F.col("shared") >= PERCENT * F.col("n")).select("doc_id", "n"), "able-to-link")
    rest = marked(texts, able).where("_maybe").join(able, "doc_id").dropDuplicates(["doc_id"])
    shared = meet(sent_shingles(rest, ranges, short=False), shared_shingles, ranges, ("hashes", "common"))
    sets = stored(from_rare(shared), "shared-sets")
    group = grouped(sets, with_hubs(*sides(sets)), sides, PERCENT, lambda pairs: linked(pairs, sets)).select(F.col("id").alias("first"), "component")
    named = firsts.join(group, "first", "left").select(*alike, F.coalesce("component", "first").alias("component"))
    return (sizes.join(named, alike, "left")
                 .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of a folder."""
    return similar_groups(corpus_table(spark, folder, "documents"))
