"""Removing passages that an earlier document already holds.

A passage counts as repeated when ``WINDOW`` consecutive words of it also occur
in a document with a smaller id. The search has two steps:

1. Anchors. Every document is cut into non-overlapping blocks of ``BLOCK``
   words, which form the index. Every rolling run of ``BLOCK`` words of every
   document probes it. A repeated window always holds a whole block of either
   document, so nothing is missed, and most text has no hit and drops out.
2. Extension. Around the hits, each full window is compared exactly, which
   extends the hits to the whole repeated passage and no further.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exchange import as_bytes, by_range, marked, meet, range_count, text_slices, unpacked, unpacked_docs
from paddock.llm.hashing import WordHashes, run_hashes
from paddock.llm.storage import corpus_table, stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
WINDOW = 13
BLOCK = (WINDOW + 1) // 2  # the longest block that every window must contain


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def probes(docs: DataFrame, ranges: int) -> DataFrame:
    """Every rolling run of ``BLOCK`` words by hash range, with a mark on the
    non-overlapping ones that form the index."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(batches):
            runs = [run_hashes(known.of(words_of(t)), BLOCK) for t in part["text"]]
            sizes = [len(r) for r in runs]
            if sum(sizes):
                hashes = np.concatenate(runs)
                block = np.concatenate([np.arange(n) % BLOCK == 0 for n in sizes])
                sent = by_range(np.repeat(part["doc_id"].to_numpy(np.int64), sizes), hashes, ranges, block=block)
                # The range and half of the hash tell runs apart well enough here.
                sent["hashes"] = [np.frombuffer(h, np.uint64).astype(np.uint32).tobytes() for h in sent["hashes"]]
                sent["block"] = [np.packbits(np.frombuffer(b, bool)).tobytes() for b in sent["block"]]
                yield sent

    return as_bytes(docs.select("doc_id", "text")).mapInPandas(
        send, "part int, docs binary, runs binary, hashes binary, block binary")


def anchor_hits(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Of one hash range, each document's runs that are a block of some
    document and occur in another one."""
    hashes, docs = unpacked(rows, "hashes", np.uint32), unpacked_docs(rows)
    sizes = [len(h) // 4 for h in rows["hashes"]]
    block = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(rows["block"], sizes)])
    order = np.argsort(hashes, kind="stable")
    hashes, docs, block = hashes[order], docs[order], block[order]
    starts = np.flatnonzero(np.diff(hashes.astype(np.int64), prepend=-1))
    shared = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    hit = np.repeat(shared & (np.maximum.reduceat(block, starts) > 0), np.diff(starts, append=len(hashes)))
    return {"docs": docs[hit], "hits": hashes[hit].astype(np.uint64)}


def windows_near_hits(docs: DataFrame, ranges: int) -> DataFrame:
    """Full windows that hold a hit, by hash range. ``docs`` has ``hits``, the
    document's hit runs as packed bytes."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for part in text_slices(batches):
            ids, found = [], []
            for doc_id, text, hits in zip(part["doc_id"], part["text"], part["hits"]):
                words = known.of(words_of(text))
                hit = np.isin(run_hashes(words, BLOCK).astype(np.uint32), np.frombuffer(hits, np.uint64).astype(np.uint32))
                before = np.concatenate([[0], np.cumsum(hit)])
                windows = run_hashes(words, WINDOW)
                inside = WINDOW - BLOCK + 1  # runs within a window
                near = np.unique(windows[before[inside:inside + len(windows)] > before[:len(windows)]])
                ids.append(np.full(len(near), doc_id, dtype=np.int64))
                found.append(near)
            if sum(map(len, found)):
                yield by_range(np.concatenate(ids), np.concatenate(found), ranges)

    return as_bytes(docs).mapInPandas(send, "part int, docs binary, runs binary, hashes binary")


def later_windows(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Of one hash range, each document's windows that a smaller id holds too."""
    hashes, docs = unpacked(rows, "hashes", np.uint64), unpacked_docs(rows)
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    later = docs > np.repeat(np.minimum.reduceat(docs, starts), np.diff(starts, append=len(hashes)))
    return {"docs": docs[later], "hits": hashes[later]}


def repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with
    ``_repeat_hits``: the packed hashes of its windows that a smaller id holds
    too, or NULL.

    Repeated rows share an id and so never count against each other."""
    ranges = range_count(docs)
    hits = stored(meet(probes(docs, ranges), anchor_hits, ranges, ("hits",)), "anchor-hits")
    touched = marked(docs.select("doc_id", "text"), hits).where("_maybe").join(hits, "doc_id")
    later = stored(meet(windows_near_hits(touched, ranges), later_windows, ranges, ("hits",)), "repeats")
    # Only texts with a repeat, and a few more, are shuffled to meet it.
    later = later.withColumnRenamed("hits", "_repeat_hits")
    rows = marked(docs, later)
    clean = rows.where("NOT _maybe").withColumn("_repeat_hits", F.lit(None).cast("binary"))
    return clean.unionByName(rows.where("_maybe").join(later, "doc_id", "left")).drop("_maybe")


def kept_words(words: list[bytes], hits: bytes | None, known: WordHashes) -> np.ndarray:
    """Which words no repeated window covers."""
    if hits is None or len(words) < WINDOW:
        return np.ones(len(words), dtype=bool)
    hit = np.isin(run_hashes(known.of(words), WINDOW), np.frombuffer(hits, np.uint64))
    before = np.concatenate([np.zeros(WINDOW, int), np.cumsum(hit), np.full(WINDOW - 1, hit.sum())])
    return before[WINDOW:][:len(words)] == before[:len(words)]


def without_words(text: bytes, keep: np.ndarray) -> bytes:
    """``text`` without the words not kept and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)]
    return text[:starts[0]] + b"".join(text[a:b] for a, b, k in zip(starts, [*starts[1:], len(text)], keep) if k)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated words cut out of ``text`` and two more columns,
    ``n_words`` (before) and ``n_removed``; columns of these names are replaced.
    All other columns and the layout of what is kept stay. A NULL text becomes
    an empty one."""

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts, hits in batches:
            rows = []
            for text, own in zip(texts, hits):
                whole = (text or "").encode("utf-8", "surrogatepass")
                words = words_of(whole)
                keep = kept_words(words, own, known)
                if not keep.all():
                    text = without_words(whole, keep).decode("utf-8", "surrogatepass")
                rows.append((text or "", len(words), int((~keep).sum())))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    done = repeated_words(docs).withColumn("_cut", cut("text", "_repeat_hits")).drop("_repeat_hits")
    return done.withColumns({c: F.col(f"_cut.{c}") for c in ("text", "n_words", "n_removed")}).drop("_cut")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the checksum of what is left of it."""
    done = without_repeats(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_join(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), " ")
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
