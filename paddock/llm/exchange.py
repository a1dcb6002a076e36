"""Moving the hashes of all documents to where equal ones meet.

A corpus has as many word runs as words, so one Spark row per run would cost
more than the text itself. Here each task sends one row per hash range, with
the hashes of many documents side by side. The number of ranges follows the
size of the corpus, so a range always fits one task; a document adds a run to
its range once per occurrence, however common the run is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import short_batches

CHARS_AT_ONCE = 3_000_000  # text that a task turns into hashes at a time
CHARS_PER_RANGE = 10_000_000  # corpus text per hash range
BITMAP_BITS = 1 << 23  # one megabyte, whatever the corpus size


def range_count(docs: DataFrame) -> int:
    """How many hash ranges the texts of ``docs`` need."""
    return 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_RANGE


def as_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` in UTF-8 bytes, which tasks split fastest."""
    return short_batches(docs).withColumn("text", F.col("text").cast("binary"))


def text_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches again in parts of about ``CHARS_AT_ONCE`` of text."""
    for batch in batches:
        size = np.cumsum([len(t or "") for t in batch["text"]])
        for _, part in batch.groupby(size // CHARS_AT_ONCE, sort=False):
            yield part


def packed(part: np.ndarray, doc_ids: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per value of ``part``, with the arrays' entries as packed bytes.
    Documents are run-length coded, so ``doc_ids`` must come in runs."""
    order = np.argsort(part, kind="stable")
    part, doc_ids = part[order], doc_ids[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    rows = []
    for a, b in zip(starts, [*starts[1:], len(part)]):
        ids = doc_ids[a:b]
        runs = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        rows.append([int(part[a]), ids[runs].tobytes(), np.diff(runs, append=b - a).astype(np.uint32).tobytes(),
                     *(c[order[a:b]].tobytes() for c in columns.values())])
    return pd.DataFrame(rows, columns=["part", "docs", "runs", *columns])


def by_range(doc_ids: np.ndarray, hashes: np.ndarray, ranges: int, **more: np.ndarray) -> pd.DataFrame:
    """One row per hash range that occurs, with ``hashes`` and further arrays."""
    part = ((hashes >> np.uint64(40)) % np.uint64(ranges)).astype(np.int64)
    return packed(part, doc_ids, {"hashes": hashes, **more})


def unpacked(rows: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), dtype=kind)


def unpacked_docs(rows: pd.DataFrame) -> np.ndarray:
    return np.repeat(unpacked(rows, "docs", np.int64), unpacked(rows, "runs", np.uint32))


def per_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document, with each column's entries as packed bytes."""
    docs = unpacked_docs(rows)
    order = np.argsort(docs, kind="stable")
    starts = np.flatnonzero(np.diff(docs[order], prepend=docs[order[:1]] - 1))
    out = {"doc_id": docs[order][starts]}
    for column in rows.columns[3:]:
        values = unpacked(rows, column, np.uint64)[order]
        out[column] = [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(values)])]
    return pd.DataFrame(out)


def meet(sent: DataFrame, find: Callable[[pd.DataFrame], dict[str, np.ndarray]], parts: int, columns: tuple[str, ...],
         gather: Callable[[pd.DataFrame], pd.DataFrame] = per_document, shape: str | None = None) -> DataFrame:
    """What ``find`` learns in each hash range, brought together by document.

    ``find`` returns ``docs`` and the arrays of 64-bit ``columns`` beside it.
    They travel packed by groups of documents, so the rows stay few, and
    ``gather`` turns each group into one row per document.
    """

    def back(rows: pd.DataFrame) -> pd.DataFrame:
        found = find(rows)
        order = np.argsort(found["docs"], kind="stable")
        docs = found["docs"][order]
        return packed((docs * 0x9E3779B1 >> 7) % parts, docs, {c: found[c][order] for c in columns})

    binary = ", ".join(f"{c} binary" for c in columns)
    return (sent.groupBy("part").applyInPandas(back, f"part bigint, docs binary, runs binary, {binary}")
                .groupBy("part").applyInPandas(gather, shape or f"doc_id bigint, {binary}"))


def marked(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``_maybe``: true for every id in the ``key`` column of
    ``ids`` and for few others.

    The ids become a bitmap of fixed size, one megabyte, which is broadcast. It
    keeps most rows that a join would drop out of the shuffle.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITMAP_BITS))
    bits = (ids.select(slot(F.col(key)).alias("_s")).groupBy(F.bitmap_bucket_number("_s").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_s")).alias("_bits")))
    at = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(slot(F.col(key))))
                .join(F.broadcast(bits), "_bucket", "left")
                .withColumn("_maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
                .drop("_bucket", "_bits"))


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``dropped``; few other texts move."""
    rows = marked(docs, dropped)
    left = rows.where("_maybe").join(dropped.select("doc_id"), "doc_id", "left_anti").select(*rows.columns)
    return rows.where("NOT _maybe").unionByName(left).drop("_maybe")
