"""Best-fit packing of tokenised documents into fixed-length sequences.

Whole documents go into as few sequences as possible; only a document longer
than a sequence is cut. The plan needs nothing but how many pieces have each
length, at most ``capacity`` numbers whatever the corpus size:

- Pieces above a third of the capacity are matched first: at most two fit one
  sequence, and each, longest first, takes the longest partner that fits.
- Shorter pieces then fill the smallest remaining gap that holds them.

The plan says where the r-th piece of each length goes. Spark numbers the
pieces of a length in blocks, so no length, however common, meets in one task.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table, short_batches, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 20_000  # pieces numbered together in one task
TEXTS_AT_ONCE = 64

# How a byte-level BPE text is split before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def load_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """An encoder for a file of base64 tokens and their ranks. The tokenizer's
    full description lies beside it, with the ending ``.json``. Its own library
    is slower, but encodes the few texts whose runs of white space are too long
    for the splitting pattern."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    slower: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            if not slower:
                slower.append(Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json"))
            return slower[0].encode(text, add_special_tokens=False).ids

    return encode


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; all but the first are full."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut into pieces.

    ``ids`` holds little-endian unsigned 32-bit ids. A NULL text counts as
    empty and gives one piece with the end id alone.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = np.array([*encoder(text or ""), end_id], dtype="<u4")
                    rows += [(doc_id, k, a, n, ids[a:a + n].tobytes())
                             for k, (a, n) in enumerate(cut(len(ids), capacity))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return short_batches(docs).select("doc_id", "text").mapInPandas(encode, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs: pieces ``rank`` to
    ``rank + run - 1`` of ``length`` lie at ``offset`` of the sequences from
    ``sequence_id`` on, one in each."""
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    order: list[int] = []  # the gaps in use, ascending
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def place(length: int, first: int, run: int, offset: int) -> None:
        runs.append((length, placed[length], run, first, offset))
        placed[length] += run
        left[length] -= run

    def leave(gap: int, first: int, run: int) -> None:
        if run and gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, run))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, min(capacity - length, length) + 1) - 1
            while at >= 0 and left[large[at]] <= (large[at] == length and left[length] == 1):
                at -= 1
            if at < 0:
                run = left[length]
                place(length, opened, run, 0)
                leave(capacity - length, opened, run)
            else:
                partner = large[at]
                run = left[length] // 2 if partner == length else min(left[length], left[partner])
                place(length, opened, run, 0)
                place(partner, opened, run, length)
                leave(capacity - length - partner, opened, run)
            opened += run

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, free = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first = capacity, opened
                free = -(-left[length] // (capacity // length))
                opened += free
            # Each sequence takes as many as fit before the next one is begun.
            each = min(gap // length, left[length])
            full = min(free, left[length] // each)
            for k in range(each):
                place(length, first, full, capacity - gap + k * length)
            leave(gap - each * length, first, full)
            leave(gap, first + full, free - full)
    return pd.DataFrame(runs, columns=["length", "rank", "run", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (both long) added.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read more than once, so pass a stored table. Repeated rows are
    packed once each. An empty table gives an empty result.
    """
    keep = pieces.columns
    total = pieces.count()
    blocks = -(-total // BLOCK_PIECES) or 1
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    per_block = dealt.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_block.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = packing_plan(counts, capacity).sort_values(["length", "rank"])
    keys = (plan["length"].to_numpy(np.int64) << 48) + plan["rank"].to_numpy(np.int64)
    ranks, sequences, offsets = (plan[c].to_numpy(np.int64) for c in ("rank", "sequence_id", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def position(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "piece")) - 1
    return (dealt.withColumn("_within", within).join(bases, ["length", "_block"])
                 .withColumn("_at", position(F.col("length"), F.col("_within") + F.col("_base")))
                 .select(*keep, "_at.sequence_id", "_at.offset"))


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids``
    (little-endian unsigned 32-bit) in order. ``packed`` must carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
                  .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                          F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)").alias("ids")))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """A packing manifest of ``docs`` (``doc_id``, ``text``): per piece its
    place in the document, a checksum of its ids, and its place in a sequence."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                       "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 2,048 tokens, with
    the tokenizer file of the folder that TOKENIZER_DIR names."""
    return pack_documents(corpus_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
