"""Document fingerprints from the words around common words.

Common words such as "the" or "und" are spread over running text but rare in
menus and boilerplate. Each one is an anchor, and the two content words after
it form a chain. Texts with few common words need more than that, so every text
also keeps a fixed share of its other word pairs, chosen by their hashes. The
set of all these chains is the fingerprint: an edit changes only the chains next
to it, however many anchors the text has. Two fingerprints compare by Jaccard similarity,
which needs no look at the chains where the sets' sizes alone rule it out.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table, stored

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the", "a", "an", "and", "of", "to", "in", "is", "it", "was", "for", "on", "are", "as", "with", "that", "this",
    "be", "at", "by", "from", "or", "have", "not", "but", "they", "you", "which",
    "der", "die", "das", "und", "ist", "ein", "eine", "nicht", "mit", "von", "zu", "im", "den", "dem", "auf", "für",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "sur", "avec",
    "el", "los", "las", "en", "y", "una", "por", "con", "para", "del", "se", "lo", "no",
)
PAIR_SHARE = 8  # one in so many pairs of content words counts without an anchor
LEAST_PAIRS = 12  # and so many pairs with the smallest hashes, for short texts
LIKE_FLOOR = 0.05  # sets whose sizes allow less than this are not compared
BLOCK_DOCS = 2_000  # documents that look for their neighbour in one task


def chains(text: Column, anchors: tuple[str, ...] = ANCHORS) -> Column:
    """Sorted numbers of the distinct chains of a text.

    One rule holds for every text, so near copies choose nearly the same
    chains. A text with fewer than two content words takes its own checksum,
    so no set is empty.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "), F.lit("  "))
    # Each common word becomes a mark in front of the next content word.
    marked = F.regexp_replace(plain, f"(?<= )(?:{'|'.join(anchors)}) ", "\u0001")
    pairs = F.regexp_extract_all(marked, F.lit("(?<= )(?=([^ ]+ [^ ]+))"), F.lit(1))
    number = lambda c: F.crc32(F.translate(c, "\u0001", "").cast("binary"))
    # A lambda over an array of one value computes this value only once.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    chosen = lambda n: F.concat(F.filter(n, lambda x: x % PAIR_SHARE == 0), F.slice(F.sort_array(F.array_distinct(n)), 1, LEAST_PAIRS))
    found = once(pairs, lambda p: F.concat(F.transform(F.filter(p, lambda c: c.startswith("\u0001")), number),
                                           once(F.transform(p, number), chosen)))
    return once(F.sort_array(F.array_distinct(found)),
                lambda n: F.when(F.size(n) > 0, n).otherwise(F.array(F.crc32(text.cast("binary")))))


def fingerprint(numbers: Column) -> Column:
    """The set as text: its sorted numbers in hexadecimal."""
    return F.array_join(F.transform(numbers, F.hex), " ")


def likeness(a: Column, b: Column, floor: float = LIKE_FLOOR) -> Column:
    """Jaccard similarity of two chain sets; 0 where their sizes already keep
    it below ``floor``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < floor * large, 0.0).otherwise(shared / (small + large - shared))


def with_next(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> tuple[DataFrame, Window]:
    """``doc_id``, ``text`` and ``_copy``, dealt into blocks of neighbouring
    ids, and a window in which the row before is the document with the next
    smaller id, or for the smallest the largest.

    Each block also gets a copy of the document that follows its smallest one;
    rows with ``_copy`` only serve as neighbours. Texts move once.
    """
    # Cuts at quantiles keep blocks even, however the ids are spread.
    blocks = max(2, -(-docs.count() // block_docs))
    cuts = docs.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) or [0.0]
    cutter = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="doc_id", outputCol="_block")
    dealt = cutter.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # One small row per block: which block's largest document comes next.
    tops = dealt.groupBy("_block").agg(F.max("doc_id").alias("_top"))
    first = tops.agg(F.min("_block")).first()[0]
    after = F.lead("_block").over(Window.orderBy("_block"))
    served = stored(tops.select(F.col("_top").alias("doc_id"), F.coalesce(after, F.lit(first)).alias("_block")), "tops")
    copies = dealt.drop("_block").join(served, "doc_id").withColumn("_copy", F.lit(True))
    rows = dealt.withColumn("_copy", F.lit(False)).unionByName(copies)
    return rows, Window.partitionBy("_block").orderBy(F.desc("_copy"), "doc_id", "text")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose
    last third is replaced by the start of the next document."""
    rows, order = with_next(corpus_table(spark, folder, "documents"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), third))
    made = (rows.withColumn("_next", F.lag("text").over(order)).withColumn("_edited", edited)
                .withColumn("_own", chains(F.col("text"))).withColumn("_changed", chains(F.col("_edited")))
                .withColumn("_following", F.lag("_own").over(order)).where(~F.col("_copy")))
    return made.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("_own")).alias("fingerprint"),
                       fingerprint(F.col("_changed")).alias("edited_fingerprint"),
                       likeness(F.col("_own"), F.col("_changed")).alias("near_edited"),
                       likeness(F.col("_own"), F.col("_following")).alias("near_next"))
