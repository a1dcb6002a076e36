"""Groups of similar sets, from as few compared pairs as possible.

Documents meet at keys. A key belongs to a pair of size classes: a document has
``up`` keys, where it looks for partners of its own or a larger class, and
``down`` keys, where those of its own or a smaller class look for it. Every
document first meets the most typical ones at its keys. The links found there
make groups, and only pairs across groups are left to compare.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.exchange import marked
from paddock.llm.storage import stored
from paddock.plans.graphs import connected_components

SIZE_STEP = 1.05  # largest set of a size class by its smallest


def size_class(n: int) -> int:
    return int(math.log(n) / math.log(SIZE_STEP) + 1e-9)


def partner_classes(n: int, percent: int) -> Iterator[tuple[bool, bool, int, int]]:
    """For each size class with sets that can share ``percent`` of the union
    with a set of ``n``: whether it is up and whether it is down from the set's
    own, a 64-bit code of the two classes, and how much a pair must share."""
    own, least = size_class(n), -(-n * percent // 100)
    for other in range(size_class(least), size_class(100 * n // percent) + 1):
        size = max(least, int(SIZE_STEP ** other))
        code = (min(own, other) << 10 | max(own, other)) * 0x9E3779B97F4A7C15 % (1 << 64)
        yield other >= own, other <= own, code, -(-percent * (n + size) // (100 + percent))


def groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component``: the smallest document that links lead to."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return connected_components(sets.select(F.col("doc_id").alias("id")), both)


def with_hubs(up: DataFrame, down: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each document and the most typical ones it meets."""
    hubs = down.groupBy("key").agg(F.max_by("doc_id", F.struct("typical", "doc_id")).alias("_hub"))
    return (up.join(hubs, "key").where(F.col("doc_id") != F.col("_hub"))
              .select(F.least("doc_id", "_hub").alias("a"), F.greatest("doc_id", "_hub").alias("b")).distinct())


def across(up: DataFrame, down: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that meet at a key and are not in one group yet.

    ``up`` and ``down`` have ``key, doc_id, n, typical, component`` and ``left``:
    how many shingles the set can at most share with one it meets there. Pairs that fall
    short of ``percent`` of their union by that are left out.

    At each key, the group of the most typical document is the main one. Its
    documents meet only those of other groups, so they never meet each other.
    """
    span = [F.min("component").alias("_low"), F.max("component").alias("_high")]
    mixed = (down.groupBy("key").agg(F.max_by("component", F.struct("typical", "doc_id")).alias("_main"), *span)
                 .join(up.groupBy("key").agg(F.min("component").alias("_low_up"), F.max("component").alias("_high_up")), "key")
                 .where(F.least("_low", "_low_up") < F.greatest("_high", "_high_up")).select("key", "_main"))
    mixed = stored(mixed, "mixed-keys")
    in_main = F.col("component") == F.col("_main")
    meets = F.when(in_main, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    side = lambda df, s, tag: marked(df, mixed, "key").where("_maybe").join(mixed, "key").select(
        "key", tag.alias("_from_main"), *(F.col(c).alias(f"_{c}_{s}") for c in ("doc_id", "component", "n", "left")))
    a, b = side(up, "a", in_main), side(down, "b", F.explode(meets))
    enough = (100 + percent) * F.least("_left_a", "_left_b") >= percent * (F.col("_n_a") + F.col("_n_b"))
    return (a.join(b, ["key", "_from_main"]).where((F.col("_component_a") != F.col("_component_b")) & enough)
             .select(F.least("_doc_id_a", "_doc_id_b").alias("a"), F.greatest("_doc_id_a", "_doc_id_b").alias("b")).distinct())


def grouped(sets: DataFrame, first: DataFrame, sides: Callable[[DataFrame], tuple[DataFrame, DataFrame]], percent: int,
            linked: Callable[[DataFrame], DataFrame], near_others: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``id, component`` of the documents in ``sets``, over all their links: those
    among the pairs ``first``, and then those across the groups these make.
    ``sides`` gives the up and down keys of documents, and ``linked`` those of
    the pairs it is given that are similar enough. ``near_others`` may name the
    documents (``doc_id``) that can still link outside their group, given all
    ``doc_id, component``; the keys of others then stay where they are."""
    near = stored(linked(first), "links")
    place = stored(groups(sets, near).withColumnRenamed("id", "doc_id"), "first-groups")
    open_sets = marked(sets, near_others(place)).where("_maybe").drop("_maybe") if near_others else sets
    placed = stored(open_sets.drop("fragments").join(place, "doc_id"), "grouped-sets")
    rest = stored(linked(across(*sides(placed), percent)), "links-across")
    return groups(sets, near.unionByName(rest))
