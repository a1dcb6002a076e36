"""What each filter of a cleaning chain removes, in every order of the chain.

A document is removed by the first filter it fails, so the figures of a filter
depend on those before it. All of them follow from one number per coalition
(set of filters): how many documents fail at least one of them. With n filters
there are 2^n coalitions, whatever the corpus size, so the corpus is read once
and counted by the set of filters that each document fails.

- A step's removals are the difference of two coalitions, with the filter and
  without it.
- A filter's fair share (Shapley value) comes from the potential of the removal
  game (Hart and Mas-Colell): the potential of a coalition is its removals plus
  the potentials of all coalitions with one filter less, divided by its size. The
  share is the potential of all filters less that of all but this one.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table, stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPER_PERCENT = 2
SYMBOLS = r"[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A too short, B repeats its words,
    C mostly capitals, D holds markup signs."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_UPPER_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def bits(failures: dict[str, Column]) -> Column:
    """The failed filters as one number, a bit for each in order."""
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0)).cast("int")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed`` of each row of ``docs``:
    the bits of the text filters, and of E, which a text fails that a smaller
    id has too. A NULL text counts as empty, a NULL source as ""."""
    text = F.coalesce("text", F.lit(""))
    read = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                              bits(text_failures(text)).alias("failed")), "failed-filters")
    firsts = read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << len(text_failures(text))).otherwise(0)
    return read.join(firsts, "digest", "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def interactions(failed: DataFrame, names: str, counts: dict[str, Column]) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter does.

    ``failed`` has ``part`` and ``failed``, whose bit k stands for the k-th
    letter of ``names``. ``counts`` maps names to conditions: how many of the
    documents a step removes fulfil each. Returns ``part, filter_order, step``,
    ``kept``, ``removed``, ``redundant`` (failed, but removed earlier),
    ``unique_fails`` (failed this filter only), the ``counts``, and
    ``shapley``: the filter's removals summed over all orders. Zeros are
    included; an empty table gives no rows.
    """
    n, everything = len(names), (1 << len(names)) - 1
    sums = {"_all": F.lit(1), **{c: F.when(fulfilled, 1).otherwise(0) for c, fulfilled in counts.items()}}
    profile = failed.groupBy("part", "failed").agg(*(F.sum(v).alias(c) for c, v in sums.items()))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = (profile.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everything))))
                      .groupBy("part", "coalition")
                      .agg(F.sum("_all").alias("_total"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in sums)))
    # One row per part, with the removals of coalition k at place k.
    games = (removed.groupBy("part").agg(F.first("_total").alias("_total"), F.sort_array(F.collect_list(F.struct("coalition", *sums))).alias("_v"))
                    .select("part", "_total", *(F.col("_v")[c].alias(c) for c in sums)))

    # Potentials in whole numbers: their denominators divide the factor.
    factor = math.lcm(*range(1, n + 1))
    without = lambda done, s: sum((F.when(s.bitwiseAND(F.lit(1 << k)) != 0, F.get(done, s - (1 << k))).otherwise(0) for k in range(n)), F.lit(0))
    potential = F.aggregate(
        F.sequence(F.lit(1), F.lit(everything)), F.array(F.lit(0).cast("bigint")),
        lambda done, s: F.concat(done, F.array(F.floor((factor * F.get(F.col("_all"), s) + without(done, s)) / F.bit_count(s)).cast("bigint"))))
    games = games.withColumn("_potential", potential)

    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(names))))
    steps = games.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    coalition = lambda letters: sum((F.when(letters.contains(c), 1 << k).otherwise(0) for k, c in enumerate(names)), F.lit(0))
    steps = steps.withColumn("_own", coalition(F.substring("filter_order", F.col("step"), F.lit(1)))).withColumn(
        "_upto", coalition(F.substring("filter_order", F.lit(1), F.col("step"))))
    at = lambda c, s: F.get(F.col(c), s)
    gain = lambda c: at(c, F.col("_upto")) - at(c, F.col("_upto") - F.col("_own"))
    rest = everything - F.col("_own")
    return steps.select(
        "part", "filter_order", "step", (F.col("_total") - at("_all", F.col("_upto"))).alias("kept"), gain("_all").alias("removed"),
        (at("_all", F.col("_own")) - gain("_all")).alias("redundant"),
        (at("_all", F.lit(everything)) - at("_all", rest)).alias("unique_fails"), *(gain(c).alias(c) for c in counts),
        ((at("_potential", F.lit(everything)) - at("_potential", rest)) * (math.factorial(n) // factor)).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five filters over ``docs``, by source, with the
    good and the toxic documents that each step loses. ``labels`` has
    ``doc_id, quality, toxic``; where an id has several rows, any 1 counts."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return interactions(failed_filters(docs).join(marks, "doc_id", "left"), "ABCDE",
                        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return audit(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
