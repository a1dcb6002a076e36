"""Mixing sources to target weights.

A token budget flows down a tree of domains, languages and sources. At each
node the children share it by their weights. A child that has too little text
gives its shortage to its siblings, and only what all of them cannot take goes
back to the level above. Each leaf then fills its quota in epochs: every epoch
shuffles the leaf's documents anew by a seeded hash, whole epochs take all of
them, and the last one takes the documents up to the quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table, stored

LEVELS = ("domain", "lang", "source")
# Target weights by level and node; nodes that are not named weigh 1, and a
# weight of 0 leaves a node out.
WEIGHTS = {
    "domain": {"reference": 3.0, "web": 2.0, "forum": 1.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
# Sources of each domain; all others belong to "web".
DOMAINS = {"reference": ("src1", "src2", "src3", "src4", "src5"), "forum": ("src6", "src7", "src8", "src9")}
BUDGET_SHARE = 0.8  # of the tokens there are
MAX_EPOCHS = 2  # how often a document may be used
SEED = 20240501
BUCKETS = 1024  # parts of a leaf's shuffled order that are summed up before rows are looked at
TOKEN = r"[^\x20\x09-\x0D]+"


def domain_of(source: Column, domains: dict[str, tuple[str, ...]] = DOMAINS) -> Column:
    out = F.lit("web")
    for name, sources in domains.items():
        out = F.when(source.isin(*sources), name).otherwise(out)
    return out


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    out = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        out = F.when(F.col(level) == name, float(value)).otherwise(out)
    return out


def share_out(nodes: DataFrame, parents: list[str], level: str, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``nodes`` (one row per child with ``budget`` of its parent and its own
    ``capacity``) with ``budget`` replaced by the child's own.

    Children are filled in order of capacity per weight: each is full if its
    share of what is left at its turn exceeds its capacity, and from the first
    that is not full on, all get the same tokens per weight (the highest rate
    among them, as later turns count that child as full).
    """
    own = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    turn = own.orderBy(F.coalesce(F.try_divide("capacity", "_w"), F.lit(0.0)), level)
    before, after = turn.rowsBetween(Window.unboundedPreceding, -1), turn.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.lit(0.0))
    rate = F.coalesce(F.try_divide(left, F.sum("_w").over(after)), F.lit(0.0))
    return (nodes.withColumn("_w", weight_of(level, weights)).withColumn("_rate", rate)
                 .withColumn("_full", F.col("_rate") * F.col("_w") >= F.col("capacity"))
                 .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_rate"))).over(own))
                 .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("_level") * F.col("_w")))
                 .drop("_w", "_rate", "_full", "_level"))


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]] = WEIGHTS,
                 levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``leaves`` (the level columns and ``capacity``) with each one's ``budget``:
    0 if it or a node above it weighs nothing."""
    shared = None
    for level in levels:
        leaves = leaves.withColumn("capacity", F.when(weight_of(level, weights) > 0, F.col("capacity")).otherwise(0))
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
        if shared is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(shared, path[:-1])
        shared = share_out(nodes, path[:-1], level, weights).select(*path, "budget")
    return leaves.join(shared, list(levels))


def mix(docs: DataFrame, weights: dict[str, dict[str, float]] = WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) that
    the mix takes, with ``epoch`` from 1: one row for each use.

    Tokens are words between white space. A NULL language or source is a node
    of its own, named "". Texts without words cost nothing and come with every
    epoch begun. A leaf overshoots its quota by less than one document, or one
    group of rows with the same id. An ``epoch`` column of ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "epoch"]
    path = F.struct(domain_of(F.col("source")).alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"),
                    F.coalesce("source", F.lit("")).alias("source"))
    sized = stored(docs.select("doc_id", path.alias("_p"), F.regexp_count("text", F.lit(TOKEN)).alias("tokens"))
                       .select("doc_id", "_p.*", F.coalesce("tokens", F.lit(0)).alias("tokens")), "mix-sizes")
    keys = list(LEVELS)
    leaves = sized.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * max_epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    quotas = stored(leaf_budgets(leaves, total * budget_share, weights)
                    .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                                           .otherwise(0).cast("int"))
                    .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
                    .select(*keys, "epochs", "rest"), "mix-quotas")

    # Where the last epoch ends: first which part of the order, then which row.
    turn_in = lambda epochs: F.xxhash64(F.lit(seed), epochs, F.col("doc_id"))
    part_of = lambda turn: F.pmod(F.shiftright(turn, 40), F.lit(BUCKETS))
    turn = turn_in(F.col("epochs"))
    ordered = sized.join(quotas.where(F.col("rest") >= 1), keys).withColumn("_turn", turn).withColumn("_part", part_of(turn))
    upto = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*keys, "_part", "rest").agg(F.sum("tokens").alias("_sum"))
                    .withColumn("_before", F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
                    .where((F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("_sum") >= F.col("rest")))
                    .select(*keys, "_part", "_before"))
    earlier = Window.partitionBy(*keys).orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ordered.join(parts, [*keys, "_part"])
                   .withColumn("_used", F.col("_before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
                   .where(F.col("_used") < F.col("rest"))
                   .groupBy(*keys, "_part").agg(F.max("_turn").alias("_last")).withColumnRenamed("_part", "_last_part"))
    rules = stored(quotas.join(ends, keys, "left").select(F.struct(*keys).alias("_mix_path"), F.struct("epochs", "_last_part", "_last").alias("_mix_rule")),
                   "mix-rules")

    # One small row per leaf decides about each document; texts do not move.
    rule = F.col("_mix_rule")
    turn = turn_in(rule["epochs"])
    partial = (part_of(turn) < rule["_last_part"]) | ((part_of(turn) == rule["_last_part"]) & (turn <= rule["_last"]))
    uses = rule["epochs"] + F.when(partial, 1).otherwise(0)
    return (docs.withColumn("_mix_path", path).join(rules, "_mix_path")
                .withColumn("epoch", F.explode(F.when(uses > 0, F.sequence(F.lit(1), uses)).otherwise(
                    F.array().cast("array<int>"))))
                .select(*columns, "epoch"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents of a folder."""
    return mix(corpus_table(spark, folder, "documents"))
