"""Graph jobs over race results: teammate components and driver PageRank.

Both iterate DataFrame steps until a fixed point. Each iteration's small
per-driver result is written to the shared scratch folder, which cuts the
lineage so plans stay small and a lost executor recomputes at most one
iteration. Spark then knows its size and broadcasts it while it is small.
Neither job builds all pairs of entrants of a race or team: components link
each team-race group as a star around its smallest driver, and PageRank
spreads each driver's vote over the drivers ahead with a running sum per race.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import stored

DAMPING = 0.85


def teammate_links(results: DataFrame) -> DataFrame:
    """Undirected links between drivers who drove for one constructor in one
    race, as stars: every driver of a (race, constructor) group is linked to
    the group's smallest driver id. Stars keep the same components as all
    pairs with one link per entry."""
    entries = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
                      .select("race_id", "constructor_id", "driver_id").distinct())
    hub = F.min("driver_id").over(Window.partitionBy("race_id", "constructor_id"))
    star = entries.select(F.col("driver_id").alias("src"), hub.alias("dst")).where(F.col("src") != F.col("dst"))
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation
    with pointer jumping (a node also takes its label's label), which halves
    path lengths each round. Labels only ever fall, so the rounds end, and they
    go on until no label changes.

    ``nodes`` has ``id``; ``links`` has ``src`` and ``dst`` in both
    directions. Returns ``id, component``.
    """
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    labels = stored(nodes.select("id", F.col("id").alias("label")).distinct(), "labels")
    while True:
        from_links = (links.join(labels.withColumnRenamed("id", "dst"), "dst")
                           .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("_nbr")))
        step = stored(labels.join(from_links, "id", "left")
                            .select("id", F.least("label", F.coalesce("_nbr", "label")).alias("label"),
                                    F.col("label").alias("_old")), "labels")
        if step.where(F.col("label") != F.col("_old")).isEmpty():
            links.unpersist()
            return step.select("id", F.col("label").alias("component"))
        # Most nodes soon share few labels, so only labels that still fall are
        # looked up, each once.
        falling = (step.select("label").distinct()
                       .join(step.select(F.col("id").alias("label"), F.col("label").alias("_next")), "label")
                       .where(F.col("_next") < F.col("label")))
        labels = stored(step.join(stored(falling, "falling-labels"), "label", "left")
                            .select("id", F.coalesce("_next", "label").alias("label")), "labels")


def teammate_components(results: DataFrame) -> DataFrame:
    """Per driver: the smallest driver id of its teammate component and the
    component's size; a driver with no teammate is alone."""
    results = stored(results.select("race_id", "constructor_id", "driver_id"), "entries")
    nodes = results.where(F.col("driver_id").isNotNull()).select(F.col("driver_id").alias("id"))
    comp = connected_components(nodes, teammate_links(results))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
                .select(F.col("id").alias("driver_id"), F.col("component").alias("component_id"),
                        "component_size"))


def driver_pagerank(race_results: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10,
                    check_every: int = 10) -> DataFrame:
    """PageRank of drivers where each finish behind another driver is a vote
    of weight one for that driver.

    A row u of race R votes for every row v of R with a smaller position.
    u's out-weight is the number of such v over all races; in an iteration
    u passes score(u) / out-weight(u) to each driver ahead, which for v in R
    is a running sum over the rows behind v, ordered by position. Drivers
    with no out-weight spread their score evenly. Iterations go on until the
    summed change of scores, looked at every ``check_every`` iterations, is
    below ``tolerance``; it shrinks by ``damping`` each time, so they end.
    """
    race_results = stored(race_results.select("race_id", "driver_id", "position"), "finishes")
    nodes = stored(race_results.select("driver_id").distinct(), "drivers")
    n = max(1, nodes.count())
    placed = race_results.where(F.col("position").isNotNull())
    ahead = Window.partitionBy("race_id").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    out_weight = (placed.withColumn("_ahead", F.count(F.lit(1)).over(ahead))
                        .groupBy("driver_id").agg(F.sum("_ahead").alias("out_weight")))
    # Race rows are kept hash-partitioned by race and sorted by position
    # (persisted, so the partitioning is known to the planner): where Spark
    # broadcasts the scores, the running sum per race needs no shuffle. Rows of
    # drivers who never finished behind anyone pass nothing on, but receive.
    # Lost cached blocks are recomputed from the race results.
    rows = (placed.join(out_weight, "driver_id")
                  .repartition("race_id").sortWithinPartitions("race_id", "position")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    rows.count()
    sinks = nodes.join(out_weight.where(F.col("out_weight") > 0), "driver_id", "left_anti")
    sinks = stored(sinks, "unbeaten-drivers")
    behind = Window.partitionBy("race_id").orderBy("position").rangeBetween(1, Window.unboundedFollowing)
    scores = stored(nodes.withColumn("score", F.lit(1.0 / n)), "scores")
    change, i = tolerance, 0
    while change >= tolerance:
        i += 1
        dangling = scores.join(sinks, "driver_id", "left_semi").agg(
            F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        share = F.when(F.col("out_weight") > 0, F.col("score") / F.col("out_weight")).otherwise(0.0)
        passed = rows.join(scores, "driver_id").withColumn("_pass", share)
        votes = passed.select("driver_id", F.coalesce(F.sum("_pass").over(behind), F.lit(0.0)).alias("_in"))
        # Every node appears once with no votes, so one aggregation covers
        # nodes that receive none.
        inflow = (votes.unionByName(nodes.select("driver_id", F.lit(0.0).alias("_in")))
                       .groupBy("driver_id").agg(F.sum("_in").alias("_in")))
        new = stored(inflow.select("driver_id", (F.lit((1 - damping) / n)
                                                 + F.lit(damping) * (F.col("_in") + dangling / F.lit(n)))
                                   .alias("score")), "scores")
        if i % check_every == 0:
            change = (new.alias("a").join(scores.alias("b"), "driver_id")
                         .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score")))).first()[0] or 0.0)
        scores = new
    rows.unpersist()
    return scores


def finishing_strengths(race_results: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per-driver strengths that best explain finishing orders, overall and
    per decade (``era``), by the Bradley–Terry model for rankings
    (Plackett–Luce): a finish is read as choosing the winner from the field,
    then the next finisher from those left, and so on, each with probability
    proportional to strength; two drivers then meet with
    P(i ahead of j) = s_i / (s_i + s_j).

    Fitted by the minorise–maximise update s_i = wins_i / sum of 1/(strength
    left in the field) over every choice i took part in. Per race that sum is
    a suffix sum of strengths by position and a prefix sum of its inverse,
    two windows, so no pairs of entrants are formed. One virtual win and one
    virtual loss against a driver of strength 1 keep every strength finite.
    Strengths are scaled to a geometric mean of 1 within each era. After every
    two updates, each era leaps ahead along the path they took (squared
    extrapolation), which needs about a fifth of the updates; when the updates
    grew since the last leap, one is left out. Iterations stop when no
    log-strength moves by ``tolerance`` or more in an update. Races without a
    season count overall only.
    """
    placed = (race_results.where(F.col("position").isNotNull())
                          .select("race_id", "driver_id", "position",
                                  (F.floor(F.col("race_year") / 10) * 10).cast("int").alias("_decade")))
    placed = stored(placed, "finishes")
    eras = placed.select("race_id", "driver_id", "position",
                         F.explode(F.array(F.lit("overall"),
                                           F.concat(F.col("_decade").cast("string"), F.lit("s")))).alias("era")
                         ).where(F.col("era").isNotNull())
    order = Window.partitionBy("era", "race_id").orderBy("position", "driver_id")
    field = Window.partitionBy("era", "race_id")
    staged = (eras.withColumn("stage", F.row_number().over(order))
                  .withColumn("field", F.count(F.lit(1)).over(field))
                  .where(F.col("field") >= 2))
    keys = ["era", "driver_id"]
    wins = stored(staged.groupBy(*keys).agg(
        F.count(F.when(F.col("stage") < F.col("field"), True)).alias("wins"),
        F.countDistinct("race_id").alias("races")), "wins")
    rows = (staged.select("era", "race_id", "driver_id", "stage", "field")
                  .repartition("era", "race_id")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    rows.count()
    strengths = stored(wins.select(*keys, F.lit(1.0).alias("strength")), "strengths")
    left = Window.partitionBy("era", "race_id").orderBy("stage").rowsBetween(0, Window.unboundedFollowing)
    upto = Window.partitionBy("era", "race_id").orderBy("stage").rowsBetween(Window.unboundedPreceding, 0)

    def updated(at: DataFrame) -> DataFrame:
        remaining = F.sum("strength").over(left)
        inverse = F.when(F.col("stage") < F.col("field"), 1.0 / remaining).otherwise(F.lit(0.0))
        exposure = (rows.join(at, keys).withColumn("_inv", inverse)
                        .withColumn("_exp", F.sum("_inv").over(upto))
                        .groupBy(*keys).agg(F.sum("_exp").alias("_exp")))
        raw = (wins.join(exposure, keys).join(at, keys)
                   .select(*keys, F.col("strength").alias("before"),
                           ((F.col("wins") + 1.0) / (F.col("_exp") + 2.0 / (F.col("strength") + 1.0))).alias("_s"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        # One mean per era joins back, so no task holds all drivers of an era.
        means = raw.groupBy("era").agg(F.exp(F.avg(F.log("_s"))).alias("_mean"))
        new = stored(raw.join(means, "era").select(*keys, "before", (F.col("_s") / F.col("_mean")).alias("strength")),
                     "strengths")
        raw.unpersist()
        return new

    last_change = float("inf")
    while True:
        first = updated(strengths.select(*keys, "strength"))
        second = updated(first.select(*keys, "strength"))
        change = second.agg(F.max(F.abs(F.log(F.col("strength") / F.col("before"))))).first()[0] or 0.0
        if change < tolerance:
            rows.unpersist()
            return second.join(wins, keys).select("era", "driver_id", "strength", "races")
        strengths = stored(leapt(first, second), "strengths") if change < last_change else second
        last_change = change


def leapt(first: DataFrame, second: DataFrame) -> DataFrame:
    """Strengths further along the path of two successive updates, each with
    the strengths ``before`` and after it; further where the path bends less."""
    path = (second.withColumnRenamed("before", "_middle")
                  .join(first.select("era", "driver_id", "before"), ["era", "driver_id"])
                  .withColumn("_move", F.log(F.col("_middle") / F.col("before")))
                  .withColumn("_bend", F.log(F.col("strength") / F.col("_middle")) - F.col("_move")))
    bends = F.sum(F.col("_bend") * F.col("_bend"))
    length = F.when(bends > 0, F.greatest(F.lit(1.0), F.sqrt(F.sum(F.col("_move") * F.col("_move")) / bends)))
    lengths = path.groupBy("era").agg(F.coalesce(length, F.lit(1.0)).alias("_by"))
    log_ratio = 2 * F.col("_by") * F.col("_move") + F.col("_by") * F.col("_by") * F.col("_bend")
    return path.join(lengths, "era").select("era", "driver_id", (F.col("before") * F.exp(log_ratio)).alias("strength"))
