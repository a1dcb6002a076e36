"""How the championship develops race by race within a season.

Races of a season are ordered by their date text, then race id; a race with
no date comes after the dated ones. Running totals are windows per season
and driver. The only per-season windows run over one row per race (the race
order and the least total a leader can have), never over a season's result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.feed_sql import RACE_RESULTS_SQL

def _order() -> list:
    """Season order of races: date text (unknown dates last), then race id."""
    return [F.col("race_date_text").asc_nulls_last(), F.col("race_id")]


def _dated(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    return race_results.join(race_dates.select("race_id", "race_date_text"), "race_id")


def points_progression(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Each driver's cumulative points after every race they started;
    NULL while all their points so far are NULL."""
    upto = (Window.partitionBy("race_year", "driver_id").orderBy(*_order())
                  .rowsBetween(Window.unboundedPreceding, 0))
    return (_dated(race_results, race_dates)
            .select("race_year", "race_id", "driver_id",
                    F.sum(F.col("points").cast("double")).over(upto).alias("cumulative_points")))


def race_order(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Ordinal of each race within its season among races with results.

    One row per race, a table far smaller than the results; its window runs
    per season.
    """
    races = _dated(race_results, race_dates).select("race_year", "race_date_text", "race_id").distinct()
    w = Window.partitionBy("race_year").orderBy(*_order())
    return races.select("race_year", "race_id", F.row_number().over(w).alias("race_ord"))


def championship_leader_by_round(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """The driver or drivers leading the season on points after every race.

    A driver's total after race r is the sum of their non-NULL points up to r
    (0 when there are none) and holds until their next race. Points can be
    deducted, so totals may fall. From race r on, a driver never has less than
    the lowest total still ahead of them in the season, and the leader never
    has less than the best of these floors so far. Only totals that reach the
    floor are spread over the races they hold for: the few near the top, not
    every driver at every race.
    """
    # Races without a season form one season of their own.
    season = F.coalesce("race_year", F.lit(0))
    entries = (race_results.select("race_id", "driver_id", "points")
                           .join(race_order(race_results, race_dates), "race_id").withColumn("_season", season))
    own = Window.partitionBy("_season", "driver_id").orderBy("race_ord")
    so_far, ahead = own.rowsBetween(Window.unboundedPreceding, 0), own.rowsBetween(0, Window.unboundedFollowing)
    totals = (entries.withColumn("total", F.coalesce(F.sum(F.col("points").cast("double")).over(so_far), F.lit(0.0)))
                     .withColumn("_until", F.lead("race_ord").over(own) - 1)
                     .withColumn("_lowest", F.min("total").over(ahead)))
    by_race = Window.partitionBy("_season").orderBy("race_ord").rowsBetween(Window.unboundedPreceding, 0)
    races = (totals.groupBy("_season", "race_year", "race_id", "race_ord").agg(F.max("_lowest").alias("_lowest"))
                   .select("_season", "race_year", "race_id", "race_ord", F.max("_lowest").over(by_race).alias("_floor"),
                           F.max("race_ord").over(Window.partitionBy("_season")).alias("_last")))
    near_top = (totals.select("_season", "race_ord", "driver_id", "total", "_until")
                      .join(races.select("_season", "race_ord", "_floor", "_last"), ["_season", "race_ord"])
                      .where(F.col("total") >= F.col("_floor"))
                      .select("_season", "driver_id", "total",
                              F.explode(F.sequence("race_ord", F.coalesce("_until", "_last"))).alias("race_ord")))
    best = F.max("total").over(Window.partitionBy("_season", "race_ord"))
    return (near_top.join(races, ["_season", "race_ord"]).where(F.col("total") >= F.col("_floor"))
                    .withColumn("_best", best).where(F.col("total") == F.col("_best"))
                    .select("race_year", "race_id", "driver_id", F.col("total").alias("points")))


def held_totals(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Per race result: the driver's points and wins so far in the season, and
    the first and last race (``_from``, ``_until``) after which they hold."""
    entries = (race_results.select("race_id", "driver_id", "points", "position").join(race_order(race_results, race_dates), "race_id")
                           .withColumn("_season", F.coalesce("race_year", F.lit(0))))
    own = Window.partitionBy("_season", "driver_id").orderBy("race_ord")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    last = entries.groupBy("_season").agg(F.max("race_ord").alias("_last"))
    return (entries.select("_season", "race_year", "race_id", "driver_id", F.col("race_ord").alias("_from"), F.lead("race_ord").over(own).alias("_next"),
                           F.sum(F.col("points").cast("double")).over(so_far).alias("points_so_far"),
                           F.count(F.when(F.col("position") == 1, True)).over(so_far).alias("wins_so_far"))
                   .join(F.broadcast(last), "_season").withColumn("_until", F.coalesce(F.col("_next") - 1, "_last")).drop("_next"))


# A total can hold for thousands of races, so it isn't repeated for each. The races
# of a season are cut into blocks of 1, 2, 4, 8 ... races. Every stretch of races is
# made up of a few whole blocks, and every race lies in one block of each length.

def _lengths(races: str) -> Column:
    """1, 2, 4, 8 ... up to ``races``."""
    return F.expr(f"transform(sequence(0, length(bin({races})) - 1), k -> shiftleft(1L, k))")


def in_blocks(stretches: DataFrame) -> DataFrame:
    """Each row once per block (``_length``, ``_block``) of the fewest that make up
    the races ``_from`` to ``_until``: at most two of a length."""
    first, end = F.expr("(_from + _length - 1) div _length"), F.expr("(_until + 1) div _length")  # whole blocks, ``end`` excluded
    ends = F.array(F.when((first < end) & (first % 2 == 1), first), F.when((first < end) & (end % 2 == 1), end - 1))
    return (stretches.withColumn("_length", F.explode(_lengths("_until - _from + 1")))
                     .withColumn("_block", F.explode(F.array_compact(ends))).drop("_from", "_until"))


def around(races: DataFrame, race: str, last: str) -> DataFrame:
    """Each row once per block that its race lies in, up to the length of the season."""
    return races.withColumn("_length", F.explode(_lengths(last))).withColumn("_block", F.expr(f"{race} div _length"))


def season_rank_progression(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Each entrant's dense rank in the season right after each race they
    started, among all who have started so far: by points (NULL last), then wins.

    The rank is the number of different standings, their own included, that are
    as good and held by anyone after that race. Drivers level with each other
    count once, so of their stretches only the part that no earlier one covers is kept.
    """
    totals = held_totals(race_results, race_dates)
    level = Window.partitionBy("_season", "points_so_far", "wins_so_far").orderBy("_from", "_until", "driver_id")
    covered = F.max("_until").over(level.rowsBetween(Window.unboundedPreceding, -1))
    held = (totals.withColumn("_from", F.greatest("_from", covered + 1)).where("_from <= _until")
                  .select("_season", "_from", "_until", "points_so_far", "wins_so_far"))
    asked = around(totals, "_from", "_last").drop("_from", "_until", "_last")
    order = [F.col("points_so_far").desc_nulls_last(), F.desc("wins_so_far")]
    as_good = F.count(F.when(F.col("race_id").isNull(), True)).over(Window.partitionBy("_season", "_length", "_block").orderBy(*order))
    return (asked.unionByName(in_blocks(held), allowMissingColumns=True).withColumn("_n", as_good).where("race_id IS NOT NULL")
                 .groupBy("race_year", "race_id", "driver_id", "points_so_far", "wins_so_far").agg(F.sum("_n").cast("int").alias("rank_after")))


def season_points_gap(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """After every race, the two greatest totals of the season and their gap;
    NULL where there are fewer totals. Races without a season are left out."""
    dated = race_results.where("race_year IS NOT NULL")
    totals = held_totals(dated, race_dates).where("points_so_far IS NOT NULL").select("_season", "_from", "_until", "points_so_far")
    blocks = ["_season", "_length", "_block"]
    best = (in_blocks(totals).withColumn("_n", F.row_number().over(Window.partitionBy(*blocks).orderBy(F.desc("points_so_far"))))
                             .where("_n <= 2").drop("_n"))
    races = race_order(dated, race_dates).withColumnRenamed("race_year", "_season")
    last = races.groupBy("_season").agg(F.max("race_ord").alias("_last"))
    top = F.sort_array(F.collect_list("points_so_far"), asc=False)  # two of each length of block
    return (around(races.join(F.broadcast(last), "_season"), "race_ord", "_last").join(best, blocks, "left")
            .groupBy("_season", "race_id").agg(top.alias("_top"))
            .select(F.col("_season").alias("race_year"), "race_id", F.get("_top", F.lit(0)).alias("leader_points"),
                    F.get("_top", F.lit(1)).alias("second_points"))
            .withColumn("gap", F.col("leader_points") - F.col("second_points")))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

POINTS_PROGRESSION_SQL = RACE_RESULTS_SQL + """
SELECT race_year, race_id, driver_id,
       sum(CAST(points AS DOUBLE)) OVER (PARTITION BY race_year, driver_id
                                         ORDER BY race_date_text NULLS LAST, race_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_points
FROM race_results"""

_SEASON_RACES = """,
season_races AS (
  SELECT race_year, race_id,
         row_number() OVER (PARTITION BY race_year ORDER BY race_date_text NULLS LAST, race_id) AS ord
  FROM (SELECT DISTINCT race_year, race_id, race_date_text FROM race_results) t),
dated AS (SELECT d.*, r.ord FROM race_results d
          JOIN season_races r ON d.race_id = r.race_id AND d.race_year IS NOT DISTINCT FROM r.race_year)"""

# Brute force: every driver's total after every race of the season.
CHAMPIONSHIP_LEADER_BY_ROUND_SQL = RACE_RESULTS_SQL + _SEASON_RACES + """,
totals AS (
  SELECT r.race_year, r.race_id, d.driver_id,
         coalesce(sum(CAST(d.points AS DOUBLE)), 0) AS total
  FROM season_races r
  JOIN dated d ON d.race_year IS NOT DISTINCT FROM r.race_year AND d.ord <= r.ord
  GROUP BY r.race_year, r.race_id, d.driver_id)
SELECT race_year, race_id, driver_id, total AS points FROM (
  SELECT *, max(total) OVER (PARTITION BY race_year, race_id) AS best FROM totals) t
WHERE total = best"""

_TOTALS_SO_FAR = _SEASON_RACES + """,
so_far AS (
  SELECT r.race_year, r.race_id, d.driver_id, sum(CAST(d.points AS DOUBLE)) AS points_so_far,
         count(CASE WHEN d.position = 1 THEN 1 END) AS wins_so_far, bool_or(d.race_id = r.race_id) AS started
  FROM season_races r JOIN dated d ON d.race_year IS NOT DISTINCT FROM r.race_year AND d.ord <= r.ord
  GROUP BY r.race_year, r.race_id, d.driver_id)"""

SEASON_RANK_PROGRESSION_SQL = RACE_RESULTS_SQL + _TOTALS_SO_FAR + """
SELECT race_year, race_id, driver_id, points_so_far, wins_so_far, rank_after FROM (
  SELECT *, dense_rank() OVER (PARTITION BY race_year, race_id
                               ORDER BY points_so_far DESC NULLS LAST, wins_so_far DESC) AS rank_after FROM so_far) t
WHERE started"""

SEASON_POINTS_GAP_SQL = RACE_RESULTS_SQL + _TOTALS_SO_FAR + """,
tops AS (SELECT race_year, race_id, max(points_so_far, 2) AS top FROM so_far WHERE race_year IS NOT NULL GROUP BY ALL)
SELECT race_year, race_id, top[1] AS leader_points, top[2] AS second_points, top[1] - top[2] AS gap FROM tops"""
