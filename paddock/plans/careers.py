"""Career, grid and nationality statistics over race results.

All functions take the race results table (one row per race and driver,
with season, names and team) and aggregate it in one grouped pass; Spark
combines partial aggregates map-side, so skewed groups (one driver holding
many rows) cost no more than even ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.feed_sql import RACE_RESULTS_SQL, RESULTS_SQL

def _n(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, True))


def _wins() -> F.Column:
    return _n(F.col("position") == 1)


def _podiums() -> F.Column:
    return _n(F.col("position").between(1, 3))


def qualifying_vs_finish(race_results: DataFrame) -> DataFrame:
    """Places gained from grid to finish; pit-lane starts and unclassified
    finishes are left out."""
    return (race_results.where((F.col("grid") > 0) & F.col("position").isNotNull())
                        .select("race_id", "driver_id", "grid", "position",
                                (F.col("grid") - F.col("position")).alias("places_gained")))


def driver_career_summary(race_results: DataFrame) -> DataFrame:
    """One line per driver id: seasons, starts, wins, podiums, poles, points."""
    return race_results.groupBy("driver_id").agg(
        F.max("driver_name").alias("driver_name"),
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
        F.count_distinct("race_year").alias("seasons"), F.count(F.lit(1)).alias("starts"),
        _wins().alias("wins"), _podiums().alias("podiums"), _n(F.col("grid") == 1).alias("poles"),
        F.sum(F.col("points").cast("double")).alias("points"))


def constructor_career_summary(race_results: DataFrame) -> DataFrame:
    """One line per team name (exact text): seasons, entries, wins, podiums,
    points. Each car counts."""
    return race_results.groupBy("team").agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
        F.count_distinct("race_year").alias("seasons"), F.count(F.lit(1)).alias("entries"),
        _wins().alias("wins"), _podiums().alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"))


def circuit_winners(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Wins per circuit and driver, with the latest winning season."""
    wins = race_results.where(F.col("position") == 1).select("race_id", "driver_id", "race_year")
    return (wins.join(races.select("race_id", "circuit_id"), "race_id")
                .groupBy("circuit_id", "driver_id")
                .agg(F.count(F.lit(1)).alias("wins"), F.max("race_year").alias("last_win_year")))


def nationality_wins(race_results: DataFrame) -> DataFrame:
    """Per driver nationality: distinct drivers, starts, wins and podiums."""
    return race_results.groupBy("driver_nationality").agg(
        F.count_distinct("driver_id").alias("drivers"), F.count(F.lit(1)).alias("starts"),
        _wins().alias("wins"), _podiums().alias("podiums"))


def grid_win_rates(race_results: DataFrame) -> DataFrame:
    """Per starting slot (0 is the pit lane): starts, wins and win rate."""
    return (race_results.groupBy("grid")
                        .agg(F.count(F.lit(1)).alias("starts"), _wins().alias("wins"))
                        .withColumn("win_rate", F.col("wins") / F.col("starts")))


def retirement_rates(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per season and team name: entries, retirements (position text ``R``)
    and their share."""
    return (results.select("race_id", "constructor_id", "position_text")
                   .join(races.select("race_id", "race_year"), "race_id")
                   .join(constructors.select("constructor_id", F.col("name").alias("team")),
                         "constructor_id")
                   .groupBy("race_year", "team")
                   .agg(F.count(F.lit(1)).alias("entries"),
                        _n(F.col("position_text") == "R").alias("retirements"))
                   .withColumn("rate", F.col("retirements") / F.col("entries")))


def distinct_drivers_per_season(race_results: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct drivers per season from a mergeable HLL sketch,
    with the exact number of starts.

    The sketch keeps exact hashed values while a season has few drivers and
    switches to HLL registers beyond; 2^14 registers give about 0.8%
    relative standard error. Sketches merge across partitions, so the plan
    shuffles one sketch per season and task.
    """
    return (race_results.groupBy("race_year")
                        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k))
                             .alias("drivers_approx"),
                             F.count(F.lit(1)).alias("starts")))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

_WIN = "count(CASE WHEN position = 1 THEN 1 END)"
_PODIUM = "count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END)"

QUALIFYING_VS_FINISH_SQL = RACE_RESULTS_SQL + """
SELECT race_id, driver_id, grid, position, grid - position AS places_gained
FROM race_results WHERE grid > 0 AND position IS NOT NULL"""

DRIVER_CAREER_SUMMARY_SQL = RACE_RESULTS_SQL + f"""
SELECT driver_id, max(driver_name) AS driver_name, min(race_year) AS first_year,
       max(race_year) AS last_year, count(DISTINCT race_year) AS seasons, count(*) AS starts,
       {_WIN} AS wins, {_PODIUM} AS podiums, count(CASE WHEN grid = 1 THEN 1 END) AS poles,
       sum(CAST(points AS DOUBLE)) AS points
FROM race_results GROUP BY driver_id"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = RACE_RESULTS_SQL + f"""
SELECT team, min(race_year) AS first_year, max(race_year) AS last_year,
       count(DISTINCT race_year) AS seasons, count(*) AS entries, {_WIN} AS wins,
       {_PODIUM} AS podiums, sum(CAST(points AS DOUBLE)) AS points
FROM race_results GROUP BY team"""

CIRCUIT_WINNERS_SQL = RACE_RESULTS_SQL + """
SELECT ra.circuitId AS circuit_id, rr.driver_id, count(*) AS wins, max(rr.race_year) AS last_win_year
FROM race_results rr JOIN races ra ON rr.race_id = ra.raceId
WHERE rr.position = 1 GROUP BY ra.circuitId, rr.driver_id"""

NATIONALITY_WINS_SQL = RACE_RESULTS_SQL + f"""
SELECT driver_nationality, count(DISTINCT driver_id) AS drivers, count(*) AS starts,
       {_WIN} AS wins, {_PODIUM} AS podiums
FROM race_results GROUP BY driver_nationality"""

GRID_WIN_RATES_SQL = RACE_RESULTS_SQL + f"""
SELECT grid, count(*) AS starts, {_WIN} AS wins, {_WIN} / count(*) AS win_rate
FROM race_results GROUP BY grid"""

RETIREMENT_RATES_SQL = RESULTS_SQL + """
SELECT ra.year AS race_year, c.name AS team, count(*) AS entries,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) AS retirements,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) / count(*) AS rate
FROM current_results r JOIN races ra ON r.race_id = ra.raceId
JOIN constructors c ON r.constructor_id = c.constructorId
GROUP BY ra.year, c.name"""
