"""Histories along the calendar: win streaks, lap records and every version of
a result.

Races run in order of season, date text and race id; a race without a date
comes last in its season, and one without a season is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.feed_sql import CURRENT_LAPS_CTE, PREPARED_RESULTS_SQL, RACE_RESULTS_SQL
from paddock.plans.shape import PROCESSED_RESULT_COLUMNS

RESULT_KEY = ("result_id", "race_id")


def calendar_place() -> Column:
    """A value that sorts races as they were run."""
    return F.struct("race_year", F.col("race_date_text").isNull().alias("undated"), "race_date_text", "race_id")


def driver_win_streaks(race_results: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Each winning driver's longest run of consecutive wins, the earliest among
    equals. Starts without a win end a run, missed races do not.

    The starts before a race that were no win have the same number throughout a
    run, so that number names the run.
    """
    starts = (race_results.where(F.col("race_year").isNotNull()).select("race_id", "race_year", "driver_id", "position")
                          .join(race_dates.select("race_id", "race_date_text"), "race_id")
                          .select("driver_id", calendar_place().alias("_at"), F.coalesce(F.col("position") == 1, F.lit(False)).alias("_won")))
    upto = Window.partitionBy("driver_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    runs = (starts.withColumn("_run", F.sum(F.when(F.col("_won"), 0).otherwise(1)).over(upto)).where("_won")
                  .groupBy("driver_id", "_run").agg(F.count(F.lit(1)).alias("wins"), F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    longest = Window.partitionBy("driver_id").orderBy(F.desc("wins"), "_first")
    return (runs.withColumn("_n", F.row_number().over(longest)).where("_n = 1")
                .select("driver_id", "wins", F.col("_first.race_id").alias("first_race_id"), F.col("_last.race_id").alias("last_race_id")))


def circuit_lap_records(laps: DataFrame, race_dates: DataFrame) -> DataFrame:
    """Every lap that set a circuit's record, with the record before its race.

    Laps are reduced to each driver's best of a race where they lie, so the
    comparisons between drivers and races move few rows. ``laps`` should come
    partitioned by race and driver.
    """
    best = F.min("milliseconds").over(Window.partitionBy("race_id", "driver_id"))
    own_best = (laps.select("race_id", "driver_id", "lap", "milliseconds").withColumn("_best", best)
                    .where(F.col("milliseconds") == F.col("_best")).drop("_best"))
    fastest = (own_best.withColumn("_best", F.min("milliseconds").over(Window.partitionBy("race_id")))
                       .where(F.col("milliseconds") == F.col("_best")).drop("_best"))
    races = (fastest.groupBy("race_id").agg(F.min("milliseconds").alias("_best"))
                    .join(race_dates.where("race_year IS NOT NULL AND circuit_id IS NOT NULL"), "race_id"))
    earlier = Window.partitionBy("circuit_id").orderBy(calendar_place()).rowsBetween(Window.unboundedPreceding, -1)
    records = (races.select("circuit_id", "race_id", "_best", F.min("_best").over(earlier).alias("previous_ms"))
                    .where(F.col("previous_ms").isNull() | (F.col("_best") < F.col("previous_ms"))))
    return fastest.join(records, "race_id").select("circuit_id", "race_id", "driver_id", "lap", "milliseconds", "previous_ms")


def result_versions(drop_results: DataFrame) -> DataFrame:
    """Every version of each result: ``valid_from`` is the drop that began it,
    ``valid_to`` the drop that began the next one, NULL for the current one.

    ``drop_results`` has each drop's loadable rows with ``file_date``. A drop that
    sends a result unchanged, or not at all, leaves its version open.
    """
    in_order = Window.partitionBy(*RESULT_KEY).orderBy("file_date")
    now = F.struct(*PROCESSED_RESULT_COLUMNS)
    changed = drop_results.withColumn("_new", ~now.eqNullSafe(F.lag(now).over(in_order))).where("_new")
    return changed.select(*RESULT_KEY, F.col("file_date").alias("valid_from"), F.lead("file_date").over(in_order).alias("valid_to"),
                          "driver_id", "constructor_id", "grid", "position", "position_text", "points")


# Reference SQL (DuckDB dialect, feed tables as views under their names).

DRIVER_WIN_STREAKS_SQL = RACE_RESULTS_SQL + """,
starts AS (
  SELECT driver_id, race_id, position IS NOT DISTINCT FROM 1 AS won,
         row_number() OVER (PARTITION BY driver_id ORDER BY race_year, race_date_text NULLS LAST, race_id) AS n
  FROM race_results WHERE race_year IS NOT NULL),
wins AS (SELECT *, n - row_number() OVER (PARTITION BY driver_id ORDER BY n) AS run FROM starts WHERE won),
runs AS (SELECT driver_id, count(*) AS wins, arg_min(race_id, n) AS first_race_id, arg_max(race_id, n) AS last_race_id, min(n) AS began
         FROM wins GROUP BY driver_id, run)
SELECT driver_id, wins, first_race_id, last_race_id FROM runs
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY wins DESC, began) = 1"""

CIRCUIT_LAP_RECORDS_SQL = "WITH" + CURRENT_LAPS_CTE + """,
bests AS (
  SELECT l.race_id, r.year, r.date, r.circuitId AS circuit_id, min(l.milliseconds) AS best
  FROM current_laps l JOIN races r ON l.race_id = r.raceId
  WHERE l.milliseconds IS NOT NULL AND r.year IS NOT NULL AND r.circuitId IS NOT NULL GROUP BY ALL),
before AS (
  SELECT *, min(best) OVER (PARTITION BY circuit_id ORDER BY year, date NULLS LAST, race_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_ms FROM bests)
SELECT b.circuit_id, l.race_id, l.driver_id, l.lap, l.milliseconds, b.previous_ms
FROM before b JOIN current_laps l ON l.race_id = b.race_id AND l.milliseconds = b.best
WHERE b.previous_ms IS NULL OR b.best < b.previous_ms"""

_VALUES = """(driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds,
   fastestLap, rank, fastestLapTime, fastestLapSpeed)"""

RESULT_VERSIONS_SQL = "WITH" + PREPARED_RESULTS_SQL + f""",
sent AS (
  SELECT *, row{_VALUES} AS v, row_number() OVER (PARTITION BY resultId, race_id ORDER BY file_date) AS n FROM prepared_results),
versions AS (
  SELECT a.* FROM sent a LEFT JOIN sent b ON a.resultId = b.resultId AND a.race_id = b.race_id AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.v IS DISTINCT FROM b.v)
SELECT resultId AS result_id, race_id, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY resultId, race_id ORDER BY file_date) AS valid_to,
       driverId AS driver_id, constructorId AS constructor_id, grid, position, positionText AS position_text, points
FROM versions"""
