"""Lap-time and pit-stop statistics.

Inputs are the current laps (one row per race, driver and lap) and the
current stops (one row per race, driver and stop). Every window here is
partitioned by race, or by race and driver, so work spreads over as many
tasks as there are races; no step gathers a whole table, and no driver's
laps (one driver may hold a tenth of all laps) end up in a single group
larger than one race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.feed_sql import (CURRENT_LAPS_CTE, CURRENT_RESULTS_CTE, CURRENT_STOPS_CTE,
                                    PREPARED_RESULTS_SQL, RACE_RESULTS_SQL)

RACE_DRIVER = ("race_id", "driver_id")


def fastest_laps_per_race(laps: DataFrame) -> DataFrame:
    """Each race's fastest lap and who set it; ties give several rows."""
    w = Window.partitionBy("race_id")
    return (laps.where(F.col("milliseconds").isNotNull())
                .withColumn("_best", F.min("milliseconds").over(w))
                .where(F.col("milliseconds") == F.col("_best"))
                .select("race_id", "driver_id", "lap", "milliseconds", "time"))


def driver_race_pace(laps: DataFrame) -> DataFrame:
    """Laps timed, best, mean and sample spread of lap times per race and driver."""
    return laps.groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("lap_count"), F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"), F.stddev_samp("milliseconds").alias("stddev_ms"))


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Laps gained and lost between consecutive present laps, and the net
    change from the first to the last lap."""
    w = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    steps = laps.select(*RACE_DRIVER, "lap", "position",
                        F.when(prev_lap == F.col("lap") - 1, prev_pos).alias("_prev"))
    return steps.groupBy(*RACE_DRIVER).agg(
        F.count(F.when(F.col("position") < F.col("_prev"), True)).alias("gains"),
        F.count(F.when(F.col("position") > F.col("_prev"), True)).alias("losses"),
        (F.min_by("position", "lap") - F.max_by("position", "lap")).cast("int").alias("net"))


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps completed in the lead per race and driver, and the first one."""
    return (laps.where(F.col("position") == 1)
                .groupBy(*RACE_DRIVER)
                .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_led")))


def _stop_affected_laps(stops: DataFrame) -> DataFrame:
    """In-laps and out-laps: each stop's lap and the lap after it."""
    return (stops.select(*RACE_DRIVER, F.explode(F.array(F.col("lap"), F.col("lap") + 1)).alias("lap"))
                 .where(F.col("lap").isNotNull())
                 .distinct())


def clean_lap_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean lap time without lap 1 and without in- and out-laps of stops."""
    clean = (laps.where((F.col("lap") != 1) & F.col("milliseconds").isNotNull())
                 .join(_stop_affected_laps(stops), [*RACE_DRIVER, "lap"], "left_anti"))
    return clean.groupBy(*RACE_DRIVER).agg(F.count(F.lit(1)).alias("clean_laps"),
                                           F.avg("milliseconds").alias("clean_mean_ms"))


def lap_total_check(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Summed lap times against each timed result's race time."""
    sums = laps.groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("laps_timed"), F.sum("milliseconds").alias("lap_sum_ms"))
    timed = results.where(F.col("milliseconds").isNotNull()).select(
        "result_id", *RACE_DRIVER, F.col("milliseconds").alias("result_ms"))
    return (timed.join(sums, list(RACE_DRIVER))
                 .select("result_id", "race_id", "driver_id", "laps_timed", "lap_sum_ms", "result_ms",
                         (F.col("lap_sum_ms") - F.col("result_ms")).alias("diff_ms")))


def lap_gap_to_leader(laps: DataFrame) -> DataFrame:
    """Elapsed race time per lap and the gap to the fastest elapsed time of
    that race and lap.

    The elapsed time is the running sum over laps 1..n; it is NULL when any
    of those laps is missing or untimed (fewer than n timed laps so far).
    """
    upto = Window.partitionBy(*RACE_DRIVER).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = F.count(F.when(F.col("milliseconds").isNotNull() & (F.col("lap") >= 1), True)).over(upto)
    cumulative = F.when(timed == F.col("lap"), F.sum(F.col("milliseconds").cast("bigint")).over(upto))
    elapsed = laps.select(*RACE_DRIVER, "lap", cumulative.alias("cumulative_ms"))
    at_lap = Window.partitionBy("race_id", "lap")
    return elapsed.withColumn("gap_ms", F.col("cumulative_ms") - F.min("cumulative_ms").over(at_lap))


def stint_analysis(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: laps up to and including a stop lap belong
    to that stop's stint.

    Laps and distinct stop laps are merged into one ordered stream per race
    and driver; a lap's stint is one plus the stop markers before it. This
    is one window per race and driver, with no join between laps and stops.
    """
    lap_rows = laps.select(*RACE_DRIVER, "lap", "milliseconds", F.lit(0).alias("_marker"))
    marks = (stops.where(F.col("lap").isNotNull()).select(*RACE_DRIVER, "lap").distinct()
                  .select(*RACE_DRIVER, "lap", F.lit(None).cast("int").alias("milliseconds"),
                          F.lit(1).alias("_marker")))
    w = (Window.partitionBy(*RACE_DRIVER).orderBy("lap", "_marker")
               .rowsBetween(Window.unboundedPreceding, -1))
    stream = lap_rows.unionByName(marks).withColumn(
        "stint", (F.coalesce(F.sum("_marker").over(w), F.lit(0)) + 1).cast("int"))
    return (stream.where(F.col("_marker") == 0)
                  .groupBy(*RACE_DRIVER, "stint")
                  .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                       F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms")))


def pit_stop_team_season(stops: DataFrame, race_results: DataFrame) -> DataFrame:
    """Per season and team: stops, mean and best stop time."""
    owners = race_results.select(*RACE_DRIVER, "race_year", "team")
    return (stops.select(*RACE_DRIVER, "milliseconds").join(owners, list(RACE_DRIVER))
                 .groupBy("race_year", "team")
                 .agg(F.count(F.lit(1)).alias("stop_count"), F.avg("milliseconds").alias("mean_ms"),
                      F.min("milliseconds").alias("best_ms")))


def constructor_pit_efficiency(stops: DataFrame, race_results: DataFrame, slow_factor: float = 2.0) -> DataFrame:
    """Per season and team: timed stops, the exact median stop time and the
    share of stops slower than ``slow_factor`` times that median.

    The median buffer holds one count per distinct stop time of the team and
    season; the medians join back on the same (season, team) grouping. Stops
    whose season or team is unknown are left out.
    """
    owners = race_results.select(*RACE_DRIVER, "race_year", "team")
    timed = (stops.where(F.col("milliseconds").isNotNull()).select(*RACE_DRIVER, "milliseconds")
                  .join(owners, list(RACE_DRIVER)))
    medians = timed.groupBy("race_year", "team").agg(F.median("milliseconds").alias("median_ms"))
    return (timed.join(medians, ["race_year", "team"])
                 .groupBy("race_year", "team", "median_ms")
                 .agg(F.count(F.lit(1)).alias("stop_count"),
                      F.avg((F.col("milliseconds") > F.lit(slow_factor) * F.col("median_ms")).cast("double"))
                      .alias("slow_share"))
                 .select("race_year", "team", "stop_count", "median_ms", "slow_share"))


def pit_strategy_per_race(stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total pit time, first stop lap and the
    stop laps in stop order (the stop text read as an integer)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("stop").try_cast("int").alias("n"), "lap")))
    return (stops.groupBy(*RACE_DRIVER)
                 .agg(F.count(F.lit(1)).alias("stop_count"),
                      F.sum(F.col("milliseconds").cast("bigint")).alias("total_pit_ms"),
                      F.min("lap").alias("first_stop_lap"), ordered.alias("_stops"))
                 .withColumn("stop_laps", F.transform("_stops", lambda s: s["lap"]))
                 .drop("_stops"))


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a mergeable quantile summary per circuit and
    task, so no circuit's laps are gathered in one place; the rank error is
    at most ``1 / accuracy`` of the circuit's lap count. Values returned are
    lap times present in the data.
    """
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], accuracy)
    return (laps.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
                .join(races.select("race_id", "circuit_id"), "race_id")
                .groupBy("circuit_id")
                .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
                .select("circuit_id", "laps", F.col("_q")[0].alias("p10_ms"),
                        F.col("_q")[1].alias("p50_ms"), F.col("_q")[2].alias("p90_ms")))


def heavy_lap_drivers(laps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers with at least ``min_share`` of all timed laps, with lap counts.

    Counts are exact: a grouped count combines map-side to one row per
    driver and task, which is as cheap as a sketch and has no error. The
    total lap count enters as a scalar subquery.
    """
    per_driver = laps.groupBy("driver_id").agg(F.count(F.lit(1)).alias("laps_estimate"))
    total = laps.agg(F.count(F.lit(1))).scalar()
    return per_driver.where(F.col("laps_estimate") >= F.lit(min_share) * total)


def pit_stop_outliers(stops: DataFrame, races: DataFrame, factor: float = 3.0) -> DataFrame:
    """Stops slower than ``factor`` times their season's median stop.

    The exact median keeps one count per distinct stop time and season, a
    buffer bounded by the range of stop times, not by the number of stops.
    """
    timed = (stops.where(F.col("milliseconds").isNotNull())
                  .join(races.select("race_id", "race_year"), "race_id"))
    medians = timed.groupBy("race_year").agg(F.median("milliseconds").alias("season_median_ms"))
    # One row per season: the calendar bounds its size, so it is broadcast.
    return (timed.join(F.broadcast(medians), "race_year")
                 .where(F.col("milliseconds") > F.lit(factor) * F.col("season_median_ms"))
                 .select("race_id", "driver_id", "stop", "race_year", "milliseconds",
                         "season_median_ms",
                         (F.col("milliseconds") / F.col("season_median_ms")).alias("ratio")))


def circuit_pit_loss(laps: DataFrame, stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and season, the mean race time a pit stop costs: its lap and
    the next one against twice the driver's clean pace in that race.

    Stops without both laps, a clean pace, or a season and circuit are left out.
    """
    own = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    both = laps.select(*RACE_DRIVER, "lap", (F.col("milliseconds") + F.when(F.lead("lap").over(own) == F.col("lap") + 1,
                                                                            F.lead("milliseconds").over(own))).alias("_two_ms"))
    losses = (stops.select(*RACE_DRIVER, "lap").distinct().join(both.where("_two_ms IS NOT NULL"), [*RACE_DRIVER, "lap"])
                   .join(clean_lap_pace(laps, stops), list(RACE_DRIVER))
                   .select("race_id", (F.col("_two_ms") - 2 * F.col("clean_mean_ms")).alias("_loss")))
    return (losses.join(races.select("race_id", "race_year", "circuit_id").where("race_year IS NOT NULL AND circuit_id IS NOT NULL"), "race_id")
                  .groupBy("circuit_id", "race_year").agg(F.count(F.lit(1)).alias("stop_laps"), F.avg("_loss").alias("mean_loss_ms")))


def neutralised_periods(laps: DataFrame) -> DataFrame:
    """Runs of two or more laps on which the whole field was slow: the lap's
    median time is at least 1.2 times the median of the race's laps."""
    per_lap = (laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id", "lap").agg(F.median("milliseconds").alias("lap_ms")))
    race = per_lap.groupBy("race_id").agg(F.median("lap_ms").alias("race_ms"))
    slow = per_lap.join(race, "race_id").where(5 * F.col("lap_ms") >= 6 * F.col("race_ms"))
    # Consecutive lap numbers less their place among the slow laps are equal.
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return (slow.withColumn("_run", run).groupBy("race_id", "_run")
                .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), (F.avg("lap_ms") / F.first("race_ms")).alias("slowdown"))
                .where("last_lap > first_lap").drop("_run"))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

_LAPS = "WITH" + CURRENT_LAPS_CTE + "\n"
_LAPS_STOPS = "WITH" + CURRENT_LAPS_CTE + "," + CURRENT_STOPS_CTE + "\n"

FASTEST_LAPS_PER_RACE_SQL = _LAPS + """
SELECT race_id, driver_id, lap, milliseconds, time FROM (
  SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best
  FROM current_laps WHERE milliseconds IS NOT NULL) t
WHERE milliseconds = best"""

DRIVER_RACE_PACE_SQL = _LAPS + """
SELECT race_id, driver_id, count(*) AS lap_count, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM current_laps GROUP BY race_id, driver_id"""

LAP_POSITION_CHANGES_SQL = _LAPS + """
SELECT race_id, driver_id,
       count(CASE WHEN prev_lap = lap - 1 AND position < prev_pos THEN 1 END) AS gains,
       count(CASE WHEN prev_lap = lap - 1 AND position > prev_pos THEN 1 END) AS losses,
       CAST(arg_min_null(position, lap) - arg_max_null(position, lap) AS INTEGER) AS net
FROM (SELECT *, lag(lap) OVER w AS prev_lap, lag(position) OVER w AS prev_pos
      FROM current_laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)) t
GROUP BY race_id, driver_id"""

LAPS_LED_SQL = _LAPS + """
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_led
FROM current_laps WHERE position = 1 GROUP BY race_id, driver_id"""

CLEAN_LAP_PACE_SQL = _LAPS_STOPS + """
SELECT l.race_id, l.driver_id, count(*) AS clean_laps, avg(l.milliseconds) AS clean_mean_ms
FROM current_laps l
WHERE l.lap <> 1 AND l.milliseconds IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_stops s
                  WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                    AND (s.lap = l.lap OR s.lap = l.lap - 1))
GROUP BY l.race_id, l.driver_id"""

LAP_TOTAL_CHECK_SQL = "WITH" + PREPARED_RESULTS_SQL + "," + CURRENT_RESULTS_CTE + "," + CURRENT_LAPS_CTE + """
SELECT r.result_id, r.race_id, r.driver_id, s.laps_timed, s.lap_sum_ms, r.milliseconds AS result_ms,
       s.lap_sum_ms - r.milliseconds AS diff_ms
FROM current_results r
JOIN (SELECT race_id, driver_id, count(*) AS laps_timed, sum(milliseconds) AS lap_sum_ms
      FROM current_laps GROUP BY race_id, driver_id) s
  ON r.race_id = s.race_id AND r.driver_id = s.driver_id
WHERE r.milliseconds IS NOT NULL"""

LAP_GAP_TO_LEADER_SQL = _LAPS + """,
elapsed AS (
  SELECT l.race_id, l.driver_id, l.lap,
         (SELECT CASE WHEN count(p.milliseconds) = l.lap THEN sum(p.milliseconds) END
          FROM current_laps p
          WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap BETWEEN 1 AND l.lap)
           AS cumulative_ms
  FROM current_laps l)
SELECT race_id, driver_id, lap, cumulative_ms,
       cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM elapsed"""

STINT_ANALYSIS_SQL = _LAPS_STOPS + """
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_ms
FROM (SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
             1 + (SELECT count(DISTINCT s.lap) FROM current_stops s
                  WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint
      FROM current_laps l) t
GROUP BY race_id, driver_id, stint"""

PIT_STOP_TEAM_SEASON_SQL = RACE_RESULTS_SQL + "," + CURRENT_STOPS_CTE + """
SELECT rr.race_year, rr.team, count(*) AS stop_count, avg(s.milliseconds) AS mean_ms,
       min(s.milliseconds) AS best_ms
FROM current_stops s JOIN race_results rr ON s.race_id = rr.race_id AND s.driver_id = rr.driver_id
GROUP BY rr.race_year, rr.team"""

PIT_STRATEGY_PER_RACE_SQL = "WITH" + CURRENT_STOPS_CTE + """
SELECT race_id, driver_id, count(*) AS stop_count, sum(milliseconds) AS total_pit_ms,
       min(lap) AS first_stop_lap,
       list(lap ORDER BY TRY_CAST(stop AS INTEGER) NULLS FIRST, lap NULLS FIRST) AS stop_laps
FROM current_stops GROUP BY race_id, driver_id"""

CONSTRUCTOR_PIT_EFFICIENCY_SQL = RACE_RESULTS_SQL + "," + CURRENT_STOPS_CTE + """,
timed AS (SELECT rr.race_year, rr.team, s.milliseconds
          FROM current_stops s JOIN race_results rr ON s.race_id = rr.race_id AND s.driver_id = rr.driver_id
          WHERE s.milliseconds IS NOT NULL),
med AS (SELECT race_year, team, median(milliseconds) AS median_ms FROM timed GROUP BY race_year, team)
SELECT t.race_year, t.team, count(*) AS stop_count, m.median_ms,
       avg(CASE WHEN t.milliseconds > 2 * m.median_ms THEN 1.0 ELSE 0.0 END) AS slow_share
FROM timed t JOIN med m ON t.race_year = m.race_year AND t.team = m.team
GROUP BY t.race_year, t.team, m.median_ms"""

PIT_STOP_OUTLIERS_SQL = "WITH" + CURRENT_STOPS_CTE + """,
timed AS (SELECT s.*, ra.year AS race_year FROM current_stops s JOIN races ra ON s.race_id = ra.raceId
          WHERE s.milliseconds IS NOT NULL),
med AS (SELECT race_year, median(milliseconds) AS season_median_ms FROM timed GROUP BY race_year)
SELECT t.race_id, t.driver_id, t.stop, t.race_year, t.milliseconds, m.season_median_ms,
       t.milliseconds / m.season_median_ms AS ratio
FROM timed t JOIN med m USING (race_year)
WHERE t.milliseconds > 3 * m.season_median_ms"""

CIRCUIT_PIT_LOSS_SQL = "WITH" + CURRENT_LAPS_CTE + "," + CURRENT_STOPS_CTE + """,
clean AS (
  SELECT race_id, driver_id, avg(milliseconds) AS ms FROM current_laps l
  WHERE lap <> 1 AND milliseconds IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM current_stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND l.lap IN (s.lap, s.lap + 1))
  GROUP BY ALL)
SELECT r.circuitId AS circuit_id, r.year AS race_year, count(*) AS stop_laps,
       avg(a.milliseconds + b.milliseconds - 2 * c.ms) AS mean_loss_ms
FROM (SELECT DISTINCT race_id, driver_id, lap FROM current_stops) s
JOIN current_laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap
JOIN current_laps b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.lap + 1
JOIN clean c ON c.race_id = s.race_id AND c.driver_id = s.driver_id
JOIN races r ON r.raceId = s.race_id
WHERE a.milliseconds IS NOT NULL AND b.milliseconds IS NOT NULL AND r.year IS NOT NULL AND r.circuitId IS NOT NULL
GROUP BY ALL"""

NEUTRALISED_PERIODS_SQL = "WITH" + CURRENT_LAPS_CTE + """,
per_lap AS (SELECT race_id, lap, median(milliseconds) AS ms FROM current_laps WHERE milliseconds IS NOT NULL GROUP BY ALL),
slow AS (
  SELECT p.race_id, p.lap, p.ms, r.ms AS race_ms
  FROM per_lap p JOIN (SELECT race_id, median(ms) AS ms FROM per_lap GROUP BY race_id) r USING (race_id)
  WHERE 5 * p.ms >= 6 * r.ms),
starts AS (SELECT race_id, lap FROM slow a WHERE NOT EXISTS (SELECT 1 FROM slow b WHERE b.race_id = a.race_id AND b.lap = a.lap - 1)),
periods AS (SELECT s.*, (SELECT max(lap) FROM starts t WHERE t.race_id = s.race_id AND t.lap <= s.lap) AS first_lap FROM slow s)
SELECT race_id, first_lap, max(lap) AS last_lap, avg(ms) / min(race_ms) AS slowdown
FROM periods GROUP BY race_id, first_lap HAVING count(*) > 1"""
