"""Presentation rows: race results, season standings and scored finishes.

Pure DataFrame functions. The drop-by-drop refresh (``paddock.plans.refresh``)
and the whole-feed state (``paddock.plans.state``) both build on them.

Every join here is an inner equi-join on an id; the dimension tables are
snapshots that Spark broadcasts when its size estimate is under the
broadcast threshold and sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import position_points
from paddock.plans.feed_sql import CALCULATED_RACE_RESULTS_SQL, RACE_RESULTS_SQL, RESULTS_SQL

RACE_RESULT_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
    "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "points", "position", "file_date")


def race_result_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                     drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Processed result rows with race, circuit, driver and team attributes.

    Rows lacking any of the four partners are left out; non-finishers stay.
    ``driver_number`` is the driver's own number, not the result's.
    """
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    res = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points", "position", "file_date")
    return (res.join(race.join(circuit, "circuit_id"), "race_id")
               .join(driver, "driver_id")
               .join(team, "constructor_id")
               .select(*RACE_RESULT_COLUMNS))


SCORED_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id",
                  "position", "points", "calculated_points")


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                constructors: DataFrame, max_position: int = 10,
                whole_points: bool = True) -> DataFrame:
    """Top-ten finishes scored ``11 - position``; no circuit is needed.

    With ``whole_points`` the float points are truncated toward zero to an
    int, as the scored table stores them. A NULL position is no finish and is
    left out. ``file_date`` is carried through when present.
    """
    extra = [c for c in ("file_date",) if c in results.columns]
    points = F.col("points").cast("int") if whole_points else F.col("points")
    res = results.where(F.col("position") <= max_position)
    return (res.select("race_id", "driver_id", "constructor_id", "position", "points", *extra)
               .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
               .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                     "constructor_id")
               .join(races.select("race_id", "race_year"), "race_id")
               .select("race_year", "team_name", "driver_id", "driver_name", "race_id",
                       "position", points.alias("points"),
                       position_points("position").alias("calculated_points"), *extra))


def merged_scores(rows: DataFrame) -> DataFrame:
    """The scored table as merging each drop's ``scored_rows`` leaves it.

    Per (race_id, driver_id): season, team and driver name from the first
    drop that scored the pair, position and points from the latest one;
    rows never leave, so a finish later corrected out of the top ten
    keeps its old values. updated_date is set when a later drop matched.
    """
    first = F.struct("team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    now = F.current_timestamp()
    # The season is a property of the race in the one races snapshot, so
    # it can join the grouping key; a filter on seasons then reaches the
    # races scan instead of waiting for the aggregate.
    merged = rows.groupBy("race_id", "driver_id", "race_year").agg(
        F.min_by(first, "file_date").alias("f"), F.max_by(last, "file_date").alias("l"),
        F.count(F.lit(1)).alias("versions"))
    return merged.select(
        "race_year", "f.team_name", "driver_id", "f.driver_name", "race_id",
        "l.position", "l.points", "l.calculated_points", now.alias("created_date"),
        F.when(F.col("versions") > 1, now).cast("timestamp").alias("updated_date"))


def listing_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame, max_position: int = 10) -> DataFrame:
    """Top-ten finishes with season, team, driver, stored points and score.

    Joins circuits through the race as well, so a race at an unknown circuit
    is left out. Repeats stay.
    """
    race = races.select("race_id", "race_year", "circuit_id").join(
        circuits.select("circuit_id"), "circuit_id")
    return (results.where(F.col("position") <= max_position)
                   .select("race_id", "driver_id", "constructor_id", "position", "points")
                   .join(race, "race_id")
                   .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
                   .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                         "constructor_id")
                   .select("race_year", "team_name", "driver_name", "position", "points",
                           position_points("position").alias("calculated_points")))


def rebuilt_scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                        constructors: DataFrame) -> DataFrame:
    """Scored top-ten rows of all current results, with stored float points
    and no merge history: a finish corrected out of the top ten is absent."""
    return (scored_rows(results, races, drivers, constructors, whole_points=False)
            .select("race_year", "team_name", "driver_name", "position", "points",
                    "calculated_points"))


def drop_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons among one drop's race result rows."""
    return race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()


def affected_season_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every race result row of each season the drop touched, from any drop.

    A semi-join to the drop's distinct seasons; the season list is one row
    per season, so Spark broadcasts it.
    """
    seasons = drop_seasons(race_results, file_date)
    return race_results.join(F.broadcast(seasons), "race_year", "left_semi")


def _standings(rows: DataFrame, group: list[str]) -> DataFrame:
    agg = rows.groupBy(*group).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"))
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(),
                                                F.col("wins").desc())
    return agg.withColumn("rank", F.dense_rank().over(w))


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season points, wins and dense rank per driver (id, name, nationality)."""
    return _standings(race_results, ["race_year", "driver_id", "driver_name", "driver_nationality"])


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season points, wins and dense rank per team name (exact text)."""
    return _standings(race_results, ["race_year", "team"])


def race_classification(race_results: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """One named race's rows in one season, highest points first."""
    return (race_results.where((F.col("race_year") == race_year) & (F.col("race_name") == race_name))
                        .select("race_id", "driver_id", "driver_name", "team", "grid", "position",
                                "points", "race_time")
                        .orderBy(F.col("points").desc_nulls_last()))


def standings_rows_per_season(standings: DataFrame) -> DataFrame:
    """Standings rows per season, newest season first."""
    return (standings.groupBy("race_year").agg(F.count(F.lit(1)).alias("row_count"))
                     .orderBy(F.col("race_year").desc()))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

RACE_RESULTS_TABLE_SQL = RACE_RESULTS_SQL + """
SELECT race_id, race_year, race_name, circuit_location, driver_id, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date
FROM race_results"""

CALCULATED_RACE_RESULTS_TABLE_SQL = CALCULATED_RACE_RESULTS_SQL + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points
FROM calculated_race_results"""

_STANDINGS = """
  sum(CAST(points AS DOUBLE)) AS total_points, count(CASE WHEN position = 1 THEN 1 END) AS wins"""

DRIVER_STANDINGS_SQL = RACE_RESULTS_SQL + f""",
agg AS (SELECT race_year, driver_id, driver_name, driver_nationality, {_STANDINGS}
        FROM race_results GROUP BY race_year, driver_id, driver_name, driver_nationality)
SELECT *, CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                  wins DESC) AS INTEGER) AS rank
FROM agg"""

CONSTRUCTOR_STANDINGS_SQL = RACE_RESULTS_SQL + f""",
agg AS (SELECT race_year, team, {_STANDINGS} FROM race_results GROUP BY race_year, team)
SELECT *, CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                  wins DESC) AS INTEGER) AS rank
FROM agg"""

STANDINGS_ROWS_PER_SEASON_SQL = RACE_RESULTS_SQL + """
SELECT race_year, count(*) AS row_count FROM (
  SELECT DISTINCT race_year, driver_id, driver_name, driver_nationality FROM race_results) t
GROUP BY race_year"""

DROP_SEASONS_SQL = RACE_RESULTS_SQL + """
SELECT DISTINCT race_year FROM race_results WHERE file_date = '2021-04-18'"""

AFFECTED_SEASON_ROWS_SQL = RACE_RESULTS_SQL + """
SELECT race_year, race_id, driver_id, driver_name, driver_nationality, team, points, position, file_date
FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-18')"""

SCORED_RESULTS_LISTING_SQL = RESULTS_SQL + """
SELECT ra.year AS race_year, c.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM current_results r
JOIN races ra ON r.race_id = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
JOIN drivers d ON r.driver_id = d.driverId
JOIN constructors c ON r.constructor_id = c.constructorId
WHERE r.position <= 10"""

REBUILD_SCORED_RESULTS_SQL = RESULTS_SQL + """
SELECT ra.year AS race_year, c.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM current_results r
JOIN races ra ON r.race_id = ra.raceId
JOIN drivers d ON r.driver_id = d.driverId
JOIN constructors c ON r.constructor_id = c.constructorId
WHERE r.position <= 10"""

MERGE_ROW_COUNTS_SQL = CALCULATED_RACE_RESULTS_SQL + """
SELECT 'target' AS side, count(*) AS row_count FROM calculated_race_results
UNION ALL
SELECT 'source', count(*) FROM scored WHERE file_date = '2021-04-18'"""
