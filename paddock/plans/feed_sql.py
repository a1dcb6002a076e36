"""Reference SQL (DuckDB dialect) for the whole-feed state.

The feed tables are registered as views under their own names. These common
table expressions state, in plain SQL, what the Spark plans of
``paddock.plans.state`` compute; the reference SQL of each query builds on
them, and tests compare the queries with it. Nothing here runs in Spark.
"""

PREPARED_RESULTS_SQL = """
prepared_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, TRY_CAST(trim(r.raceId) AS BIGINT) AS race_id,
           row_number() OVER (PARTITION BY r.file_date, TRY_CAST(trim(r.raceId) AS BIGINT), r.driverId
                              ORDER BY r.resultId) AS rn
    FROM results r
    WHERE TRY_CAST(trim(r.raceId) AS BIGINT) IS NOT NULL AND r.resultId IS NOT NULL) t
  WHERE rn = 1)"""

CALCULATED_RACE_RESULTS_SQL = "WITH" + PREPARED_RESULTS_SQL + """,
scored AS (
  SELECT p.race_id, p.driverId AS driver_id, p.file_date, ra.year AS race_year,
         c.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
         p.position, CAST(trunc(p.points) AS INTEGER) AS points,
         CAST(11 - p.position AS INTEGER) AS calculated_points
  FROM prepared_results p
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors c ON p.constructorId = c.constructorId
  JOIN races ra ON p.race_id = ra.raceId
  WHERE p.position <= 10),
calculated_race_results AS (
  SELECT arg_min_null(race_year, file_date) AS race_year, arg_min_null(team_name, file_date) AS team_name,
         driver_id, arg_min_null(driver_name, file_date) AS driver_name, race_id,
         arg_max_null(position, file_date) AS position, arg_max_null(points, file_date) AS points,
         arg_max_null(calculated_points, file_date) AS calculated_points, count(*) AS versions
  FROM scored GROUP BY race_id, driver_id)
"""

RACE_RESULTS_SQL = "WITH" + PREPARED_RESULTS_SQL + """,
joined AS (
  SELECT p.race_id, ra.year AS race_year, ra.name AS race_name, ci.location AS circuit_location,
         p.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, c.name AS team,
         p.grid, p.fastestLap AS fastest_lap, p.time AS race_time, p.points, p.position, p.file_date,
         ra.date AS race_date_text
  FROM prepared_results p
  JOIN races ra ON p.race_id = ra.raceId
  JOIN circuits ci ON ra.circuitId = ci.circuitId
  JOIN drivers d ON p.driverId = d.driverId
  JOIN constructors c ON p.constructorId = c.constructorId),
race_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn
    FROM joined) t WHERE rn = 1)
"""

CURRENT_RESULTS_CTE = """
current_results AS (
  SELECT * EXCLUDE (rn2) FROM (
    SELECT resultId AS result_id, race_id, driverId AS driver_id, constructorId AS constructor_id,
           number, grid, position, positionText AS position_text, positionOrder AS position_order,
           points, laps, time, milliseconds, fastestLap AS fastest_lap, rank,
           fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date,
           row_number() OVER (PARTITION BY resultId, race_id ORDER BY file_date DESC) AS rn2
    FROM prepared_results) t WHERE rn2 = 1)"""

CURRENT_LAPS_CTE = """
current_laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM lap_times) t WHERE rn = 1)"""

CURRENT_STOPS_CTE = """
current_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM pit_stops) t WHERE rn = 1)"""

CURRENT_QUALIFYING_CTE = """
current_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
        FROM qualifying) t WHERE rn = 1)"""

# Processed results after all drops.
RESULTS_SQL = "WITH" + PREPARED_RESULTS_SQL + "," + CURRENT_RESULTS_CTE + "\n"
