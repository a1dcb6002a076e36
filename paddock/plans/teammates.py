"""Teammate comparisons: who finished or qualified ahead within one team.

A meeting is two rows of one race for the same constructor with different
drivers and both positions known. Pairs are formed only inside one race and
one constructor, a group as small as the cars a team enters in a race, by an
equi-join on (race_id, constructor_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.feed_sql import CURRENT_QUALIFYING_CTE, RESULTS_SQL


def head_to_head(rows: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, constructor and driver pair (driver_a < driver_b):
    meetings and how often each was ahead. ``rows`` holds race_id,
    driver_id, constructor_id and position (results or qualifying)."""
    entries = (rows.where(F.col("position").isNotNull() & F.col("constructor_id").isNotNull()
                          & F.col("driver_id").isNotNull())
                   .select("race_id", "constructor_id", "driver_id", "position")
                   .join(races.select("race_id", "race_year"), "race_id"))
    a = entries.alias("a")
    b = entries.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                       F.col("position").alias("position_b"))
    pairs = (a.join(b, ["race_id", "constructor_id"])
              .where(F.col("driver_id") < F.col("driver_b")))
    return (pairs.groupBy("race_year", "constructor_id", F.col("driver_id").alias("driver_a"), "driver_b")
                 .agg(F.count(F.lit(1)).alias("meetings"),
                      F.count(F.when(F.col("position") < F.col("position_b"), True)).alias("a_ahead"),
                      F.count(F.when(F.col("position_b") < F.col("position"), True)).alias("b_ahead")))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

def _head_to_head_sql(source: str) -> str:
    return f"""
entries AS (SELECT e.race_id, e.constructor_id, e.driver_id, e.position, ra.year AS race_year
            FROM {source} e JOIN races ra ON e.race_id = ra.raceId
            WHERE e.position IS NOT NULL AND e.constructor_id IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS meetings, count(CASE WHEN a.position < b.position THEN 1 END) AS a_ahead,
       count(CASE WHEN b.position < a.position THEN 1 END) AS b_ahead
FROM entries a JOIN entries b
  ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id"""


TEAMMATE_HEAD_TO_HEAD_SQL = RESULTS_SQL + "," + _head_to_head_sql("current_results")
TEAMMATE_QUALIFYING_SQL = "WITH" + CURRENT_QUALIFYING_CTE + "," + _head_to_head_sql("current_qualifying")
