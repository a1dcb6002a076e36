"""Who was dominant: averages of the scored top-ten table by driver or team.

All queries read the scored table (``calculated_race_results``) and return
the grouping columns, then ``total_races`` (scored finishes, not starts),
``total_points`` and ``avg_points``. Grouping is by name as exact text:
namesakes merge and NULL names form one group.

Two number styles exist. *Decimal* queries aggregate the score as
decimal(14,2), giving a decimal(24,2) sum and a decimal(18,6) mean rounded
half up; ranks use that six-decimal value. *Plain* queries give a bigint
sum and a double mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import scored_decimal
from paddock.operators import gapped_rank
from paddock.plans.feed_sql import CALCULATED_RACE_RESULTS_SQL

ENTITY = {"driver": ("driver_name", "driver_name"), "team": ("team_name", "team")}


def _stats(decimal: bool) -> list[Column]:
    pts = scored_decimal("calculated_points") if decimal else F.col("calculated_points")
    total = F.sum(pts) if decimal else F.sum(pts).cast("bigint")
    return [F.count(F.lit(1)).alias("total_races"), total.alias("total_points"),
            F.avg(pts).alias("avg_points")]


def _in_years(scored: DataFrame, first: int | None, last: int | None) -> DataFrame:
    if first is not None:
        scored = scored.where(F.col("race_year") >= first)
    return scored if last is None else scored.where(F.col("race_year") <= last)


def dominance(scored: DataFrame, entity: str, min_races: int, decimal: bool,
              first: int | None = None, last: int | None = None) -> DataFrame:
    """Per name: scored finishes, total and mean score; groups with at least
    ``min_races`` rows (counted inside the season range, if given), best
    mean first."""
    src, out = ENTITY[entity]
    return (_in_years(scored, first, last)
            .groupBy(F.col(src).alias(out)).agg(*_stats(decimal))
            .where(F.col("total_races") >= min_races)
            .orderBy(F.col("avg_points").desc()))


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance(scored, "driver", min_races, decimal=True)


def dominant_drivers_era(scored: DataFrame, first: int = 2010, last: int = 2023,
                         min_races: int = 50) -> DataFrame:
    return dominance(scored, "driver", min_races, decimal=True, first=first, last=last)


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance(scored, "team", min_races, decimal=False)


def dominant_teams_era(scored: DataFrame, first: int = 2001, last: int = 2011,
                       min_races: int = 100) -> DataFrame:
    return dominance(scored, "team", min_races, decimal=False, first=first, last=last)


def ranked(scored: DataFrame, entity: str, min_races: int) -> DataFrame:
    """Decimal dominance with a gapped rank by the six-decimal mean.

    The rank is computed after the minimum filter, so removed names take no
    part; ties share a rank and the next one skips.
    """
    src, out = ENTITY[entity]
    kept = (scored.groupBy(F.col(src).alias(out)).agg(*_stats(True))
                  .where(F.col("total_races") >= min_races))
    return gapped_rank(kept, "avg_points", f"{entity}_rank").orderBy(F.col("avg_points").desc())


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, "driver", min_races)


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(scored, "team", min_races)


def season_trend(scored: DataFrame, entity: str) -> DataFrame:
    """Per season and name: plain count, sum and mean; no minimum."""
    src, out = ENTITY[entity]
    return (scored.groupBy("race_year", F.col(src).alias(out)).agg(*_stats(False))
                  .orderBy("race_year", F.col("avg_points").desc()))


def driver_season_trend(scored: DataFrame) -> DataFrame:
    return season_trend(scored, "driver")


def team_season_trend(scored: DataFrame) -> DataFrame:
    return season_trend(scored, "team")


def top_trend(scored: DataFrame, entity: str, k: int, min_races: int) -> DataFrame:
    """Season trend rows of the names ranked ``k`` or better overall.

    Ties at the cut are all kept. The rank filter over a global window plans
    as a group limit, so each task passes on only its own top rows before
    the single-partition ranking. The top names feed a semi-join; ties have
    no upper bound, so Spark chooses broadcast or shuffle from their measured
    size. A NULL name never matches.
    """
    src, out = ENTITY[entity]
    kept = (scored.groupBy(F.col(src).alias(out)).agg(*_stats(True))
                  .where(F.col("total_races") >= min_races))
    top = (kept.withColumn("_rank", F.rank().over(Window.orderBy(F.col("avg_points").desc())))
               .where(F.col("_rank") <= k).select(out))
    trend = season_trend(scored, entity)
    return (trend.join(top, out, "left_semi")
                 .select(*trend.columns)
                 .orderBy("race_year", F.col("avg_points").desc()))


def top_driver_trend(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_trend(scored, "driver", k, min_races)


def top_team_trend(scored: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_trend(scored, "team", k, min_races)


# Reference SQL (DuckDB dialect) for the queries above, over the feed tables
# registered as views under their own names. Decimal means are given as
# doubles rounded half up to six places: 11 - position is positive, so
# floor((2 * 10^6 * sum + n) / (2n)) / 10^6 is the rounded mean.

_DECIMAL_STATS = """count(*) AS total_races, sum(calculated_points) AS total_points,
         CAST((2000000 * sum(calculated_points) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000000
           AS avg_points"""
_PLAIN_STATS = """count(*) AS total_races, sum(calculated_points) AS total_points,
         avg(calculated_points) AS avg_points"""

DOMINANT_DRIVERS_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT driver_name, {_DECIMAL_STATS}
FROM calculated_race_results GROUP BY driver_name HAVING count(*) >= 50"""

DOMINANT_DRIVERS_ERA_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT driver_name, {_DECIMAL_STATS}
FROM calculated_race_results WHERE race_year BETWEEN 2010 AND 2023
GROUP BY driver_name HAVING count(*) >= 50"""

DOMINANT_TEAMS_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT team_name AS team, {_PLAIN_STATS}
FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 100"""

DOMINANT_TEAMS_ERA_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT team_name AS team, {_PLAIN_STATS}
FROM calculated_race_results WHERE race_year BETWEEN 2001 AND 2011
GROUP BY team_name HAVING count(*) >= 100"""

RANKED_DRIVERS_SQL = CALCULATED_RACE_RESULTS_SQL + f""",
kept AS (SELECT driver_name, {_DECIMAL_STATS}
         FROM calculated_race_results GROUP BY driver_name HAVING count(*) >= 50)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM kept"""

RANKED_TEAMS_SQL = CALCULATED_RACE_RESULTS_SQL + f""",
kept AS (SELECT team_name AS team, {_DECIMAL_STATS}
         FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 100)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM kept"""

DRIVER_SEASON_TREND_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT race_year, driver_name, {_PLAIN_STATS}
FROM calculated_race_results GROUP BY race_year, driver_name"""

TEAM_SEASON_TREND_SQL = CALCULATED_RACE_RESULTS_SQL + f"""
SELECT race_year, team_name AS team, {_PLAIN_STATS}
FROM calculated_race_results GROUP BY race_year, team_name"""

TOP_DRIVER_TREND_SQL = CALCULATED_RACE_RESULTS_SQL + f""",
kept AS (SELECT driver_name, {_DECIMAL_STATS}
         FROM calculated_race_results GROUP BY driver_name HAVING count(*) >= 50),
top AS (SELECT driver_name FROM (
          SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM kept) t WHERE r <= 10)
SELECT race_year, driver_name, {_PLAIN_STATS}
FROM calculated_race_results WHERE driver_name IN (SELECT driver_name FROM top)
GROUP BY race_year, driver_name"""

TOP_TEAM_TREND_SQL = CALCULATED_RACE_RESULTS_SQL + f""",
kept AS (SELECT team_name, {_DECIMAL_STATS}
         FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 100),
top AS (SELECT team_name FROM (
          SELECT team_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM kept) t WHERE r <= 5)
SELECT race_year, team_name AS team, {_PLAIN_STATS}
FROM calculated_race_results WHERE team_name IN (SELECT team_name FROM top)
GROUP BY race_year, team_name"""
