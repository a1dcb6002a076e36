"""Dominance, ranking and trend queries against reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_dir, duck, spark_rows

from paddock import reports
from paddock.plans import analysis

CASES = [
    ("dominant_drivers", analysis.DOMINANT_DRIVERS_SQL),
    ("dominant_drivers_era", analysis.DOMINANT_DRIVERS_ERA_SQL),
    ("dominant_teams", analysis.DOMINANT_TEAMS_SQL),
    ("dominant_teams_era", analysis.DOMINANT_TEAMS_ERA_SQL),
    ("ranked_drivers", analysis.RANKED_DRIVERS_SQL),
    ("ranked_teams", analysis.RANKED_TEAMS_SQL),
    ("driver_season_trend", analysis.DRIVER_SEASON_TREND_SQL),
    ("team_season_trend", analysis.TEAM_SEASON_TREND_SQL),
    ("top_driver_trend", analysis.TOP_DRIVER_TREND_SQL),
    ("top_team_trend", analysis.TOP_TEAM_TREND_SQL),
]


@pytest.mark.parametrize("feed", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, feed, name, sql):
    folder = data_dir(feed)
    actual = getattr(reports, name)(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(spark_rows(actual), expected)


def test_decimal_types(spark):
    df = reports.ranked_drivers(spark, data_dir("sf0.001"))
    types = dict(df.dtypes)
    assert types == {"driver_name": "string", "total_races": "bigint",
                     "total_points": "decimal(24,2)", "avg_points": "decimal(18,6)",
                     "driver_rank": "int"}
    plain = dict(reports.dominant_teams(spark, data_dir("sf0.001")).dtypes)
    assert plain == {"team": "string", "total_races": "bigint", "total_points": "bigint",
                     "avg_points": "double"}


def test_gapped_rank_blocks_equal_one_task_window(spark):
    """The block-wise rank equals the one-task window, ties and NULLs included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from paddock.operators import gapped_rank

    df = spark.range(5000).select(
        F.col("id"), F.when(F.col("id") % 97 == 0, F.lit(None))
                      .otherwise((F.col("id") * 7919 % 331).cast("double")).alias("v"))
    blocks = gapped_rank(df, "v", "r", blocks_per_unit=1)
    window = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert sorted(spark_rows(blocks.select("id", "r"))) == sorted(spark_rows(window.select("id", "r")))
