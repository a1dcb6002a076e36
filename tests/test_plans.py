"""Physical plans: no Python in report plans, pruned scans, partitioned windows."""

from __future__ import annotations

import pytest
from helpers import data_dir

from paddock import reports

PLAIN_REPORTS = [
    "dominant_drivers", "dominant_teams_era", "driver_season_trend", "top_driver_trend",
    "qualifying_vs_finish", "driver_career_summary", "nationality_wins", "retirement_rates",
    "fastest_laps_per_race", "driver_race_pace", "lap_position_changes", "lap_gap_to_leader",
    "stint_analysis", "clean_lap_pace", "pit_strategy_per_race", "qualifying_best_times",
    "teammate_head_to_head", "points_progression", "championship_leader_by_round",
    "approx_lap_time_quantiles", "pit_stop_outliers", "orphan_results_report", "raw_null_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_lap_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.laps_led(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,position:int,file_date:string>" in plan


def test_lap_statistics_shuffle_laps_once(spark):
    """Current laps come out partitioned by race and driver; the per-race
    and driver aggregate reuses that partitioning."""
    plan = _plan(reports.driver_race_pace(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_season_filter_reaches_the_scan(spark):
    """A season filter on the scored table is pushed to the races scan."""
    from pyspark.sql import functions as F

    scored = reports.state(spark, data_dir("sf0.001")).calculated_race_results()
    plan = _plan(scored.where(F.col("race_year") == 2010))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2010)" in plan


def test_a_drop_of_laps_is_shaped_and_checked_in_one_shuffle(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from paddock import datasets
    from paddock.plans.ingest import processed_rows

    raw = spark.createDataFrame([(1, 1, 1, 1, "1:30.000", 90000)], datasets.LAP_TIMES_RAW)
    rows = processed_rows(datasets.LAP_TIMES, raw, "test", "2021-03-21")
    keys = Window.partitionBy(datasets.RACE_BUCKET, *datasets.LAP_TIMES.keys)
    plan = _plan(rows.withColumn("copies", F.count(F.lit(1)).over(keys)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_total_is_not_repeated_for_every_race_it_holds_for(spark):
    """Few blocks make up a long stretch of races, and each race lies in just one."""
    from paddock.plans.progress import around, in_blocks

    races = spark.range(1, 1001).withColumnRenamed("id", "race").selectExpr("race", "1000L AS last")
    for first, last in ((1, 1000), (3, 998), (512, 512), (7, 8)):
        blocks = in_blocks(spark.createDataFrame([(first, last)], "_from bigint, _until bigint")).cache()
        assert blocks.count() <= 20
        met = around(races, "race", "last").join(blocks, ["_length", "_block"]).select("race").collect()
        assert sorted(r[0] for r in met) == list(range(first, last + 1))


def test_standings_of_a_season_are_ranked_by_many_tasks(spark):
    """Blocks of races are dealt out, not whole seasons."""
    plan = _plan(reports.season_rank_progression(spark, data_dir("sf0.001")))
    assert "hashpartitioning(_season" in plan and ", _block" in plan.split("Union")[0]
