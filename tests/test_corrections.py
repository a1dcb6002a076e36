"""Corrections and odd values: deducted points, moved entries, huge times.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paddock import reports
from paddock.functions.columns import clock_to_ms
from paddock.operators import gapped_rank
from paddock.plans import analysis, progress, refresh
from paddock.sources import Warehouse, create_layer


def test_leader_changes_after_a_deduction(spark):
    points = {1: [(1, 25.0), (2, 18.0)], 2: [(1, -10.0), (3, 15.0)], 3: [(3, 3.0)], 4: [(1, 1.0), (2, None)]}
    rows = spark.createDataFrame([(2020, race, d, p) for race, rs in points.items() for d, p in rs],
                                 "race_year int, race_id int, driver_id int, points double")
    dates = spark.createDataFrame([(r, f"2020-01-0{r}") for r in points], "race_id int, race_date_text string")
    got = sorted(tuple(r) for r in progress.championship_leader_by_round(rows, dates).collect())
    assert got == [(2020, 1, 1, 25.0), (2020, 2, 2, 18.0), (2020, 3, 2, 18.0), (2020, 3, 3, 18.0),
                   (2020, 4, 2, 18.0), (2020, 4, 3, 18.0)]


def test_team_without_entries_leaves_the_standings(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="moved_")
    create_layer(spark, wh, "presentation")
    for date, team in (("2021-03-21", "Red"), ("2021-03-28", "Blue")):
        rows = spark.createDataFrame([(2021, 1, 1, team, 1, 25.0, date)],
                                     "race_year int, race_id int, driver_id int, team string, position int, "
                                     "points double, file_date string")
        rows.write.mode("overwrite").saveAsTable(wh.presentation("race_results"))
        refresh.refresh_constructor_standings(spark, wh, date)
    assert [r["team"] for r in spark.table(wh.presentation("constructor_standings")).collect()] == ["Blue"]


def test_times_beyond_the_integer_range_are_null(spark):
    rows = spark.createDataFrame([("40000:00.000",), ("99999999999999999999:00.000",), ("1:02.003",)], "t string")
    assert [r[0] for r in rows.select(clock_to_ms("t")).collect()] == [None, None, 62003]


def test_ranks_equal_a_window_over_all_rows(spark):
    rows = spark.range(500).select(F.when(F.col("id") % 50 > 0, (F.col("id") * 37 % 90) / 9 - 2).alias("v"))
    got = sorted(gapped_rank(rows, "v", "place").collect(), key=lambda r: r["place"])
    values = [r["v"] for r in got]
    assert [r["place"] for r in got] == [
        1 + sum(w is not None and (v is None or w > v) for w in values) for v in values]


def test_season_range_with_one_bound(spark):
    rows = spark.createDataFrame([(y, "A", "T", 5) for y in (2000, 2010, 2020)],
                                 "race_year int, driver_name string, team_name string, calculated_points int")
    count = lambda **years: analysis.dominance(rows, "driver", 1, False, **years).first()["total_races"]
    assert (count(first=2010), count(last=2000), count()) == (2, 1, 3)


def test_half_a_race_name_is_refused(spark):
    with pytest.raises(ValueError):
        reports.race_classification(spark, "unused", race_year=2020)
