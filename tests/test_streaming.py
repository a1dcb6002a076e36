"""Streaming jobs over a watched folder, with a stop and a restart.

The lap rows are made up for the test: drop 1 times laps 1-2, drop 2
re-times lap 2 (new position) and adds lap 3, and repeats one row.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from paddock.plans import ingest
from paddock.sources import Warehouse
from paddock.streaming import ingest as stream_ingest
from paddock.streaming import live

DROP_1 = "7,1,1,3,1:30.000,90000\n7,1,2,3,1:31.000,91000\n7,2,1,1,1:29.000,89000\n"
DROP_2 = "7,1,2,2,1:28.500,88500\n7,1,3,2,1:30.000,90000\n7,1,3,2,1:30.000,90000\n"


def _arrive(watch: str, date: str, text: str) -> None:
    folder = os.path.join(watch, date, "lap_times")
    os.makedirs(folder)
    with open(os.path.join(folder, "part_1.csv"), "w") as f:
        f.write(text)


def _run_twice(start) -> None:
    watch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrive(watch, "2021-03-21", DROP_1)
    start(watch, checkpoint).awaitTermination()
    _arrive(watch, "2021-03-28", DROP_2)
    start(watch, checkpoint).awaitTermination()


def _warehouse() -> Warehouse:
    return Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=f"s{uuid.uuid4().hex[:6]}_")


def test_lap_ingest_survives_restart(spark):
    wh = _warehouse()
    _run_twice(lambda w, c: stream_ingest.start_lap_times_ingest(spark, w, wh, c, "test"))
    rows = sorted((r["driver_id"], r["lap"], r["position"], r["milliseconds"], r["file_date"])
                  for r in ingest.processed_table(spark, wh, "lap_times").collect())
    assert rows == [(1, 1, 3, 90000, "2021-03-21"), (1, 2, 2, 88500, "2021-03-28"),
                    (1, 3, 2, 90000, "2021-03-28"), (2, 1, 1, 89000, "2021-03-21")]


def test_live_positions_follow_the_latest_drop(spark):
    wh = _warehouse()
    _run_twice(lambda w, c: live.start_live_positions(spark, w, wh, c))
    rows = sorted(tuple(r) for r in spark.table(wh.presentation("live_positions"))
                  .select("driver_id", "last_lap", "position", "laps_seen").collect())
    assert rows == [(1, 3, 2, 3), (2, 1, 1, 1)]


def test_live_positions_need_no_python_per_driver(spark):
    laps = spark.createDataFrame([(7, 1, 1, None, "1:30.000", 90000, "2021-03-21"), (7, 1, 1, 4, "1:30.000", 90000, "2021-03-28")],
                                 "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date string")
    running = live.live_positions(laps)
    assert "Pandas" not in running._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in running.collect()] == [(7, 1, 1, 4, 1)]
