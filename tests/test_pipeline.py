"""Drop-by-drop pipeline on a small scenario written as raw files.

Three drops cover half points, a driver entered twice in one race, an
unknown driver, a finish corrected out of the top ten, a tie on points that
wins decide, and a replay of the last drop. The rows are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from paddock import datasets
from paddock.operators import DuplicateKeyError, upsert
from paddock.plans import ingest, refresh, reloads
from paddock.sources import Warehouse, layer_inventory
from paddock.sources.catalog import create_layer, reset_layer

DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")

RESULTS = {
    "2021-03-21": [(1, "1", 1, 1, 1, 4.5), (2, "1", 2, 2, 2, 3.0), (3, "1", 2, 1, None, 0.0),
                   (4, "1", 3, 2, 11, 0.0), (5, "1", 4, 1, None, 0.0)],
    "2021-03-28": [(6, "2", 1, 1, 1, 25.0), (7, "2", 2, 2, 2, 18.0), (8, "2", 3, 2, 10, 1.0),
                   (9, "2", 99, 1, 3, 15.0), (11, "\\N", 1, 1, 5, 10.0)],
    "2021-04-18": [(8, "2", 3, 2, 11, 0.0), (10, " 3", 2, 2, 3, 7.0)],
}


def _write_drop(root: str, date: str) -> None:
    folder = os.path.join(root, date)
    os.makedirs(os.path.join(folder, "lap_times"))
    os.makedirs(os.path.join(folder, "qualifying"))
    with open(os.path.join(folder, "circuits.csv"), "w") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                '1,ring,Test Ring,"Ringtown, North",Nowhere,1.5,-2.25,,http://x\n')
    with open(os.path.join(folder, "races.csv"), "w") as f:
        f.write("raceId,year,round,circuitId,name,date,time,url\n"
                "1,2020,1,1,Opening Race,2020-07-05,\\N,http://x\n"
                "2,2021,1,1,Spring Race,2021-03-28,15:00:00,http://x\n"
                "3,2021,2,1,Late Race,2021-04-18,13:00,http://x\n")
    with open(os.path.join(folder, "constructors.json"), "w") as f:
        for cid, name in ((1, "Red"), (2, "Blue")):
            f.write(json.dumps({"constructorId": cid, "constructorRef": name.lower(), "name": name,
                                "nationality": "X", "url": "http://x"}) + "\n")
    with open(os.path.join(folder, "drivers.json"), "w") as f:
        for did in (1, 2, 3, 4):
            fore = None if did == 4 else f"First{did}"
            f.write(json.dumps({"driverId": did, "driverRef": f"d{did}", "number": did, "code": "AAA",
                                "name": {"forename": fore, "surname": f"Last{did}"},
                                "dob": "1990-01-01", "nationality": "X", "url": "http://x"}) + "\n")
    with open(os.path.join(folder, "results.json"), "w") as f:
        for rid, race, drv, con, pos, pts in RESULTS[date]:
            f.write(json.dumps({"resultId": rid, "raceId": race, "driverId": drv, "constructorId": con,
                                "number": drv, "grid": drv, "position": pos,
                                "positionText": str(pos) if pos else "R", "positionOrder": rid,
                                "points": pts, "laps": 50, "time": None, "milliseconds": None,
                                "fastestLap": None, "rank": None, "fastestLapTime": None,
                                "fastestLapSpeed": None, "statusId": "1"}) + "\n")
    with open(os.path.join(folder, "pit_stops.json"), "w") as f:
        json.dump([{"raceId": 1, "driverId": 1, "stop": "1", "lap": 10, "time": "14:00:00",
                    "duration": "22.1", "milliseconds": 22100}], f, indent=2)
    with open(os.path.join(folder, "lap_times", "lap_times_split_1.csv"), "w") as f:
        f.write("1,1,1,1,1:30.000,90000\n1,1,1,1,1:30.000,90000\n1,2,1,2,1:31.000,91000\n")
    with open(os.path.join(folder, "lap_times", "notes.txt"), "w") as f:
        f.write("not data\n")
    with open(os.path.join(folder, "qualifying", "qualifying_split_1.json"), "w") as f:
        json.dump([{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 1,
                    "position": 1, "q1": "1:29.000", "q2": "\\N", "q3": ""}], f, indent=2)


@pytest.fixture(scope="module")
def scenario(spark):
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in DROPS:
        _write_drop(raw, d)
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="golden_")
    refresh.run_drops(spark, wh, raw, list(DROPS), "test")
    return raw, wh


def _rows(spark, wh, name, cols, layer="presentation"):
    get = refresh.presentation_table if layer == "presentation" else ingest.processed_table
    return sorted(tuple(r) for r in get(spark, wh, name).select(*cols).collect())


def test_results_and_race_results(spark, scenario):
    _, wh = scenario
    results = _rows(spark, wh, "results", ["result_id", "race_id", "position", "file_date"], "processed")
    assert [r[0] for r in results] == [1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert (8, 2, 11, "2021-04-18") in results
    rr = refresh.presentation_table(spark, wh, "race_results")
    assert rr.count() == 8
    race1 = rr.where("race_id = 1").select("race_date").distinct().collect()
    assert [r[0] for r in race1] == [None]
    assert rr.where("driver_id = 4").select("driver_name").first()[0] is None
    assert rr.where("race_id = 3").select("race_date").first()[0] is None


def test_standings(spark, scenario):
    _, wh = scenario
    assert _rows(spark, wh, "driver_standings", ["race_year", "driver_id", "total_points", "wins", "rank"]) == [
        (2020, 1, 4.5, 1, 1), (2020, 2, 3.0, 0, 2), (2020, 3, 0.0, 0, 3), (2020, 4, 0.0, 0, 3),
        (2021, 1, 25.0, 1, 1), (2021, 2, 25.0, 0, 2), (2021, 3, 0.0, 0, 3)]
    assert _rows(spark, wh, "constructor_standings", ["race_year", "team", "total_points", "wins", "rank"]) == [
        (2020, "Blue", 3.0, 0, 2), (2020, "Red", 4.5, 1, 1), (2021, "Blue", 25.0, 0, 2), (2021, "Red", 25.0, 1, 1)]


def test_scored_table_keeps_stale_rows(spark, scenario):
    _, wh = scenario
    assert _rows(spark, wh, "calculated_race_results",
                 ["race_id", "driver_id", "position", "points", "calculated_points"]) == [
        (1, 1, 1, 4, 10), (1, 2, 2, 3, 9), (2, 1, 1, 25, 10), (2, 2, 2, 18, 9), (2, 3, 10, 1, 1),
        (3, 2, 3, 7, 8)]
    calc = refresh.presentation_table(spark, wh, "calculated_race_results")
    assert calc.where("updated_date IS NOT NULL").count() == 0


def test_other_datasets(spark, scenario):
    _, wh = scenario
    assert ingest.processed_table(spark, wh, "lap_times").count() == 2
    assert ingest.processed_table(spark, wh, "pit_stops").count() == 1
    q = ingest.processed_table(spark, wh, "qualifying").select("q1", "q2", "q3").first()
    assert tuple(q) == ("1:29.000", "\\N", "")
    circuit = ingest.processed_table(spark, wh, "circuits").first()
    assert circuit["location"] == "Ringtown, North" and circuit["altitude"] is None
    quarantined = spark.read.schema("resultId bigint, raceId string, reason string, file_date string") \
        .parquet(ingest.quarantine_path(wh)).collect()
    assert [(r["resultId"], r["reason"]) for r in quarantined] == [(11, "bad_race_id")]


def test_inventory(spark, scenario):
    _, wh = scenario
    inv = {(r[0], r[1]): r[2] for r in layer_inventory(spark, wh).collect()}
    assert inv[("processed", "races")] == "race_year"
    assert inv[("processed", "drivers")] is None
    assert inv[("presentation", "driver_standings")] == "race_year"
    assert len(inv) == 12


def test_replay_changes_nothing_but_audit_times(spark, scenario):
    raw, wh = scenario
    snap = {n: sorted(map(tuple, ingest.processed_table(spark, wh, n).drop("ingestion_date").collect()))
            for n in ("results", "lap_times", "pit_stops", "qualifying", "races")}
    before = _rows(spark, wh, "driver_standings", ["race_year", "driver_id", "total_points", "wins", "rank"])
    refresh.run_drops(spark, wh, raw, [DROPS[-1]], "test")
    for n, rows in snap.items():
        assert sorted(map(tuple, ingest.processed_table(spark, wh, n).drop("ingestion_date").collect())) == rows
    assert _rows(spark, wh, "driver_standings",
                 ["race_year", "driver_id", "total_points", "wins", "rank"]) == before
    calc = refresh.presentation_table(spark, wh, "calculated_race_results")
    assert calc.count() == 6
    # The replayed drop scores only race 3's entry, which now counts as matched.
    assert [tuple(r) for r in calc.where("updated_date IS NOT NULL").select("race_id", "driver_id").collect()] == [(3, 2)]


def test_missing_drop_writes_nothing(spark, scenario):
    raw, wh = scenario
    before = ingest.processed_table(spark, wh, "results").count()
    with pytest.raises(Exception):
        ingest.ingest_drop(spark, wh, raw, "2021-05-01", "test")
    assert ingest.processed_table(spark, wh, "results").count() == before


def test_repeated_keys_raise_before_writing(spark, scenario):
    _, wh = scenario
    table = wh.processed("lap_times")
    before = spark.table(table).count()
    dup = spark.table(table).limit(1)
    with pytest.raises(DuplicateKeyError):
        upsert(spark, dup.unionByName(dup), table, ("race_id", "driver_id", "lap"), "race_bucket")
    assert spark.table(table).count() == before


AUDIT = ("ingestion_date", "created_date", "updated_date")


def _contents(spark, wh):
    tables = {d: ingest.processed_table(spark, wh, d) for d in
              ("circuits", "races", "constructors", "drivers", "results", "lap_times", "pit_stops", "qualifying")}
    tables |= {n: refresh.presentation_table(spark, wh, n) for n in refresh.PRESENTATION_TABLES}
    return {n: sorted((tuple(r) for r in t.drop(*AUDIT).collect()), key=repr) for n, t in tables.items()}


def _loaded(spark, raw, prefix, dates):
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=prefix)
    # Buckets of one race each, so that the drops touch different ones.
    refresh.run_drops(spark, wh, raw, dates, "test", bucket_width=1)
    return wh


def test_a_faulty_drop_is_left_out_whole(spark, scenario):
    """The second drop gets a pit stop without a driver, made up for the test."""
    good, _ = scenario
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for date in DROPS:
        _write_drop(raw, date)
    with open(os.path.join(raw, DROPS[1], "pit_stops.json"), "w") as f:
        json.dump([{"raceId": 2, "driverId": None, "stop": "1", "lap": 3, "time": "14:00:00", "duration": "20.0", "milliseconds": 20000}], f)
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="sound_")
    refused = refresh.run_sound_drops(spark, wh, raw, list(DROPS), "test", bucket_width=1)
    assert list(refused) == [DROPS[1]] and "pit_stops" in refused[DROPS[1]]
    assert _contents(spark, wh) == _contents(spark, _loaded(spark, good, "sound_only_", [DROPS[0], DROPS[2]]))
    with pytest.raises(DuplicateKeyError):
        refresh.run_drops(spark, wh, raw, [DROPS[1]], "test")


def _by_key(spark, wh):
    """Each table's rows by key, without load times and lineage."""
    left_out = {*AUDIT, "file_date", "data_source"}
    tables = {d.name: (ingest.processed_table(spark, wh, d.name), d.keys) for d in datasets.ALL}
    tables |= {n: (refresh.presentation_table(spark, wh, n), keys) for n, (keys, _) in datasets.PRESENTATION_KEYS.items()}
    return {n: {tuple(r[k] for k in keys): [r[c] for c in t.columns if c not in left_out] for r in t.collect()}
            for n, (t, keys) in tables.items()}


def test_dropping_and_appending_keeps_the_other_races_of_a_bucket(spark):
    """The results are made up for the test."""
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="reload_")
    create_layer(spark, wh, "processed")
    table = wh.processed("results_reload")
    blank = {f: None for f in datasets.RESULTS_RAW.fieldNames()}

    def load(date, *sent):
        rows = [tuple((blank | {"resultId": i, "raceId": race, "driverId": i}).values()) for i, race in sent]
        reloads.load_results_drop_append(spark, table, spark.createDataFrame(rows, datasets.RESULTS_RAW), date)

    load("2021-03-21", (1, "1"), (2, "1"), (3, "2"), (4, "70"))
    for _ in range(2):
        load("2021-03-28", (5, "1"), (6, "70"))
        assert sorted((r["race_id"], r["result_id"]) for r in spark.table(table).collect()) == [(1, 5), (2, 3), (70, 6)]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2
