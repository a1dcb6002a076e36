"""Raw readers: every layout round-trips through files; parse modes."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from paddock import datasets
from paddock.sources import (scan_csv, scan_csv_folder, scan_csv_inferred, scan_csv_untyped, scan_drop,
                             scan_json_folder, scan_json_lines, scan_json_multiline, scan_table_path)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


CIRCUITS = ("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
            '7,zürich,"Ring ""Nord""","Bad Ort, Süd",Land,46.25,-8.5,,http://x/a%20b\n'
            "8,bay,Bay Park,Bay,Land,1e-05,3.0,\\N,http://x\n")


def test_typed_csv_binds_by_position(spark, folder):
    p = _write(f"{folder}/c.csv", CIRCUITS)
    rows = scan_csv(spark, p, datasets.CIRCUITS_RAW).orderBy("circuitId").collect()
    assert rows[0]["name"] == 'Ring "Nord"' and rows[0]["location"] == "Bad Ort, Süd"
    assert rows[0]["alt"] is None and rows[1]["alt"] is None
    assert rows[1]["lat"] == 1e-05


def test_untyped_and_inferred_csv(spark, folder):
    p = _write(f"{folder}/c.csv", CIRCUITS)
    untyped = scan_csv_untyped(spark, p)
    assert all(t == "string" for _, t in untyped.dtypes)
    assert untyped.orderBy("circuitId").first()["lat"] == "46.25"
    inferred = dict(scan_csv_inferred(spark, p).dtypes)
    assert inferred["circuitId"] == "int" and inferred["lat"] == "double"


def test_csv_folder_ignores_other_files(spark, folder):
    _write(f"{folder}/laps/a.csv", "1,2,1,3,1:30.000,90000\n")
    _write(f"{folder}/laps/b.csv", "1,2,2,,1:31.000,91000\n")
    _write(f"{folder}/laps/readme.txt", "not,a,lap,row,at,all\n")
    rows = scan_csv_folder(spark, f"{folder}/laps", datasets.LAP_TIMES_RAW).orderBy("lap").collect()
    assert [r["lap"] for r in rows] == [1, 2] and rows[1]["position"] is None


def test_json_lines_nested_and_quoted_numbers(spark, folder):
    lines = [{"driverId": 1, "driverRef": "a", "number": "44", "code": "AAA",
              "name": {"forename": "Zoë", "surname": "Ó Dún "}, "dob": "1990-02-03",
              "nationality": "X", "url": "u"}]
    p = _write(f"{folder}/d.json", "\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n")
    row = scan_json_lines(spark, p, datasets.DRIVERS_RAW).first()
    assert row["name"]["surname"] == "Ó Dún " and row["number"] is None
    assert str(row["dob"]) == "1990-02-03"


def test_json_arrays_single_and_folder(spark, folder):
    stops = [{"raceId": 1, "driverId": 2, "stop": "1", "lap": 10, "time": "14:00:00",
              "duration": "1:02.500", "milliseconds": 62500}]
    p = _write(f"{folder}/p.json", json.dumps(stops, indent=2))
    assert scan_json_multiline(spark, p, datasets.PIT_STOPS_RAW).first()["duration"] == "1:02.500"
    q = [{"qualifyId": i, "raceId": 1, "driverId": i, "constructorId": 1, "number": i, "position": i,
          "q1": "1:29.000", "q2": None, "q3": ""} for i in (1, 2)]
    _write(f"{folder}/q/q1.json", json.dumps(q[:1], indent=2))
    _write(f"{folder}/q/q2.json", json.dumps(q[1:], indent=2))
    _write(f"{folder}/q/notes.md", "[]")
    assert scan_json_folder(spark, f"{folder}/q", datasets.QUALIFYING_RAW).count() == 2


def test_parse_modes(spark, folder):
    # A deliberately broken line, made up for the test.
    p = _write(f"{folder}/r.json", '{"resultId": 1, "raceId": "5", "points": "x"}\n{"resultId": 2, \n')
    permissive = scan_json_lines(spark, p, datasets.RESULTS_RAW).collect()
    assert len(permissive) == 2 and permissive[0]["points"] is None
    with pytest.raises((PySparkException, Exception)):
        scan_json_lines(spark, p, datasets.RESULTS_RAW, mode="FAILFAST").collect()


def test_missing_drop_raises(spark, folder):
    with pytest.raises(AnalysisException):
        scan_drop(spark, folder, "2021-01-01", datasets.RESULTS)


def test_table_path_round_trip(spark, folder):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    df.write.parquet(f"{folder}/t")
    assert sorted(map(tuple, scan_table_path(spark, f"{folder}/t").collect())) == [(1, "a"), (2, "b")]
