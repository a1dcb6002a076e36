"""Table operators: upsert, versioned upsert, column merge, partition replacement."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from paddock import datasets
from paddock.functions import race_bucket
from paddock.functions.columns import MAX_BUCKETS
from paddock.operators import DuplicateKeyError, merge_columns, replace_partitions, tables, upsert
from paddock.sources import Warehouse, create_layer, ensure_table


@pytest.fixture()
def wh(spark):
    w = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=f"op{uuid.uuid4().hex[:6]}_")
    create_layer(spark, w, "processed")
    return w


def _files(table_root: str, part: str) -> dict:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table_root}/{part}/*.parquet")}


def test_upsert_rewrites_only_touched_partitions(spark, wh):
    table = wh.processed("t")
    rows = spark.createDataFrame([(k, k // 10, f"v{k}") for k in range(40)], "k bigint, b bigint, v string")
    upsert(spark, rows, table, ("k",), "b")
    root = os.path.join(wh.location("processed"), "t")
    before = {b: _files(root, f"b={b}") for b in range(4)}
    change = spark.createDataFrame([(12, 1, "new"), (99, 1, "added")], "k bigint, b bigint, v string")
    upsert(spark, change, table, ("k",), "b")
    for b in (0, 2, 3):
        assert _files(root, f"b={b}") == before[b]
    got = dict((r["k"], r["v"]) for r in spark.table(table).collect())
    assert got[12] == "new" and got[99] == "added" and got[13] == "v13" and len(got) == 41


def test_upsert_with_version_keeps_newer_rows(spark, wh):
    table = wh.processed("v")
    schema = "k bigint, b bigint, v string, file_date string"
    upsert(spark, spark.createDataFrame([(1, 0, "new", "2021-04-18")], schema), table, ("k",), "b",
           version="file_date")
    upsert(spark, spark.createDataFrame([(1, 0, "old", "2021-03-21"), (2, 0, "x", "2021-03-21")], schema),
           table, ("k",), "b", version="file_date")
    assert sorted((r["k"], r["v"]) for r in spark.table(table).collect()) == [(1, "new"), (2, "x")]


def test_null_key_is_refused(spark, wh):
    table = wh.processed("n")
    rows = spark.createDataFrame([(None, 0, "a")], "k bigint, b bigint, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(spark, rows, table, ("k",), "b")
    assert not spark.catalog.tableExists(table)


def test_merge_updates_only_listed_columns(spark, wh):
    table = wh.processed("calc")
    ensure_table(spark, table, datasets.CALCULATED_RACE_RESULTS, datasets.RACE_BUCKET)
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
            "calculated_points", "race_bucket"]
    first = spark.createDataFrame([(2020, "Red", 1, "A B", 5, 2, 18, 9, 0)],
                                  "race_year int, team_name string, driver_id bigint, driver_name string, "
                                  "race_id bigint, position int, points int, calculated_points int, "
                                  "race_bucket bigint").select(*cols)
    merge_columns(spark, first, table, ("race_id", "driver_id"), ("position", "points", "calculated_points"),
                  "race_bucket", now=F.lit("2021-01-01 00:00:00").cast("timestamp"))
    correction = first.withColumn("team_name", F.lit("Blue")).withColumn("points", F.lit(None).cast("int"))
    merge_columns(spark, correction, table, ("race_id", "driver_id"),
                  ("position", "points", "calculated_points"), "race_bucket",
                  now=F.lit("2021-02-01 00:00:00").cast("timestamp"))
    row = spark.table(table).first()
    assert row["team_name"] == "Red" and row["points"] is None
    assert str(row["created_date"]) == "2021-01-01 00:00:00"
    assert str(row["updated_date"]) == "2021-02-01 00:00:00"


def test_replace_races_inside_buckets(spark, wh):
    table = wh.processed("r")
    schema = "race_id bigint, result_id bigint, race_bucket bigint"
    replace_partitions(spark, spark.createDataFrame([(1, 10, 0), (1, 11, 0), (2, 20, 0)], schema), table,
                       "race_bucket", replace_by="race_id")
    replace_partitions(spark, spark.createDataFrame([(1, 12, 0)], schema), table, "race_bucket",
                       replace_by="race_id")
    assert sorted((r[0], r[1]) for r in spark.table(table).select("race_id", "result_id").collect()) == [
        (1, 12), (2, 20)]


def test_upsert_with_nullable_season_key(spark, wh):
    table = wh.processed("s")
    schema = "race_year int, driver_id bigint, total double"
    upsert(spark, spark.createDataFrame([(None, 1, 1.0), (2020, 1, 2.0)], schema), table,
           ("race_year", "driver_id"), "race_year", nullable=("race_year",))
    upsert(spark, spark.createDataFrame([(None, 1, 5.0)], schema), table,
           ("race_year", "driver_id"), "race_year", nullable=("race_year",))
    got = sorted(((r[0] or 0), r[1], r[2]) for r in spark.table(table).select(
        "race_year", "driver_id", "total").collect())
    assert got == [(0, 1, 5.0), (2020, 1, 2.0)]


def test_buckets_stay_few_however_many_races(spark):
    buckets = spark.range(1_000_000).select(race_bucket("id").alias("b")).groupBy("b").count().collect()
    assert len(buckets) == MAX_BUCKETS
    near = spark.range(64, 128).select(race_bucket("id").alias("b")).distinct().collect()
    assert [r["b"] for r in near] == [1]


def test_upsert_shuffles_no_rows_of_other_races(spark, wh, monkeypatch):
    """Races 0 to 9 share a partition; the change sends rows of race 3 only."""
    table = wh.processed("w")
    schema = "race_id bigint, driver_id bigint, b bigint, v string"
    stored = [(race, driver, 0, "old") for race in range(10) for driver in range(5)]
    upsert(spark, spark.createDataFrame(stored, schema), table, ("race_id", "driver_id"), "b")
    gathered = []
    plain = tables.latest_per_key
    monkeypatch.setattr(tables, "latest_per_key", lambda df, *a, **k: (gathered.append(df.count()), plain(df, *a, **k))[1])
    change = spark.createDataFrame([(3, 1, 0, "new"), (3, 7, 0, "new")], schema)
    upsert(spark, change, table, ("race_id", "driver_id"), "b", within="race_id")
    assert gathered == [5 + 2]
    expected = [(r, d, b, "new" if (r, d) == (3, 1) else v) for r, d, b, v in stored] + [(3, 7, 0, "new")]
    got = spark.table(table).select("race_id", "driver_id", "b", "v").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_upsert_gathers_a_partition_of_many_files(spark, wh, monkeypatch):
    table = wh.processed("f")
    monkeypatch.setattr(tables, "MOST_FILES", 2)
    schema = "race_id bigint, b bigint"
    for race in range(6):
        upsert(spark, spark.createDataFrame([(race, 0)], schema), table, ("race_id",), "b", within="race_id")
        assert len(spark.table(table).inputFiles()) <= 3
    assert sorted(r["race_id"] for r in spark.table(table).collect()) == [*range(6)]


def test_merge_joins_no_rows_of_other_races(spark, wh, monkeypatch):
    """Races 0 to 9 share a partition; the change sends rows of race 3 only."""
    table = wh.processed("m")
    ensure_table(spark, table, datasets.CALCULATED_RACE_RESULTS, datasets.RACE_BUCKET)
    schema = ("race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, position int, "
              "points int, calculated_points int, race_bucket bigint")

    def merge(rows):
        merge_columns(spark, spark.createDataFrame(rows, schema), table, ("race_id", "driver_id"),
                      ("position", "points", "calculated_points"), "race_bucket", within="race_id")

    stored = [(2020, "Red", driver, "A B", race, driver, 5, 11 - driver, 0) for race in range(10) for driver in range(1, 6)]
    merge(stored)
    joined = []
    plain = tables._merged
    monkeypatch.setattr(tables, "_merged", lambda old, *a: (joined.append(old.count()), plain(old, *a))[1])
    merge([(2020, "Blue", 1, "A B", 3, 7, 5, 4, 0), (2020, "Blue", 8, "C D", 3, 1, 9, 10, 0)])
    assert joined == [5]
    expected = [(3, 1, "Red", 7, 4) if (race, driver) == (3, 1) else (race, driver, team, position, score)
                for _, team, driver, _, race, position, _, score, _ in stored] + [(3, 8, "Blue", 1, 10)]
    got = spark.table(table).select("race_id", "driver_id", "team_name", "position", "calculated_points").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert spark.table(table).where("updated_date IS NOT NULL").count() == 1


def test_copies_are_left_out_and_other_repeats_refused(spark):
    schema = "race_id bigint, b bigint, v string"

    def checked(*sent):
        rows = spark.createDataFrame(list(sent), schema).repartition("b")
        return tables.stored_checked(tables.one_per_key(rows, ("race_id",), "b"), ("race_id",), "b", "copies")

    rows, parts = checked((1, 0, "x"), (1, 0, "x"), (2, 1, None), (2, 1, None))
    assert sorted(map(tuple, rows.select("race_id", "b", "v").collect())) == [(1, 0, "x"), (2, 1, None)] and sorted(parts) == [0, 1]
    for bad in ([(1, 0, "x"), (1, 0, None)], [(None, 0, "x")]):
        with pytest.raises(DuplicateKeyError):
            checked(*bad)
