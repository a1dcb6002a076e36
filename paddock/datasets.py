"""Declared schemas, file layouts, renames and keys of the eight feed datasets.

A *drop* is one dated delivery of the feed. Four datasets are full snapshots
(circuits, races, constructors, drivers) and are replaced whole by every drop;
the four per-race datasets (results, pit_stops, lap_times, qualifying) carry
only new or corrected rows and are upserted by key.

Integer ids are declared as bigint: the feed's id values outgrow 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw schemas, in the column order of the raw files (CSV binds by position).
# ---------------------------------------------------------------------------

CIRCUITS_RAW = T.StructType([
    T.StructField("circuitId", T.LongType(), False),
    T.StructField("circuitRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

RACES_RAW = T.StructType([
    T.StructField("raceId", T.LongType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("url", T.StringType()),
])

CONSTRUCTORS_RAW = T.StructType([
    T.StructField("constructorId", T.LongType()),
    T.StructField("constructorRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

DRIVER_NAME = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])

DRIVERS_RAW = T.StructType([
    T.StructField("driverId", T.LongType(), False),
    T.StructField("driverRef", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", DRIVER_NAME),
    T.StructField("dob", T.DateType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

# raceId arrives as text in the results feed; it is parsed on load.
RESULTS_RAW = T.StructType([
    T.StructField("resultId", T.LongType(), False),
    T.StructField("raceId", T.StringType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("positionOrder", T.IntegerType()),
    T.StructField("points", T.FloatType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
    T.StructField("fastestLap", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("fastestLapTime", T.StringType()),
    T.StructField("fastestLapSpeed", T.FloatType()),
    T.StructField("statusId", T.StringType()),
])

PIT_STOPS_RAW = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.StringType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

LAP_TIMES_RAW = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

QUALIFYING_RAW = T.StructType([
    T.StructField("qualifyId", T.LongType(), False),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
])


@dataclass(frozen=True)
class Dataset:
    """How one feed dataset is delivered, read and stored.

    ``file_format`` is one of ``csv`` (header row), ``csv_folder`` (folder of
    headerless split files), ``jsonl`` (one object per line), ``json_array``
    (one multi-line JSON document) and ``json_folder`` (folder of JSON
    documents). ``renames`` maps raw names to processed names; ``drop`` lists
    raw columns not kept. ``keys`` is the merge key of incremental tables and
    ``partition_by`` the storage partition column of the processed table.
    """

    name: str
    schema: T.StructType
    file_format: str
    file_name: str
    snapshot: bool
    renames: dict[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    partition_by: str | None = None


RACE_BUCKET = "race_bucket"

CIRCUITS = Dataset(
    "circuits", CIRCUITS_RAW, "csv", "circuits.csv", True,
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    drop=("url",), keys=("circuit_id",))

RACES = Dataset(
    "races", RACES_RAW, "csv", "races.csv", True,
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    drop=("date", "time", "url"), keys=("race_id",), partition_by="race_year")

CONSTRUCTORS = Dataset(
    "constructors", CONSTRUCTORS_RAW, "jsonl", "constructors.json", True,
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    drop=("url",), keys=("constructor_id",))

DRIVERS = Dataset(
    "drivers", DRIVERS_RAW, "jsonl", "drivers.json", True,
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    drop=("url",), keys=("driver_id",))

RESULTS = Dataset(
    "results", RESULTS_RAW, "jsonl", "results.json", False,
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    drop=("statusId",), keys=("result_id", "race_id"), partition_by=RACE_BUCKET)

PIT_STOPS = Dataset(
    "pit_stops", PIT_STOPS_RAW, "json_array", "pit_stops.json", False,
    renames={"raceId": "race_id", "driverId": "driver_id"},
    keys=("race_id", "driver_id", "stop"), partition_by=RACE_BUCKET)

LAP_TIMES = Dataset(
    "lap_times", LAP_TIMES_RAW, "csv_folder", "lap_times", False,
    renames={"raceId": "race_id", "driverId": "driver_id"},
    keys=("race_id", "driver_id", "lap"), partition_by=RACE_BUCKET)

QUALIFYING = Dataset(
    "qualifying", QUALIFYING_RAW, "json_folder", "qualifying", False,
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    keys=("qualify_id", "race_id"), partition_by=RACE_BUCKET)

ALL = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {d.name: d for d in ALL}
SNAPSHOTS = tuple(d for d in ALL if d.snapshot)
INCREMENTAL = tuple(d for d in ALL if not d.snapshot)
PRESENTED = (*(d.name for d in SNAPSHOTS), "results")  # all that the presentation layer is made from

# Presentation tables: merge keys and storage partition column.
PRESENTATION_KEYS = {
    "race_results": (("race_id", "driver_id"), RACE_BUCKET),
    "driver_standings": (("race_year", "driver_id"), "race_year"),
    "constructor_standings": (("race_year", "team"), "race_year"),
    "calculated_race_results": (("race_id", "driver_id"), RACE_BUCKET),
}

# Declared schema of the scored table, created empty before its first merge.
CALCULATED_RACE_RESULTS = T.StructType([
    T.StructField("race_year", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("calculated_points", T.IntegerType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
])

# Column order of the processed and presentation tables as readers see them.
# Storage puts a partition column last; readers get this order back, without
# the internal race_bucket column.
_LINEAGE = ("data_source", "file_date", "ingestion_date")
TABLE_COLUMNS = {
    "circuits": ("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
                 "altitude", *_LINEAGE),
    "races": ("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", *_LINEAGE),
    "constructors": ("constructor_id", "constructor_ref", "name", "nationality", *_LINEAGE),
    "drivers": ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", *_LINEAGE),
    "results": ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds",
                "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", *_LINEAGE),
    "pit_stops": ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", *_LINEAGE),
    "lap_times": ("race_id", "driver_id", "lap", "position", "time", "milliseconds", *_LINEAGE),
    "qualifying": ("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                   "q1", "q2", "q3", *_LINEAGE),
    "race_results": ("race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
                     "driver_name", "driver_number", "driver_nationality", "team", "grid",
                     "fastest_lap", "race_time", "points", "position", "file_date", "created_date"),
    "driver_standings": ("race_year", "driver_id", "driver_name", "driver_nationality",
                         "total_points", "wins", "rank"),
    "constructor_standings": ("race_year", "team", "total_points", "wins", "rank"),
    "calculated_race_results": tuple(CALCULATED_RACE_RESULTS.fieldNames()),
}
