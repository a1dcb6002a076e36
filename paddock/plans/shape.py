"""Raw rows to processed rows, one function per dataset.

These are pure DataFrame -> DataFrame steps shared by the drop-by-drop
pipeline (``paddock.plans.ingest``) and the whole-feed state
(``paddock.plans.state``). Reads and writes stay at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import datasets
from paddock.functions import full_name, parse_id, race_start_utc

PROCESSED_RESULT_COLUMNS = (
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
    "position_text", "position_order", "points", "laps", "time", "milliseconds",
    "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed")


def renamed(df: DataFrame, dataset: datasets.Dataset, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c).alias(dataset.renames.get(c, c))
            for c in dataset.schema.fieldNames() if c not in dataset.drop]
    return df.select(*cols, *extra)


def circuits(df: DataFrame) -> DataFrame:
    return renamed(df, datasets.CIRCUITS)


def races(df: DataFrame) -> DataFrame:
    """Race rows with the start timestamp built from date and time texts."""
    return df.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        race_start_utc("date", "time").alias("race_timestamp"))


def constructors(df: DataFrame) -> DataFrame:
    return renamed(df, datasets.CONSTRUCTORS)


def drivers(df: DataFrame) -> DataFrame:
    """Driver rows with the nested name flattened to one text."""
    return df.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        "number", "code", full_name("name.forename", "name.surname").alias("name"),
        "dob", "nationality")


BAD_RACE_ID = "bad_race_id"
NULL_RESULT_ID = "null_result_id"


def result_problem(df: DataFrame) -> Column:
    """Why a raw result row cannot be loaded, or NULL when it can.

    Only the first failing rule is reported.
    """
    return (F.when(parse_id("raceId").isNull(), F.lit(BAD_RACE_ID))
             .when(F.col("resultId").isNull(), F.lit(NULL_RESULT_ID)))


def quarantined_results(df: DataFrame) -> DataFrame:
    """Raw result rows that cannot be loaded, with their reason; repeats stay."""
    keep = [c for c in ("file_date",) if c in df.columns]
    return (df.withColumn("reason", result_problem(df))
              .where(F.col("reason").isNotNull())
              .select(*keep, "resultId", "raceId", "reason"))


def results(df: DataFrame, per: tuple[str, ...] = (), cluster: bool = False) -> DataFrame:
    """Loadable result rows of a drop, one per race and driver.

    Rows with an unreadable race id or no result id are left out (see
    ``quarantined_results``). Of the rows of one race and driver (a NULL
    driver id is one value) the lowest resultId is kept; exact repeats
    collapse with it. ``per`` adds grouping columns, such as ``file_date``
    when several drops are prepared at once. With ``cluster`` the rows come
    out hash-partitioned by race and driver, which later steps keyed by race
    and driver reuse without another shuffle.
    """
    good = (df.where(result_problem(df).isNull())
              .withColumn("race_id", parse_id("raceId")))
    if cluster:
        good = good.repartition("race_id", "driverId")
    w = Window.partitionBy(*per, "race_id", "driverId").orderBy("resultId")
    kept = good.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    cols = [F.col("race_id") if c == "raceId" else F.col(c).alias(datasets.RESULTS.renames.get(c, c))
            for c in datasets.RESULTS_RAW.fieldNames() if c != "statusId"]
    return kept.select(*cols, *per)


def pit_stops(df: DataFrame) -> DataFrame:
    """Distinct pit-stop rows, renamed."""
    extra = tuple(c for c in ("file_date", datasets.RACE_BUCKET) if c in df.columns)
    return renamed(df, datasets.PIT_STOPS, extra).distinct()


def lap_times(df: DataFrame) -> DataFrame:
    """Distinct lap rows, renamed."""
    extra = tuple(c for c in ("file_date", datasets.RACE_BUCKET) if c in df.columns)
    return renamed(df, datasets.LAP_TIMES, extra).distinct()


def qualifying(df: DataFrame) -> DataFrame:
    """Distinct qualifying rows, renamed."""
    extra = tuple(c for c in ("file_date", datasets.RACE_BUCKET) if c in df.columns)
    return renamed(df, datasets.QUALIFYING, extra).distinct()


def add_lineage(df: DataFrame, data_source: str, file_date: str | None = None,
                now: Column | None = None) -> DataFrame:
    """Add ``data_source``, ``file_date`` (unless already present) and the
    load timestamp ``ingestion_date``."""
    cols = {"data_source": F.lit(data_source)}
    if file_date is not None:
        cols["file_date"] = F.lit(file_date)
    cols["ingestion_date"] = now if now is not None else F.current_timestamp()
    return df.withColumns(cols)


SHAPERS = {
    "circuits": circuits, "races": races, "constructors": constructors, "drivers": drivers,
    "results": results, "pit_stops": pit_stops, "lap_times": lap_times, "qualifying": qualifying,
}
