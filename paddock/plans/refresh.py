"""Refresh the presentation layer for one drop, after the drop is loaded.

Order matters: race results first, then the two standings (which read race
results), then the scored table (which reads the processed layer).

- race_results: the drop's processed result rows, joined to race, circuit,
  driver and team, upserted by (race_id, driver_id).
- driver_standings / constructor_standings: every season the drop touched is
  recomputed whole from race_results and replaced.
- calculated_race_results: the drop's top-ten finishes merged by
  (race_id, driver_id), updating only position, points and score.

Right after a load the drop's result rows are still at hand, and passing them on
as ``results`` saves searching all stored results for them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import datasets
from paddock.functions import race_bucket
from paddock.functions.columns import DEFAULT_BUCKET_WIDTH
from paddock.operators import DuplicateKeyError, merge_columns, replace_partitions, upsert
from paddock.operators.tables import check_merge_keys, partition_filter, stored_checked
from paddock.plans import presentation
from paddock.plans.ingest import ingest_drop
from paddock.session import stored
from paddock.sources.catalog import Warehouse, create_layer, ensure_table

log = logging.getLogger(__name__)

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")


def _dims(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    return {n: spark.table(wh.processed(n)) for n in ("races", "circuits", "drivers", "constructors")}


def drop_results(spark: SparkSession, wh: Warehouse, file_date: str) -> DataFrame:
    """Processed result rows delivered by one drop (pushed-down filter)."""
    return spark.table(wh.processed("results")).where(F.col("file_date") == F.lit(file_date))


def refresh_race_results(spark: SparkSession, wh: Warehouse, file_date: str,
                         now: Column | None = None,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH,
                         results: DataFrame | None = None) -> list:
    """Upsert one drop's race results; returns the seasons they belong to."""
    d = _dims(spark, wh)
    results = results if results is not None else drop_results(spark, wh, file_date)
    rows = presentation.race_result_rows(results, d["races"], d["circuits"], d["drivers"], d["constructors"])
    rows = rows.withColumns({
        "created_date": now if now is not None else F.current_timestamp(),
        datasets.RACE_BUCKET: race_bucket("race_id", bucket_width)})
    keys, part = datasets.PRESENTATION_KEYS["race_results"]
    rows, buckets = stored_checked(rows.repartition(part), keys, part, "drop-race-results")
    upsert(spark, rows, wh.presentation("race_results"), keys, part, checked=buckets, within="race_id")
    return [r[0] for r in rows.select("race_year").distinct().collect()]


def touched_seasons(spark: SparkSession, wh: Warehouse, file_date: str) -> list:
    """Seasons among one drop's race results: a short list (one value per
    season), used as a literal filter."""
    rr = spark.table(wh.presentation("race_results"))
    return [r[0] for r in presentation.drop_seasons(rr, file_date).collect()]


def refresh_standings(spark: SparkSession, wh: Warehouse, name: str, seasons: list) -> None:
    """Recompute one standings table for the listed seasons."""
    if not seasons:
        return
    rows = spark.table(wh.presentation("race_results")).where(partition_filter("race_year", seasons))
    build = presentation.driver_standings if name == "driver_standings" else presentation.constructor_standings
    keys, part = datasets.PRESENTATION_KEYS[name]
    # Races without a season form one season of their own, as in grouping. A
    # season is replaced whole, so entities that a correction removed go.
    standings = stored(build(rows), "drop-standings")
    check_merge_keys(standings, keys, nullable=("race_year",))
    replace_partitions(spark, standings, wh.presentation(name), part)


def refresh_driver_standings(spark: SparkSession, wh: Warehouse, file_date: str) -> None:
    refresh_standings(spark, wh, "driver_standings", touched_seasons(spark, wh, file_date))


def refresh_constructor_standings(spark: SparkSession, wh: Warehouse, file_date: str) -> None:
    refresh_standings(spark, wh, "constructor_standings", touched_seasons(spark, wh, file_date))


def refresh_calculated_race_results(spark: SparkSession, wh: Warehouse, file_date: str,
                                    now: Column | None = None,
                                    bucket_width: int = DEFAULT_BUCKET_WIDTH,
                                    results: DataFrame | None = None) -> None:
    """Create the scored table with its declared schema if missing, then merge
    the drop's scored rows into it."""
    table = wh.presentation("calculated_race_results")
    ensure_table(spark, table, datasets.CALCULATED_RACE_RESULTS, datasets.RACE_BUCKET)
    d = _dims(spark, wh)
    results = results if results is not None else drop_results(spark, wh, file_date)
    rows = presentation.scored_rows(results, d["races"], d["drivers"], d["constructors"])
    rows = rows.drop("file_date").withColumn(datasets.RACE_BUCKET, race_bucket("race_id", bucket_width))
    keys, part = datasets.PRESENTATION_KEYS["calculated_race_results"]
    rows, buckets = stored_checked(rows.repartition(part), keys, part, "drop-scores")
    merge_columns(spark, rows, table, keys, update=("position", "points", "calculated_points"),
                  partition_by=part, now=now, checked=buckets, within="race_id")


def refresh_presentation(spark: SparkSession, wh: Warehouse, file_date: str,
                         now: Column | None = None,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH,
                         results: DataFrame | None = None) -> None:
    """Refresh the four presentation tables for one drop, in dependency order.

    Creates the presentation database if missing.
    """
    create_layer(spark, wh, "presentation")
    seasons = refresh_race_results(spark, wh, file_date, now, bucket_width, results)
    for name in ("driver_standings", "constructor_standings"):
        refresh_standings(spark, wh, name, seasons)
    refresh_calculated_race_results(spark, wh, file_date, now, bucket_width, results)


def presentation_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A presentation table in its declared column order, without the
    internal storage bucket column."""
    return spark.table(wh.presentation(name)).select(*datasets.TABLE_COLUMNS[name])


def run_drops(spark: SparkSession, wh: Warehouse, raw_root: str, file_dates: list[str],
              data_source: str, bucket_width: int = DEFAULT_BUCKET_WIDTH, names: tuple[str, ...] | None = None) -> None:
    """Load and refresh each drop in ascending date order. A faulty drop raises
    and changes no table; earlier ones stay loaded.

    With ``names`` only these datasets are loaded. The refresh needs the results
    and the four snapshots (``datasets.PRESENTED``).
    """
    for d in sorted(file_dates):
        drop = ingest_drop(spark, wh, raw_root, d, data_source, names, bucket_width=bucket_width)
        refresh_presentation(spark, wh, d, bucket_width=bucket_width, results=drop.rows["results"])


def run_sound_drops(spark: SparkSession, wh: Warehouse, raw_root: str, file_dates: list[str],
                    data_source: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> dict[str, str]:
    """Like ``run_drops``, but a faulty drop is left out whole and the next one
    is loaded. Returns the refused drops' dates with the reason for each."""
    refused = {}
    for d in sorted(file_dates):
        try:
            run_drops(spark, wh, raw_root, [d], data_source, bucket_width)
        except DuplicateKeyError as reason:
            log.warning("refused: %s", reason)
            refused[d] = str(reason)
    return refused
