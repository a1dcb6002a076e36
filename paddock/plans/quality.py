"""Input quality: casts of raw text, NULL profiles, quarantine, orphans, faulty
classifications and conflicting names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import UNKNOWN
from paddock.plans import shape
from paddock.plans.feed_sql import CALCULATED_RACE_RESULTS_SQL, RESULTS_SQL


def altitude_as_double(untyped_circuits: DataFrame) -> DataFrame:
    """Circuit id text and altitude text as a double; NULL for NULL, empty or
    unreadable text (the unknown marker, for one). Nothing raises."""
    return untyped_circuits.select(
        F.col("circuitId").alias("circuit_id"),
        F.trim(F.col("alt")).try_cast("double").alias("altitude"))


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and unknown markers per column and drop of one raw table.

    One aggregation pass per table: every column's counts are computed in the
    same grouped aggregate, then unpivoted. Nested struct fields are profiled
    as ``parent.child``; a NULL parent counts as NULL for its fields.
    ``file_date`` is the row's drop for per-race tables and NULL otherwise.
    """
    has_drop = "file_date" in df.columns
    cols: list[tuple[str, F.Column, bool]] = []
    for f in df.schema.fields:
        if f.name == "file_date":
            continue
        cols.append((f.name, F.col(f.name), isinstance(f.dataType, T.StringType)))
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                cols.append((f"{f.name}.{sub.name}", F.col(f.name).getField(sub.name),
                             isinstance(sub.dataType, T.StringType)))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, c, is_text) in enumerate(cols):
        aggs.append(F.count(F.when(c.isNull(), True)).alias(f"_n{i}"))
        if is_text:
            aggs.append(F.count(F.when((c == F.lit(UNKNOWN)) | (c == F.lit("")), True)).alias(f"_m{i}"))
    group = [F.col("file_date")] if has_drop else [F.lit(None).cast("string").alias("file_date")]
    counts = df.groupBy(*group).agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                        (F.col(f"_m{i}") if is_text else F.lit(None).cast("bigint")).alias("marker"))
               for i, (name, _, is_text) in enumerate(cols)]
    return (counts.select("file_date", F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
                  .select(F.lit(table_name).alias("table_name"), "e.column_name", "file_date", "rows",
                          "e.nulls", "e.marker"))


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``null_profile`` of every raw table, stacked."""
    out = None
    for name, df in tables.items():
        p = null_profile(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def quarantine_bad_rows(raw_results: DataFrame) -> DataFrame:
    """Raw result rows that cannot be loaded: file_date, resultId, the raceId
    text unchanged and the first failing rule. Repeats stay."""
    return shape.quarantined_results(raw_results).select("file_date", "resultId", "raceId", "reason")


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Processed results lacking a race, circuit, driver or constructor.

    Each flag is checked on its own; a NULL id counts as missing. Left joins
    against the distinct key sets of the snapshot tables, so each join's
    right side holds one row per key.
    """
    race = (races.select("race_id", "circuit_id")
                 .join(circuits.select("circuit_id", F.lit(True).alias("_c")), "circuit_id", "left")
                 .select("race_id", F.lit(True).alias("_r"), F.coalesce("_c", F.lit(False)).alias("_rc")))
    drv = drivers.select("driver_id").distinct().withColumn("_d", F.lit(True))
    con = constructors.select("constructor_id").distinct().withColumn("_k", F.lit(True))
    flagged = (results.select("result_id", "race_id", "driver_id", "constructor_id")
                      .join(race, "race_id", "left")
                      .join(drv, "driver_id", "left")
                      .join(con, "constructor_id", "left")
                      .select("result_id", "race_id",
                              F.col("_r").isNull().alias("missing_race"),
                              (F.col("_r").isNotNull() & ~F.col("_rc")).alias("missing_circuit"),
                              F.col("_d").isNull().alias("missing_driver"),
                              F.col("_k").isNull().alias("missing_constructor")))
    return flagged.where(F.col("missing_race") | F.col("missing_circuit") | F.col("missing_driver")
                         | F.col("missing_constructor"))


def race_integrity(results: DataFrame) -> DataFrame:
    """Races whose stored classification looks wrong, with the kinds of fault:
    not one winner, shared or missing places, a driver listed twice.

    Counts alone show a hole: with places 1 to n all held, there are n distinct
    ones. Rows are first counted per place and per driver, so the counts of a
    race stay few.
    """
    places = (results.groupBy("race_id", "position").agg(F.count(F.lit(1)).alias("n")).groupBy("race_id").agg(
        F.sum(F.when(F.col("position").isNotNull(), F.col("n")).otherwise(0)).alias("classified"),
        F.sum(F.when(F.col("position") == 1, F.col("n")).otherwise(0)).alias("winners"),
        F.count(F.when(F.col("position").isNotNull() & (F.col("n") > 1), 1)).alias("shared_positions"),
        F.greatest(F.coalesce(F.max("position"), F.lit(0)) - F.count(F.when(F.col("position") >= 1, 1)), F.lit(0)).alias("missing_positions")))
    repeated = (results.where(F.col("driver_id").isNotNull()).groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("n"))
                       .where("n > 1").groupBy("race_id").agg(F.count(F.lit(1)).alias("repeated_drivers")))
    return (places.join(repeated, "race_id", "left").fillna(0, ["repeated_drivers"])
                  .where("winners != 1 OR shared_positions > 0 OR missing_positions > 0 OR repeated_drivers > 0"))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without their letter case, extra white space and ways to store an
    accent. Spark has no function for the last, and names are few."""
    return names.map(lambda n: None if n is None else " ".join(unicodedata.normalize("NFC", n.lower()).split()))


def driver_name_conflicts(drivers: DataFrame, scored: DataFrame) -> DataFrame:
    """Drivers whose name another driver has too, however it is spelled. With
    one spelling, rankings by name merge the group; with several, they split it."""
    named = drivers.where(F.col("name").isNotNull()).select("driver_id", F.col("name").alias("driver_name"), plain_name("name").alias("_plain"))
    groups = (named.groupBy("_plain").agg(F.min("driver_id").alias("group_id"), F.countDistinct("driver_id").alias("group_size"),
                                          F.countDistinct("driver_name").alias("spellings")).where("group_size > 1"))
    finishes = scored.groupBy("driver_id").agg(F.count(F.lit(1)).alias("scored_finishes"))
    return (named.join(groups, "_plain").join(finishes, "driver_id", "left").fillna(0, ["scored_finishes"])
                 .select("driver_id", "driver_name", "group_id", "group_size", "spellings", "scored_finishes"))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

RACE_INTEGRITY_REPORT_SQL = RESULTS_SQL + """,
places AS (SELECT race_id, position, count(*) AS n FROM current_results WHERE position IS NOT NULL GROUP BY ALL),
faults AS (
  SELECT race_id, coalesce((SELECT sum(n) FROM places p WHERE p.race_id = r.race_id), 0) AS classified,
         coalesce((SELECT sum(n) FROM places p WHERE p.race_id = r.race_id AND position = 1), 0) AS winners,
         (SELECT count(*) FROM places p WHERE p.race_id = r.race_id AND n > 1) AS shared_positions,
         (SELECT count(*) FROM range(1, 1 + coalesce((SELECT max(position) FROM places p WHERE p.race_id = r.race_id), 0)) t(k)
          WHERE k NOT IN (SELECT position FROM places p WHERE p.race_id = r.race_id)) AS missing_positions,
         (SELECT count(*) FROM (SELECT driver_id FROM current_results c WHERE c.race_id = r.race_id AND driver_id IS NOT NULL
                                GROUP BY driver_id HAVING count(*) > 1) d) AS repeated_drivers
  FROM (SELECT DISTINCT race_id FROM current_results) r)
SELECT * FROM faults WHERE winners <> 1 OR shared_positions > 0 OR missing_positions > 0 OR repeated_drivers > 0"""

DRIVER_NAME_CONFLICTS_SQL = CALCULATED_RACE_RESULTS_SQL.rstrip() + r""",
named AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
         trim(regexp_replace(nfc_normalize(lower(name.forename || ' ' || name.surname)), '\s+', ' ', 'g')) AS plain
  FROM drivers WHERE name.forename IS NOT NULL AND name.surname IS NOT NULL),
groups AS (SELECT plain, min(driver_id) AS group_id, count(*) AS group_size, count(DISTINCT driver_name) AS spellings
           FROM named GROUP BY plain HAVING count(*) > 1)
SELECT driver_id, driver_name, group_id, group_size, spellings,
       (SELECT count(*) FROM calculated_race_results c WHERE c.driver_id = n.driver_id) AS scored_finishes
FROM named n JOIN groups USING (plain)"""

QUARANTINE_BAD_ROWS_SQL = """
SELECT file_date, resultId, raceId,
       CASE WHEN TRY_CAST(trim(raceId) AS BIGINT) IS NULL THEN 'bad_race_id'
            ELSE 'null_result_id' END AS reason
FROM results
WHERE TRY_CAST(trim(raceId) AS BIGINT) IS NULL OR resultId IS NULL"""

ORPHAN_RESULTS_REPORT_SQL = RESULTS_SQL + """,
flags AS (
  SELECT r.result_id, r.race_id,
         NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.race_id) AS missing_race,
         EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.race_id)
           AND NOT EXISTS (SELECT 1 FROM races ra JOIN circuits c ON ra.circuitId = c.circuitId
                           WHERE ra.raceId = r.race_id) AS missing_circuit,
         NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driver_id) AS missing_driver,
         NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = r.constructor_id)
           AS missing_constructor
  FROM current_results r)
SELECT * FROM flags WHERE missing_race OR missing_circuit OR missing_driver OR missing_constructor"""
