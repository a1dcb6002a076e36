"""Load one dated drop of raw files into the processed layer.

A drop is staged first: each dataset is shaped (repeats collapse, results keep
one row per race and driver, race-keyed rows get their storage bucket) and its
keys are checked. Race-keyed rows are parsed once and kept in the scratch folder.
A faulty drop is refused there, before any table changes.

Snapshot datasets then replace their table whole. Per-race datasets are
upserted by key, so only the buckets a drop touches are rewritten and a rerun of
the same drop changes nothing but load times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import datasets
from paddock.functions import parse_id, race_bucket
from paddock.functions.columns import DEFAULT_BUCKET_WIDTH
from paddock.operators import DuplicateKeyError, check_merge_keys, overwrite_table, upsert
from paddock.operators.tables import one_per_key, stored_checked
from paddock.plans import shape
from paddock.sources.catalog import Warehouse, create_layer
from paddock.sources.raw import scan_drop


def storage_bucket(dataset: datasets.Dataset, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """The storage bucket of a race-keyed dataset's raw rows."""
    return race_bucket(parse_id("raceId") if dataset.schema["raceId"].dataType == T.StringType() else "raceId", bucket_width)


def processed_rows(dataset: datasets.Dataset, raw: DataFrame, data_source: str, file_date: str | None = None,
                   now: Column | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH, marked: bool = False) -> DataFrame:
    """One drop's raw rows shaped into processed rows with lineage. Rows of several
    drops name theirs in a ``file_date`` column and are shaped drop by drop.

    Race-keyed rows get their storage bucket and come out hash-partitioned by it:
    shaping, the check of the keys and the write then share that one shuffle. With
    ``marked``, rows whose copies are left out also tell if their key is bad.
    """
    if dataset.partition_by != datasets.RACE_BUCKET:
        return shape.add_lineage(shape.SHAPERS[dataset.name](raw), data_source, file_date, now)
    raw = raw.withColumn(datasets.RACE_BUCKET, storage_bucket(dataset, bucket_width)).repartition(datasets.RACE_BUCKET)
    if dataset is datasets.RESULTS:
        shaped = shape.results(raw, per=(datasets.RACE_BUCKET, *(("file_date",) if file_date is None else ())))
    elif marked:
        shaped = one_per_key(shape.renamed(raw, dataset, (datasets.RACE_BUCKET,)), dataset.keys, datasets.RACE_BUCKET)
    else:
        shaped = shape.SHAPERS[dataset.name](raw)
    return shape.add_lineage(shaped, data_source, file_date, now)


def quarantine_path(wh: Warehouse, dataset: str = "results") -> str:
    """Folder beside the processed layer where unloadable rows are kept."""
    return f"{wh.root.rstrip('/')}/quarantine/{dataset}"


def write_quarantine(raw: DataFrame, wh: Warehouse, file_date: str) -> None:
    """Keep one drop's unloadable result rows, with their reason.

    Written by path, partitioned by drop, with a dynamic overwrite: a rerun
    replaces that drop's rows and leaves other drops alone.
    """
    bad = shape.quarantined_results(raw).withColumn("file_date", F.lit(file_date))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_date").parquet(quarantine_path(wh)))


@dataclass(frozen=True)
class StagedDrop:
    """A drop ready to load: per dataset its processed rows and, for race-keyed
    ones, the storage buckets they fall in; and the results as they were sent."""

    file_date: str
    rows: dict[str, DataFrame]
    buckets: dict[str, list]
    raw_results: DataFrame | None


def read_drop(spark: SparkSession, raw_root: str, file_date: str,
              names: tuple[str, ...] | None = None, mode: str = "PERMISSIVE") -> dict[str, DataFrame]:
    """Raw DataFrames of one drop. Listing is eager, so a missing drop folder
    raises here, before anything is written."""
    chosen = [datasets.BY_NAME[n] for n in names] if names else list(datasets.ALL)
    return {d.name: scan_drop(spark, raw_root, file_date, d, mode) for d in chosen}


def stage_drop(spark: SparkSession, raw_root: str, file_date: str, data_source: str,
               names: tuple[str, ...] | None = None, now: Column | None = None,
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> StagedDrop:
    """Parse, shape and check all eight datasets (or ``names``) of one drop.

    Writes to the scratch folder only. Raises DuplicateKeyError, naming the
    dataset, when a key is NULL or repeated.
    """
    raws = read_drop(spark, raw_root, file_date, names)
    rows, buckets = {}, {}
    for name, raw in raws.items():
        d = datasets.BY_NAME[name]
        shaped = processed_rows(d, raw, data_source, file_date, now, bucket_width, marked=True)
        try:
            if d.snapshot:  # small, so parsed again for the write
                rows[name], buckets[name] = shaped, check_merge_keys(shaped, d.keys)
            else:
                rows[name], buckets[name] = stored_checked(shaped, d.keys, d.partition_by, f"drop-{name}")
        except DuplicateKeyError as bad:
            raise DuplicateKeyError(f"drop {file_date}, {name}: {bad}") from bad
    return StagedDrop(file_date, rows, buckets, raws.get("results"))


def load_staged(spark: SparkSession, wh: Warehouse, drop: StagedDrop) -> None:
    """Write a staged drop into the processed tables, in dependency order.
    Creates the processed database if missing."""
    create_layer(spark, wh, "processed")
    for name, rows in drop.rows.items():
        d = datasets.BY_NAME[name]
        if d.snapshot:
            overwrite_table(rows, wh.processed(name), d.partition_by)
        else:
            upsert(spark, rows, wh.processed(name), d.keys, d.partition_by, checked=drop.buckets[name], within="race_id")
    if drop.raw_results is not None:
        write_quarantine(drop.raw_results, wh, drop.file_date)


def ingest_drop(spark: SparkSession, wh: Warehouse, raw_root: str, file_date: str,
                data_source: str, names: tuple[str, ...] | None = None,
                now: Column | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> StagedDrop:
    """Load all eight datasets (or ``names``) of one drop, and return what was loaded.

    A missing or faulty drop raises and changes no table.
    """
    drop = stage_drop(spark, raw_root, file_date, data_source, names, now, bucket_width)
    load_staged(spark, wh, drop)
    return drop


def processed_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A processed table in its declared column order, without the internal
    storage bucket column."""
    return spark.table(wh.processed(name)).select(*datasets.TABLE_COLUMNS[name])
