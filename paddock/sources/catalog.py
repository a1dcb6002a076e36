"""Catalog layers: databases of raw external tables, processed tables and
presentation tables, each rooted at its own storage folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import datasets
from paddock.sources.raw import LAP_FILES, drop_path


@dataclass(frozen=True)
class Warehouse:
    """Where the three layers live.

    ``root`` is a storage folder shared by the cluster; ``prefix`` keeps
    several warehouses apart in one catalog. Table names come back qualified
    with the layer's database.
    """

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def raw(self, name: str) -> str:
        return f"{self.database('raw')}.{name}"

    def processed(self, name: str) -> str:
        return f"{self.database('processed')}.{name}"

    def presentation(self, name: str) -> str:
        return f"{self.database('presentation')}.{name}"


LAYERS = ("raw", "processed", "presentation")


def create_layer(spark: SparkSession, wh: Warehouse, layer: str) -> str:
    """Create the layer's database if missing, rooted at its folder."""
    db = wh.database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.location(layer)}'")
    return db


def reset_layer(spark: SparkSession, wh: Warehouse, layer: str) -> str:
    """Drop the layer's database with all its tables and recreate it empty."""
    spark.sql(f"DROP DATABASE IF EXISTS {wh.database(layer)} CASCADE")
    return create_layer(spark, wh, layer)


_RAW_OPTIONS = {
    "csv": {"header": "true", "escape": '"'},
    "csv_folder": {"header": "false", "escape": '"', "pathGlobFilter": LAP_FILES},
    "jsonl": {},
    "json_array": {"multiLine": "true"},
    "json_folder": {"multiLine": "true", "pathGlobFilter": "*.json"},
}


def register_raw_table(spark: SparkSession, wh: Warehouse, dataset: datasets.Dataset,
                       raw_root: str, file_date: str) -> str:
    """Drop and recreate one external raw table over a drop's files, with the
    dataset's declared schema."""
    create_layer(spark, wh, "raw")
    name = wh.raw(dataset.name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    source = "csv" if dataset.file_format.startswith("csv") else "json"
    spark.catalog.createTable(name, path=drop_path(raw_root, file_date, dataset),
                              source=source, schema=dataset.schema,
                              **_RAW_OPTIONS[dataset.file_format])
    return name


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: str | None = None) -> None:
    """Create an empty Parquet table with a declared schema if it is missing.

    The partition column, when given and not in the schema, is added last as
    bigint.
    """
    if spark.catalog.tableExists(name):
        return
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    if partition_by and partition_by not in schema.fieldNames():
        cols.append(f"`{partition_by}` bigint")
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet{parts}")


def layer_inventory(spark: SparkSession, wh: Warehouse,
                    layers: tuple[str, ...] = ("processed", "presentation")) -> DataFrame:
    """One row per table of the listed layers: layer, table_name and its
    partition column (NULL when unpartitioned). Temporary views are left out.
    Reads catalog metadata only."""
    rows = []
    for layer in layers:
        db = wh.database(layer)
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            cols = spark.catalog.listColumns(f"{db}.{t.name}")
            part = next((c.name for c in cols if c.isPartition), None)
            rows.append((layer, t.name, part))
    schema = "layer string, table_name string, partition_column string"
    return spark.createDataFrame(rows, schema)


def layer_counts(spark: SparkSession, wh: Warehouse,
                 layers: tuple[str, ...] = ("processed", "presentation")) -> DataFrame:
    """``layer, table_name, row_count`` of every table in the listed layers."""
    out = spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    for layer in layers:
        db = wh.database(layer)
        names = [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] if spark.catalog.databaseExists(db) else []
        for name in names:
            out = out.unionByName(spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
                                       .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return out
