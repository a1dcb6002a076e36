"""Readers for raw feed files: CSV and JSON in the layouts the feed delivers.

CSV follows RFC 4180: a field holding the separator or a quote is quoted,
and a quote inside it is doubled.

Every reader takes a declared schema, so no extra pass infers types. Parsing
is permissive by default (a mistyped field becomes NULL and the row
survives); pass ``mode="FAILFAST"`` to make malformed input raise instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.datasets import Dataset


LAP_FILES = "{*.csv,*.csv.gz}"  # split files may come compressed


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             mode: str = "PERMISSIVE") -> DataFrame:
    """CSV with a header row; columns bind to the schema by position."""
    return spark.read.schema(schema).options(header=True, mode=mode, escape='"').csv(path)


def scan_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    glob: str = LAP_FILES, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless split CSV files of one folder; other files are ignored."""
    return (spark.read.schema(schema)
            .options(header=False, mode=mode, escape='"', pathGlobFilter=glob)
            .csv(folder))


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and every column kept as text."""
    return spark.read.options(header=True, escape='"').csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and types inferred by an extra pass."""
    return spark.read.options(header=True, inferSchema=True, escape='"').csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    mode: str = "PERMISSIVE") -> DataFrame:
    """One JSON object per line; a flat or nested schema, as a struct or DDL."""
    return spark.read.schema(schema).options(mode=mode).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType,
                        mode: str = "PERMISSIVE") -> DataFrame:
    """One JSON document (an array of objects) spanning many lines.

    A multi-line document cannot be split, so parallelism comes from the
    number of files.
    """
    return spark.read.schema(schema).options(multiLine=True, mode=mode).json(path)


def scan_json_folder(spark: SparkSession, folder: str, schema: T.StructType,
                     glob: str = "*.json", mode: str = "PERMISSIVE") -> DataFrame:
    """Folder of multi-line JSON documents; other files are ignored."""
    return (spark.read.schema(schema)
            .options(multiLine=True, mode=mode, pathGlobFilter=glob)
            .json(folder))


def drop_path(root: str, file_date: str, dataset: Dataset) -> str:
    """Location of one dataset inside the drop folder ``<root>/<file_date>/``."""
    return f"{root.rstrip('/')}/{file_date}/{dataset.file_name}"


def scan_dataset(spark: SparkSession, path: str, dataset: Dataset,
                 mode: str = "PERMISSIVE") -> DataFrame:
    """Read one dataset's raw file or folder with its declared schema."""
    fmt = dataset.file_format
    if fmt == "csv":
        return scan_csv(spark, path, dataset.schema, mode)
    if fmt == "csv_folder":
        return scan_csv_folder(spark, path, dataset.schema, mode=mode)
    if fmt == "jsonl":
        return scan_json_lines(spark, path, dataset.schema, mode)
    if fmt == "json_array":
        return scan_json_multiline(spark, path, dataset.schema, mode)
    if fmt == "json_folder":
        return scan_json_folder(spark, path, dataset.schema, mode=mode)
    raise ValueError(f"unknown file format {fmt!r} of dataset {dataset.name}")


def scan_drop(spark: SparkSession, root: str, file_date: str, dataset: Dataset,
              mode: str = "PERMISSIVE") -> DataFrame:
    """Read one dataset of one dated drop, and no other drop.

    File listing is eager, so a missing drop folder raises here, before any
    job writes.
    """
    return scan_dataset(spark, drop_path(root, file_date, dataset), dataset, mode)


def scan_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table read by location, with no catalog entry."""
    return spark.read.format(fmt).load(path)
