"""Path-based Parquet exports with no catalog entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_partitioned(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Overwrite ``folder`` with ``df`` as Parquet, one sub-folder per
    ``partition_by`` value; a rerun replaces the content instead of adding.

    Rows are clustered by the partition column first, so each task writes
    few partition folders and each folder gets few files.
    """
    out = df.repartition(partition_by) if partition_by else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)


def read_partitioned(spark: SparkSession, folder: str, schema: T.StructType,
                     partition_by: str | None = None) -> DataFrame:
    """Read an export back with its schema, so a partition column of digits
    keeps its declared type instead of the inferred one; columns come back in
    the schema's order."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
