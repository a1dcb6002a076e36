"""Rank over a whole table without funnelling it through one task.

``rank() OVER (ORDER BY v DESC)`` with no partition runs in a single task.
Here rows are cut into blocks by value, so equal values always share a block.
Each block is ranked on its own, and a block's offset is the number of rows in
blocks of greater values: a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gapped_rank(df: DataFrame, value: str, rank_col: str, blocks_per_unit: int = 100) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows with a strictly greater
    ``value``; equal values share a rank and the next rank skips. NULL values
    rank last, as in ``ORDER BY value DESC``.

    ``blocks_per_unit`` should cut the range of values into at most some
    thousand blocks, as their offsets are summed in one task.
    """
    tagged = df.withColumn("_block", F.floor(F.col(value) * blocks_per_unit).cast("bigint"))
    greater = Window.orderBy(F.col("_of").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(F.col("_block").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
                     .select("_of", F.coalesce(F.sum("_n").over(greater), F.lit(0)).alias("_offset")))
    local = Window.partitionBy("_block").orderBy(F.col(value).desc_nulls_last())
    return (tagged.join(offsets, F.col("_block").eqNullSafe(F.col("_of")))
                  .withColumn(rank_col, (F.col("_offset") + F.rank().over(local)).cast("int"))
                  .drop("_block", "_of", "_offset"))
