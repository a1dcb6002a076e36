"""Latest version of each key across drops, declared in one plan.

Loading drops in date order and upserting each by key leaves, for every key,
the row of the latest drop that sent it. The same state is one window over
the whole feed: partition by key, order by drop date descending, keep the
first row. Spark plans the ``row_number() == 1`` filter as a group limit, so
each map task keeps one row per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None,
                   version: str = "file_date", cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version``.

    ``order`` adds tie-breakers after ``version`` (descending); among rows
    equal in all of them one is kept, which is only well defined when such
    rows are copies. NULL key values group together.

    ``cluster_by`` (a subset of ``keys``) hash-partitions the rows by those
    columns first. The window is satisfied by that coarser partitioning, and
    so are later aggregations and windows keyed by the same columns, which
    then need no shuffle of their own.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), *(order or ()))
    return (df.withColumn("_latest", F.row_number().over(w))
              .where(F.col("_latest") == 1)
              .drop("_latest"))
