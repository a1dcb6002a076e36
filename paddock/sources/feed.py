"""The racing feed stored as Parquet tables, one table per dataset.

In this layout each per-race table carries a ``file_date`` column naming the
drop that delivered the row, and the snapshot tables are the same in every
drop. Reads are lazy; filters on ``file_date`` and column selections reach
the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import datasets


class Feed:
    """The eight feed tables under one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Whole table with raw column names (and ``file_date`` if per-race)."""
        if name not in datasets.BY_NAME:
            raise KeyError(f"unknown feed table {name!r}")
        return self.spark.read.parquet(self.path(name))

    def drop(self, name: str, file_date: str) -> DataFrame:
        """One drop's rows of a dataset, without the ``file_date`` column.

        Snapshot tables are returned whole: every drop carries all of them.
        """
        df = self.table(name)
        if datasets.BY_NAME[name].snapshot:
            return df
        return df.where(F.col("file_date") == F.lit(file_date)).drop("file_date")

    @cached_property
    def drop_dates(self) -> list[str]:
        """Dates of all drops, ascending.

        One short list of distinct dates per table: a handful of values, the
        only thing brought to the driver.
        """
        dates: set[str] = set()
        for d in datasets.INCREMENTAL:
            rows = self.table(d.name).select("file_date").distinct().collect()
            dates.update(r[0] for r in rows if r[0] is not None)
        return sorted(dates)
