"""Live running order: each driver's latest lap and position as laps stream in.

A streaming aggregation per (race_id, driver_id). Its state holds the lap
numbers seen (bounded by the laps of one race) and the newest (lap, drop) with
its position, so a lap re-timed in a later drop replaces the earlier position
and a repeated lap is counted once. Updated keys are upserted into a table after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock import datasets
from paddock.functions import race_bucket
from paddock.operators import upsert
from paddock.operators.tables import stored_checked
from paddock.plans.feed_sql import CURRENT_LAPS_CTE
from paddock.sources.catalog import Warehouse, create_layer
from paddock.streaming.ingest import lap_files_stream


def live_positions(laps: DataFrame) -> DataFrame:
    """Streaming running order from raw lap rows with a ``file_date``."""
    newest = F.max(F.when(F.col("lap").isNotNull(), F.struct("lap", "file_date", "position")))
    return (laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
                .agg(newest.alias("newest"), F.size(F.collect_set("lap")).cast("bigint").alias("laps_seen"))
                .select("race_id", "driver_id", F.col("newest.lap").alias("last_lap"), "newest.position", "laps_seen"))


def start_live_positions(spark: SparkSession, watch_dir: str, wh: Warehouse, checkpoint: str,
                         table: str = "live_positions", available_now: bool = True) -> StreamingQuery:
    """Track arriving lap files; the table holds one row per race and driver."""
    target = wh.presentation(table)

    def store(batch: DataFrame, batch_id: int) -> None:
        create_layer(spark, wh, "presentation")
        rows = batch.withColumn(datasets.RACE_BUCKET, race_bucket("race_id")).repartition(datasets.RACE_BUCKET)
        keys = ("race_id", "driver_id")
        rows, buckets = stored_checked(rows, keys, datasets.RACE_BUCKET, "batch-positions")  # computes the batch once
        upsert(spark, rows, target, keys, datasets.RACE_BUCKET, checked=buckets, within="race_id")

    writer = (live_positions(lap_files_stream(spark, watch_dir)).writeStream
              .queryName("live_positions").outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Reference SQL (DuckDB dialect, feed tables as views under their names) for
# the table after every drop has streamed.
LIVE_POSITIONS_SQL = "WITH" + CURRENT_LAPS_CTE + """
SELECT race_id, driver_id, max(lap) AS last_lap, arg_max_null(position, lap) AS position,
       count(DISTINCT lap) AS laps_seen
FROM current_laps GROUP BY race_id, driver_id"""
