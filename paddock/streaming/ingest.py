"""Continuous ingestion of arriving drop files.

The watched folder holds drop folders as they arrive
(``<watch>/<file_date>/lap_times/*.csv``, ``<watch>/<file_date>/results.json``,
a file or a folder of files).
Each micro-batch is shaped like a batch load, reduced to the latest version
per key within the batch, and upserted with the drop date as the version, so
a replayed batch after a restart writes the same rows again and an older drop
never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock import datasets
from paddock.functions import race_bucket
from paddock.functions.columns import DEFAULT_BUCKET_WIDTH
from paddock.operators import latest_per_key, upsert
from paddock.operators.tables import stored_checked
from paddock.plans import ingest, refresh, shape
from paddock.sources.catalog import Warehouse, create_layer
from paddock.sources.raw import LAP_FILES, scan_drop

_DROP_DATE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _drop_date() -> F.Column:
    """The drop date named by the folder a row's file arrived in."""
    return F.regexp_extract(F.col("_metadata.file_path"), _DROP_DATE, 1)


def lap_files_stream(spark: SparkSession, watch_dir: str) -> DataFrame:
    """Raw lap rows of every drop folder's headerless split CSV files."""
    return (spark.readStream.schema(datasets.LAP_TIMES_RAW)
            .options(header=False, escape='"', pathGlobFilter=LAP_FILES)
            .csv(f"{watch_dir.rstrip('/')}/*/{datasets.LAP_TIMES.file_name}")
            .withColumn("file_date", _drop_date()))


def results_files_stream(spark: SparkSession, watch_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw result rows of every drop folder's JSON-lines results, one or
    more files a drop."""
    return (spark.readStream.schema(datasets.RESULTS_RAW)
            .option("maxFilesPerTrigger", files_per_batch)
            .json(f"{watch_dir.rstrip('/')}/*/{datasets.RESULTS.file_name}")
            .withColumn("file_date", _drop_date()))


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def upsert_latest(spark: SparkSession, rows: DataFrame, table: str, dataset: datasets.Dataset) -> None:
    """Upsert the latest version per key. The rows are stored first, so that a
    micro-batch is computed once."""
    part = dataset.partition_by
    latest = latest_per_key(rows, (part, *dataset.keys), cluster_by=(part,))
    kept, buckets = stored_checked(latest, dataset.keys, part, f"batch-{dataset.name}")
    upsert(spark, kept, table, dataset.keys, part, version="file_date", checked=buckets, within="race_id")


def lap_batch_loader(spark: SparkSession, wh: Warehouse, data_source: str,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Callable[[DataFrame, int], None]:
    """Upsert one micro-batch of raw lap rows into the processed lap table."""
    def load(batch: DataFrame, batch_id: int) -> None:
        rows = shape.renamed(batch, datasets.LAP_TIMES, ("file_date",))
        rows = shape.add_lineage(rows, data_source).withColumn(
            datasets.RACE_BUCKET, race_bucket("race_id", bucket_width))
        create_layer(spark, wh, "processed")
        upsert_latest(spark, rows, wh.processed("lap_times"), datasets.LAP_TIMES)
    return load


def start_lap_times_ingest(spark: SparkSession, watch_dir: str, wh: Warehouse, checkpoint: str,
                           data_source: str, available_now: bool = True) -> StreamingQuery:
    """Stream arriving lap files into the processed lap table."""
    return _start(lap_files_stream(spark, watch_dir), lap_batch_loader(spark, wh, data_source),
                  checkpoint, available_now, "lap_times_ingest")


def results_batch_loader(spark: SparkSession, watch_dir: str, wh: Warehouse, data_source: str,
                         refresh_standings: bool = False,
                         bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Callable[[DataFrame, int], None]:
    """Load every drop that a micro-batch has files of, in date order: keep one
    row per race and driver, upsert the latest version per key, and quarantine
    unreadable race ids. A drop's files may come in several batches, so the
    drop is read whole each time. With ``refresh_standings``, race results and
    driver standings are refreshed for each drop (the seasons it touches),
    which needs the snapshot tables already loaded."""
    def load(batch: DataFrame, batch_id: int) -> None:
        create_layer(spark, wh, "processed")
        if refresh_standings:
            create_layer(spark, wh, "presentation")
        # One value per drop in the batch.
        for (d,) in sorted(batch.select("file_date").distinct().collect()):
            raw = scan_drop(spark, watch_dir, d, datasets.RESULTS).withColumn("file_date", F.lit(d))
            rows = ingest.processed_rows(datasets.RESULTS, raw, data_source, bucket_width=bucket_width)
            upsert_latest(spark, rows, wh.processed("results"), datasets.RESULTS)
            ingest.write_quarantine(raw, wh, d)
            if refresh_standings:
                refresh.refresh_race_results(spark, wh, d, bucket_width=bucket_width)
                refresh.refresh_driver_standings(spark, wh, d)
    return load


def start_results_ingest(spark: SparkSession, watch_dir: str, wh: Warehouse, checkpoint: str,
                         data_source: str, refresh_standings: bool = False,
                         available_now: bool = True) -> StreamingQuery:
    """Stream arriving result files into the processed results table,
    optionally keeping driver standings current."""
    return _start(results_files_stream(spark, watch_dir),
                  results_batch_loader(spark, watch_dir, wh, data_source, refresh_standings),
                  checkpoint, available_now, "results_ingest")
