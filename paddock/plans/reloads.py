"""Other ways to reload results: whole-race replacement, drop-then-append,
and a one-statement rebuild of the scored table.

``load_results_replacing_races`` is the one to use at scale: it stores
results in race buckets and rewrites only the buckets a drop touches.
``load_results_drop_append`` takes the drop's races out of the same buckets
first and then appends its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import datasets
from paddock.functions import race_bucket
from paddock.functions.columns import DEFAULT_BUCKET_WIDTH
from paddock.operators import append_rows, replace_partitions
from paddock.operators.tables import replace_listed
from paddock.plans import presentation, shape
from paddock.plans.feed_sql import PREPARED_RESULTS_SQL
from paddock.session import stored
from paddock.sources.catalog import Warehouse, create_layer

RELOAD_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "position", "points",
                  "file_date")


def prepared_results(raw: DataFrame, file_date: str) -> DataFrame:
    """One drop's loadable results, one per race and driver, with the drop."""
    return shape.results(raw).withColumn("file_date", F.lit(file_date)).select(*RELOAD_COLUMNS)


def load_results_replacing_races(spark: SparkSession, table: str, raw: DataFrame, file_date: str,
                                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Every race present in the drop has all its stored rows replaced by the
    drop's rows; other races keep theirs. Creates the table on first load."""
    rows = prepared_results(raw, file_date).withColumn(
        datasets.RACE_BUCKET, race_bucket("race_id", bucket_width))
    replace_partitions(spark, rows, table, partition_by=datasets.RACE_BUCKET, replace_by="race_id")


def load_results_drop_append(spark: SparkSession, table: str, raw: DataFrame, file_date: str,
                             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Drop the stored rows of every race in the drop (missing ones are no
    error), then append the drop's rows. Running a drop twice gives the same
    table as running it once.

    Races share storage buckets: a bucket left without races is dropped, others
    keep their remaining races.
    """
    rows = prepared_results(raw, file_date).withColumn(datasets.RACE_BUCKET, race_bucket("race_id", bucket_width))
    rows = stored(rows, "reloaded-results")
    if spark.catalog.tableExists(table):
        races = rows.select("race_id").distinct()
        buckets = rows.select(datasets.RACE_BUCKET).distinct()
        kept = spark.table(table).join(buckets, datasets.RACE_BUCKET, "left_semi").join(races, "race_id", "left_anti")
        replace_listed(spark, kept, table, datasets.RACE_BUCKET, buckets)
    append_rows(rows, table, datasets.RACE_BUCKET)


def rebuild_scored_results(spark: SparkSession, wh: Warehouse, into: Warehouse | None = None,
                           name: str = "scored_results") -> str:
    """Drop the scored top-ten table and create it again from all current
    processed results in one statement, as Parquet; no merge history. The
    table goes to ``wh`` itself, or to another warehouse."""
    into = into or wh
    create_layer(spark, into, "presentation")
    table = into.presentation(name)
    dims = {n: spark.table(wh.processed(n)) for n in ("races", "drivers", "constructors")}
    rows = presentation.rebuilt_scored_rows(spark.table(wh.processed("results")), dims["races"],
                                            dims["drivers"], dims["constructors"])
    view = f"{wh.prefix}scored_source"
    rows.createOrReplaceTempView(view)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return table


def reload_table(spark: SparkSession, table: str) -> DataFrame:
    """A reloaded results table in its declared column order."""
    return spark.table(table).select(*RELOAD_COLUMNS)



# Reference SQL (DuckDB dialect, feed tables as views under their names): for
# each race, the prepared rows of the latest drop that contains the race.
RELOADED_RESULTS_SQL = "WITH" + PREPARED_RESULTS_SQL + """,
latest AS (SELECT race_id, max(file_date) AS file_date FROM prepared_results GROUP BY race_id)
SELECT p.resultId AS result_id, p.race_id, p.driverId AS driver_id, p.constructorId AS constructor_id,
       p.position, p.points, p.file_date
FROM prepared_results p JOIN latest l ON p.race_id = l.race_id AND p.file_date = l.file_date"""
