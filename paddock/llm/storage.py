"""Reading the corpus tables, and writing intermediate tables.

Intermediate tables go to the shared folder that ``spark.checkpoint.dir``
names, so a lost executor recomputes nothing that was already written. The
results read them lazily, so they stay until the cluster expires that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import scratch_folder

TEXTS_AT_ONCE = 500


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch folder and read back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after setting its session to read texts, and to pass them to
    Python, a few hundred at a time: the defaults of thousands hold too much
    text for small executors. The settings stay, as the texts are only read
    later."""
    for setting in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        docs.sparkSession.conf.set(setting, TEXTS_AT_ONCE)
    return docs
