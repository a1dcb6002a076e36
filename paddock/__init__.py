"""paddock: a Spark-native analytics library for motor-racing results feeds.

The library loads dated drops of a racing results feed into typed tables,
keeps them current with repeatable upserts, derives race results and season
standings, and ranks drivers and teams across eras. Everything runs as
Spark DataFrame/SQL plans; the package layout is

- ``paddock.datasets``   declared schemas, renames and keys of every dataset
- ``paddock.sources``    readers for raw drops, the Parquet feed and the catalog
- ``paddock.functions``  column expressions (names, timestamps, lap-time text)
- ``paddock.operators``  upsert, merge, partition replacement, latest version,
                         distributed ranking
- ``paddock.plans``      ingestion and presentation jobs, analysis queries,
                         lap/pit statistics, graph and rating jobs
- ``paddock.streaming``  Structured Streaming ingestion and live tracking
- ``paddock.reports``    one entry point per report, taking (spark, feed_dir)
"""

__version__ = "0.1.0"
