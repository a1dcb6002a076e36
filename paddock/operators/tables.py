"""Keyed writes into partitioned Parquet catalog tables.

Stock Spark has no ``MERGE`` for Parquet tables. The upsert here restricts
itself to the storage partitions the incoming rows fall in: it reads only
those partitions, replaces matched keys, keeps the rest, and rewrites them
with a dynamic partition overwrite. Partitions the rows do not touch keep
their files. This is correct because every caller's partition column is a
function of its merge key.

Limits: one writer per table, and a crash during the final file commit can
leave a partition half replaced; rerunning the drop repairs it, since every
write here is idempotent for the same input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.latest import latest_per_key
from paddock.session import stored


class DuplicateKeyError(ValueError):
    """Incoming rows hold a NULL or repeated merge key."""


# Bytes of stored rows that one task copies. Sorted rows take up to 30 times as
# much memory as on disk, and a write sorts them by partition.
COPY_BYTES = "16m"

# Copying rows as they are keeps a partition's files apart, and each merge adds
# one. With more than this many per partition they are gathered again.
MOST_FILES = 16


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the duration of one write, restored afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _null_key(keys: Sequence[str], nullable: Sequence[str] = ()) -> Column:
    found = F.lit(False)
    for k in keys:
        if k not in nullable:
            found = found | F.col(k).isNull()
    return found


def one_per_key(df: DataFrame, keys: Sequence[str], partition_by: str) -> DataFrame:
    """Rows with their copies left out, in key order. ``_bad`` marks a key that
    is NULL or whose rows differ. Rows hash-partitioned by ``partition_by`` are
    not shuffled again, and one sort does it all."""
    by = (partition_by, *keys)
    values = F.struct(*[c for c in df.columns if c not in by])
    found = df.groupBy(*by).agg(F.min(values).alias("_low"), F.max(values).alias("_high"))
    return found.select(*by, "_low.*", (~F.col("_low").eqNullSafe(F.col("_high")) | _null_key(keys)).alias("_bad"))


def stored_checked(df: DataFrame, keys: Sequence[str], partition_by: str, name: str) -> tuple[DataFrame, list]:
    """Store rows in the scratch folder, partition by partition and in key order,
    and check their keys on the way. Returns the stored rows with their distinct
    ``partition_by`` values; raises as ``check_merge_keys`` does.

    Rows already hash-partitioned by ``partition_by`` are not shuffled again, and
    rows from ``one_per_key`` are marked already.
    """
    if "_bad" not in df.columns:
        copies = F.count(F.lit(1)).over(Window.partitionBy(partition_by, *keys))
        df = df.withColumn("_bad", (copies > 1) | _null_key(keys))
    rows = stored(df, name)
    parts = rows.groupBy(partition_by).agg(F.max("_bad").alias("_bad")).collect()
    if any(r["_bad"] for r in parts):
        bad = rows.where("_bad").select(*keys).first()
        raise DuplicateKeyError(f"merge key {tuple(keys)} is NULL or repeated: {bad.asDict()}")
    return rows.drop("_bad"), [r[partition_by] for r in parts]


def check_merge_keys(df: DataFrame, keys: Sequence[str], partition_by: str | None = None,
                     nullable: Sequence[str] = ()) -> list:
    """Raise DuplicateKeyError when a key column is NULL or a key repeats;
    return the distinct ``partition_by`` values of the rows (empty without it).

    Columns in ``nullable`` may be NULL; NULL then counts as one value. One
    job over the incoming rows only: a grouped count per key (combined
    map-side) rolled up to one row per storage partition, a short list.
    """
    null_key = _null_key(keys, nullable)
    part = [partition_by] if partition_by and partition_by not in keys else []
    per_key = (df.groupBy(*keys, *part)
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_bad", (F.col("_n") > 1) | null_key))
    if not partition_by:
        bad = per_key.where("_bad").limit(1).collect()
        if bad:
            raise DuplicateKeyError(f"merge key {tuple(keys)} is NULL or repeated: {bad[0].asDict()}")
        return []
    parts = per_key.groupBy(partition_by).agg(F.max(F.col("_bad").cast("int")).alias("_bad")).collect()
    if any(r["_bad"] for r in parts):
        bad = per_key.where("_bad").limit(1).collect()
        raise DuplicateKeyError(f"merge key {tuple(keys)} is NULL or repeated: {bad[0].asDict()}")
    return [r[partition_by] for r in parts]


def overwrite_table(df: DataFrame, table: str, partition_by: str | None = None, clustered: bool = False) -> None:
    """Replace a catalog table whole, partitioned or not (all partitions go).

    ``clustered`` says that the rows are stored partition by partition, as those
    of another table are; they are then copied without a shuffle.
    """
    if not partition_by:
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
        return
    rows = df if clustered else df.repartition(partition_by)
    with _setting(df.sparkSession, "spark.sql.files.maxPartitionBytes", COPY_BYTES):
        rows.write.mode("overwrite").format("parquet").partitionBy(partition_by).saveAsTable(table)


def partition_filter(column: str, values: Sequence) -> Column:
    """Rows whose ``column`` is one of ``values``; a None among the values
    selects NULLs, which ``isin`` alone never matches."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return cond | F.col(column).isNull() if len(present) < len(values) else cond


def _touched(df: DataFrame, partition_by: str) -> list:
    """Distinct partition values of the incoming rows: a short list (one value
    per storage partition touched), used as a literal filter so the target
    scan prunes every other partition."""
    return [r[0] for r in df.select(partition_by).distinct().collect()]


def _rewrite(spark: SparkSession, rows: DataFrame, table: str, partition_by: str, clustered: bool = False) -> None:
    """Make ``rows`` the content of the partitions they fall in.

    ``insertInto`` ignores the writer's overwrite option, so the session setting is used.
    """
    rows = rows.select(*spark.table(table).columns)
    with (_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
          _setting(spark, "spark.sql.files.maxPartitionBytes", COPY_BYTES)):
        (rows if clustered else rows.repartition(partition_by)).write.insertInto(table, overwrite=True)


def _split(target: DataFrame, df: DataFrame, within: str | None, parts: Sequence) -> tuple[DataFrame, DataFrame | None]:
    """Stored rows that incoming rows may match, and those that they cannot, as
    they share no value of ``within``. The latter are None if all rows have to
    be gathered by partition."""
    if within is None or len(target.inputFiles()) > MOST_FILES * len(parts):
        return target, None
    sent = F.broadcast(df.select(within).distinct())
    return target.join(sent, within, "left_semi"), target.join(sent, within, "left_anti")


def upsert(spark: SparkSession, df: DataFrame, table: str, keys: Sequence[str],
           partition_by: str, version: str | None = None, nullable: Sequence[str] = (),
           checked: Sequence | None = None, within: str | None = None) -> None:
    """Insert new keys, replace matched rows whole, keep all other rows.

    Creates the table, partitioned by ``partition_by``, on first use. Raises
    DuplicateKeyError before writing when the incoming keys are NULL or
    repeated, which makes replaying a drop idempotent. An empty input
    changes nothing.

    With ``version`` (a column such as the drop date), a matched row is
    replaced only by an incoming row of an equal or later version, so rows
    arriving out of order never overwrite newer ones. Key columns listed in
    ``nullable`` may hold NULL, which then matches NULL. For rows from
    ``stored_checked``, pass the partitions it returned as ``checked``.

    ``within`` names a key column that is never NULL and has few values among
    the incoming rows, such as the race. Stored rows with other values cannot
    match, and are copied without a shuffle.
    """
    parts = check_merge_keys(df, keys, partition_by, nullable) if checked is None else checked
    if not table_exists(spark, table):
        overwrite_table(df, table, partition_by, clustered=checked is not None)
        return
    if not parts:
        return
    target, others = _split(spark.table(table).where(partition_filter(partition_by, parts)), df, within, parts)
    both = target.withColumn("_incoming", F.lit(0)).unionByName(df.withColumn("_incoming", F.lit(1)))
    # One shuffle, by partition, serves the choice per key and the write; the
    # rows come out in key order, which keeps the files small.
    merged = latest_per_key(both, (partition_by, *(k for k in keys if k != partition_by)), order=[F.col("_incoming").desc()],
                            version=version or "_incoming", cluster_by=(partition_by,)).drop("_incoming")
    _rewrite(spark, merged if others is None else merged.unionByName(others), table, partition_by, clustered=True)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: str,
                       replace_by: str | None = None) -> None:
    """Replace, for each ``replace_by`` value present in ``df``, all stored rows.

    Other values keep their rows. With ``replace_by`` equal to the partition
    column (the default) this is a plain dynamic partition overwrite; with a
    finer column (races inside race buckets) the other values sharing a
    touched partition are carried over. Creates the table on first use.
    """
    replace_by = replace_by or partition_by
    if not table_exists(spark, table):
        overwrite_table(df, table, partition_by)
        return
    parts = _touched(df, partition_by)
    if not parts:
        return
    rows = df
    if replace_by != partition_by:
        target = spark.table(table).where(partition_filter(partition_by, parts))
        rows = target.join(df.select(replace_by).distinct(), replace_by, "left_anti").unionByName(df)
    _rewrite(spark, rows, table, partition_by)


def replace_listed(spark: SparkSession, df: DataFrame, table: str, partition_by: str, listed: DataFrame,
                   clustered: bool = False) -> None:
    """Make ``df`` the whole content of the partitions in ``listed`` (one row
    per value of ``partition_by``). Those that ``df`` has no rows of go, which an
    overwrite alone would not do. Other partitions keep their files. ``clustered``
    means the same as for ``overwrite_table``.

    The values to drop go through the driver, as the catalog takes them one by
    one; there are no more than partitions.
    """
    rows = stored(df.select(*spark.table(table).columns), "replaced-partitions")
    there = rows.select(partition_by).distinct()
    empty = listed.join(there, listed[partition_by].eqNullSafe(there[partition_by]), "left_anti")
    drop_partitions(spark, table, partition_by, [r[0] for r in empty.collect()])
    _rewrite(spark, rows, table, partition_by, clustered)


def drop_partitions(spark: SparkSession, table: str, partition_by: str, values: Sequence) -> None:
    """Drop the listed partitions if they exist, in one catalog statement."""
    if not values or not table_exists(spark, table):
        return
    specs = ", ".join(f"PARTITION ({partition_by} = {_sql_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def append_rows(df: DataFrame, table: str, partition_by: str) -> None:
    """Append rows, creating the partitioned table if needed."""
    df.repartition(partition_by).write.format("parquet").mode("append").partitionBy(partition_by).saveAsTable(table)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def merge_columns(spark: SparkSession, df: DataFrame, table: str, keys: Sequence[str],
                  update: Sequence[str], partition_by: str, updated_col: str = "updated_date",
                  created_col: str = "created_date", now: Column | None = None,
                  checked: Sequence | None = None, within: str | None = None) -> None:
    """Merge by key, updating only ``update`` columns on a match.

    A matched row takes the incoming values of ``update`` (NULL included) and
    ``updated_col`` = now; its other columns stay. An unmatched incoming row
    is inserted with ``created_col`` = now and ``updated_col`` NULL. Stored
    rows without a match stay, so nothing is ever deleted. The table must
    exist (see ``paddock.sources.catalog.ensure_table``). ``checked`` and
    ``within`` mean the same as for ``upsert``.
    """
    parts = check_merge_keys(df, keys, partition_by) if checked is None else checked
    now = now if now is not None else F.current_timestamp()
    if not parts:
        return
    target, others = _split(spark.table(table).where(partition_filter(partition_by, parts)), df, within, parts)
    merged = _merged(target, df, keys, update, updated_col, created_col, now)
    if others is None:
        _rewrite(spark, merged, table, partition_by)
    else:
        _rewrite(spark, merged.repartition(partition_by).unionByName(others), table, partition_by, clustered=True)


def _merged(target: DataFrame, df: DataFrame, keys: Sequence[str], update: Sequence[str],
            updated_col: str, created_col: str, now: Column) -> DataFrame:
    """Stored and incoming rows as ``merge_columns`` leaves them."""
    old, new = target.withColumn("_old", F.lit(True)), df.withColumn("_new", F.lit(True))
    joined = old.alias("o").join(new.alias("n"), list(keys), "full_outer")
    matched = F.col("o._old").isNotNull() & F.col("n._new").isNotNull()
    from_new = F.col("o._old").isNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c == updated_col:
            return F.when(matched, now).when(from_new, F.lit(None)).otherwise(F.col(f"o.{c}"))
        if c == created_col:
            return F.when(from_new, now).otherwise(F.col(f"o.{c}"))
        if c in update:
            return F.when(F.col("n._new").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
        return F.when(from_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))

    dtypes = dict(target.dtypes)
    return joined.select(*[pick(c).cast(dtypes[c]).alias(c) for c in target.columns])
