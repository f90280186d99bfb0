"""Writers: replace, append, high-water-mark append, partition publish and CSV archive.

All writes run on executors. Partitioned writes first apply Spark's
``rebalance`` hint on the partition column: rows of one date are gathered
into few large files instead of one small file per task and date, and
adaptive execution splits a date that is much larger than the others across
several tasks, so a heavy day is never written by a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.files import has_data_files, move, path_exists


def _gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by ``columns`` for a partitioned write, splitting oversized groups."""
    return df.hint("rebalance", *columns)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, skip_empty: bool = False, gathered: bool = False) -> bool:
    """Create or fully replace the Parquet table at ``path``.

    An empty result replaces the table too, unless ``skip_empty`` is set (as
    for raw loads, where an empty response must leave the table untouched).
    Returns whether the table was written. ``gathered`` is as for ``publish_partitions``.

    The rows are written to a folder of their own and moved into place once
    complete, so a failed write leaves the table as it was, and ``df`` may read
    the table it replaces. The replaced copy moves to ``_replaced`` beside the
    table and stays there until its owner clears it.
    """
    if skip_empty and df.isEmpty():
        return False
    spark = df.sparkSession
    folder, slash, name = path.rstrip("/").rpartition("/")
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    written = f"{folder}{slash}_written/{version}"
    rows = _gathered(df, partition_by) if partition_by and not gathered else df
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(written)
    if path_exists(spark, path):
        move(spark, path, f"{folder}{slash}_replaced/{version}")
    move(spark, written, path)
    spark.catalog.refreshByPath(path)
    return True


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create if absent and append every row, without deduplication."""
    if partition_by:
        _gathered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def publish_partitions(df: DataFrame, path: str, partition_column: str, gathered: bool = False) -> None:
    """Replace exactly the ``partition_column`` partitions present in ``df``; keep all others.

    Dynamic partition overwrite makes reruns idempotent, and an empty batch
    touches no partition. ``gathered`` rows come from a table stored by that column,
    or are dealt out by it already, and are written without another shuffle.
    """
    (
        (df if gathered else _gathered(df, [partition_column]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_column: str, values: list, gathered: bool = False) -> None:
    """Make the ``partition_column`` partitions of the given ``values`` hold exactly the rows of ``df``.

    Every other partition stays as it is. A value without rows loses its partition,
    which moves to ``_replaced`` beside the table. The rows are complete before the
    first partition changes, so a failed computation leaves the table as it was.
    ``gathered`` is as for ``publish_partitions``.
    """
    spark = df.sparkSession
    publish_partitions(df, path, partition_column, gathered)
    held = {r[0] for r in spark.read.parquet(path).select(partition_column).distinct().collect()}
    empty = held.intersection(values) - {r[0] for r in df.select(partition_column).distinct().collect()}
    folder, slash, name = path.rstrip("/").rpartition("/")
    for value in sorted(empty):
        part = f"{partition_column}={value}"
        move(spark, f"{path}/{part}", f"{folder}{slash}_replaced/{name}-{uuid.uuid4().hex[:12]}/{part}")
    spark.catalog.refreshByPath(path)


def export_csv_archive(df: DataFrame, root: str, date_column: str, gathered: bool = False) -> None:
    """UTF-8 CSV with a header under ``<root>/date=<value>/``, one folder per date.

    Each row is filed under its own date, and a rerun replaces only the dates
    of the batch. ``gathered`` is as for ``publish_partitions``.
    """
    dated = df.withColumn("date", F.col(date_column))
    (
        (dated if gathered else _gathered(dated, ["date"]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("date")
        .csv(root)
    )


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: str, since: Column | None = None) -> None:
    """Append the rows whose ``key`` the target does not hold yet (all rows for a new target).

    ``since`` is a filter on the target that every stored row sharing a key with the
    batch passes, such as a landing time not before the batch's first. It reaches the
    file scan, so the work follows the batch and not all that was ever stored.

    A Spark write commits as one job, so a batch is either fully in the target
    or not at all; running the same batch again therefore appends nothing.
    """
    target = read_table_or_none(spark, path)
    if target is not None:
        if since is not None:
            target = target.where(since)
        rows = rows.join(target.select(key).distinct(), key, "left_anti")
    append_table(rows, path)


def read_table_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist or holds no data files."""
    if not has_data_files(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partition(spark: SparkSession, path: str, column: str, value, schema) -> DataFrame:
    """The rows of one ``column`` partition of the table at ``path``; none if it lacks that partition.

    Only the partition's own folder is listed and read, however many others there are.
    """
    folder = f"{path}/{column}={value}"
    if value is None or not has_data_files(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(folder)


def append_above_high_water_mark(
    spark: SparkSession, batch: DataFrame, path: str, column: str, partition_by: list[str] | None = None
) -> bool:
    """Append the rows of ``batch`` whose ``column`` is strictly above the target's greatest value.

    A missing or empty target takes the whole batch (a first run). Late rows
    and same-stamp corrections are not appended. Returns True when the target
    existed before the call.
    """
    target = read_table_or_none(spark, path)
    rows = batch
    if target is not None:
        mark = target.select(F.max(column)).scalar()
        rows = batch.where(mark.isNull() | (F.col(column) > mark))
    append_table(rows, path, partition_by)
    return target is not None
