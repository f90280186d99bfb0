"""Small file-system helpers on Hadoop's FileSystem API.

They touch metadata only (existence, listing, marker files, the first line
of a CSV file), the same kind of driver-side calls Spark makes when it plans
a file scan; row data is always read by executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one non-hidden file, at any depth."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_path(spark, path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet; creates parent folders."""
    fs, from_path = _fs_path(spark, source)
    _, to_path = _fs_path(spark, target)
    fs.mkdirs(to_path.getParent())
    if fs.exists(to_path) or not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Fully qualified paths of the files in folder ``path`` matching a glob ``pattern``.

    A file path is returned as is. A missing path raises ``FileNotFoundError``.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hpath).isFile():
        return [fs.makeQualified(hpath).toString()]
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, pattern)) or []
    return sorted(s.getPath().toString() for s in statuses if s.isFile())


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file, or None for an empty file."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is not None and line.startswith("﻿"):
        line = line[1:]
    return line


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when ``path`` is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
