"""Writers: all-or-nothing table publishing, partition replacement, audit log, exports.

* ``publish`` writes every refresh to a new version folder; a version becomes
  current only once Spark's job commit has written its ``_SUCCESS`` marker, so a
  failed write never damages the table readers see (the previous version stays).
* ``replace_partitions`` uses Spark's dynamic partition overwrite: the job writes to
  a staging area and moves only the touched partitions in at commit.
* ``append`` adds rows to an append-only table (the load log).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a published table, or None."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return None
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(name)
    if not versions:
        return None
    return os.path.join(table_dir, max(versions))


def _new_version(table_dir: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return os.path.join(table_dir, f"{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def promote(spark: SparkSession, staged_path: str, table_dir: str) -> str:
    """Turn a folder that a finished write left below ``table_dir`` into the table's newest version."""
    path = _new_version(table_dir)
    fs, source = _fs(spark, staged_path)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise OSError(f"could not rename {staged_path} to {path}")
    return path


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path (all or nothing)."""
    path = _new_version(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def replace_partitions(df: DataFrame, table_dir: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions are untouched.

    An empty ``df`` replaces nothing, so callers decide explicitly what an empty
    delivery means.  Rows of one partition are brought together first (large ones are
    split again), so that every task doesn't write a small file to every partition.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table_dir))


def append(df: DataFrame, table_dir: str) -> None:
    df.write.mode("append").parquet(table_dir)


def write_clustered(df: DataFrame, path: str, cols: list[str]) -> None:
    """Write range-partitioned and sorted by ``cols`` so range reads skip files and row groups."""
    df.repartitionByRange(*cols).sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def write_text_file(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ordered text lines (column ``line``, ordered by ``line_no``) as one compressed file."""
    (lines.orderBy("line_no").select("line").coalesce(1)
     .write.mode("overwrite").option("compression", compression).text(path))
