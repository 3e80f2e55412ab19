"""Session helpers: a tuned SparkSession for jobs and a shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tillroll", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are designed for.

    Adaptive execution re-plans joins at run time (broadcasting a side only once its
    real size is known to be small), coalesces small shuffle partitions and splits
    skewed ones.  Time is UTC and ANSI arithmetic is on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.ui.enabled": "false",
        # Joins whose inputs are already hash-partitioned on a prefix of the join keys
        # (e.g. the series) keep that layout instead of shuffling again.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: the cluster's checkpoint folder.

    Jobs never fall back to a machine-local folder: set ``spark.checkpoint.dir``
    (or call ``SparkContext.setCheckpointDir``) to a folder every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the work root and return it read back.

    Used to cut lineage of results that several branches share.  Unlike an RDD
    checkpoint the result is columnar (later reads prune columns and push filters)
    and the planner sizes it from its files.
    """
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, label), "data")
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, label: str, *keys: str) -> DataFrame:
    """``materialize`` a table that later joins, windows and groupings on ``keys`` read without a shuffle.

    ``df`` should come from ``deal_by`` the same keys; then every task writes one file.
    """
    spark = df.sparkSession
    # Joins on the keys and further columns keep the layout too.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    # Without open writers Spark sorts all rows once more by their file.
    spark.conf.set(writers, "2")
    try:
        df.write.bucketBy(_parts(spark), *keys).option("path", os.path.join(new_work_dir(spark, label), "data")).saveAsTable(name)
    finally:
        spark.conf.set(writers, before)
    return spark.table(name)


def deal_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, in the layout that ``materialize_by`` writes."""
    return df.repartition(_parts(df.sparkSession), *keys)


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
