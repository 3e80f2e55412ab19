"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has cores.

    A large unsplittable input (one Parquet row group, one gzip file) would otherwise
    be parsed by a single task.  Scans that already have enough partitions are left
    alone, so at scale this adds no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to each row of its ``group`` (never NULL) in the order ``order``.

    A group of any size is spread over range partitions.  Each sums up its own rows; only the
    partitions' totals, one row per group and partition, are added up in one place.  Rows that
    tie in ``order`` get their sums in any order.
    """
    parts = materialize(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "running_total")
    totals = parts.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_part", F.sum("_sum").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = parts.withColumn("_own", F.sum(value).over(inside))
    return own.join(before, [group, "_part"]).withColumn(name, F.col("_own") + F.coalesce("_before", F.lit(0))).drop("_part", "_own", "_before")
