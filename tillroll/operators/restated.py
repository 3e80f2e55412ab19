"""Restatements: daily units that a later delivery of the same week changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig


def version_pairs(verdicts: DataFrame) -> DataFrame:
    """Each loadable file with the loadable file that it follows, per feed and week (``old_file``, ``new_file``)."""
    order = Window.partitionBy("feed", "week_idx").orderBy("landed_at", "file_name")
    pairs = verdicts.where("loads").select("feed", F.col("week_idx").cast("int").alias("week_idx"),
                                           F.lag("file_name").over(order).alias("old_file"), F.col("file_name").alias("new_file"))
    return pairs.where(F.col("old_file").isNotNull())


def restated_sales(raw: DataFrame, pairs: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per pair of files and (item, store, day) whose units differ.

    ``raw`` has the raw rows of all files in ``pairs``.  Lines repeated within a file count
    once; then units are summed.  NULL units (no line, or only empty cells) differ from any
    number.  Both versions of a day meet in one group, whose NULL ids equal each other, so no
    outer join is needed.
    """
    lines = raw.select(F.col("_source_file").alias("file_name"), *cfg.id_columns, F.array_sort(F.map_entries("cells")).alias("cells")).distinct()
    versions = pairs.select("feed", "week_idx", "old_file", "new_file", F.inline(F.array(
        F.struct(F.col("old_file").alias("file_name"), F.lit(False).alias("is_new")),
        F.struct(F.col("new_file").alias("file_name"), F.lit(True).alias("is_new")))))
    days = lines.select("file_name", "item_id", "store_id", F.inline("cells").alias("d", "units")).groupBy(
        "file_name", "item_id", "store_id", "d").agg(F.sum("units").alias("units"))
    both = days.join(versions, "file_name").groupBy("feed", "week_idx", "old_file", "new_file", "item_id", "store_id", "d").agg(
        F.sum(F.when(~F.col("is_new"), F.col("units"))).alias("old_units"), F.sum(F.when(F.col("is_new"), F.col("units"))).alias("new_units"))
    return both.where(~F.col("old_units").eqNullSafe(F.col("new_units"))).withColumn("change", F.col("new_units") - F.col("old_units"))
