"""What became of every delivered sales file, and whether the load log agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.diagnostics import latest_successful_load
from tillroll.sources.landing import current_files


def delivery_audit(verdicts: DataFrame, lines: DataFrame, log: DataFrame, table_name: str = "SALES_RAW") -> DataFrame:
    """One row per landed file, and one per file that only the log knows.

    ``verdict`` is empty (no lines, so it never counts), rejected, current, superseded or
    not_landed.  Log rows that are equal in all columns are one attempt.  The log agrees if it
    has the line count of a file that loads, and no success for any other file.
    """
    with_lines = lines.select("file_name").distinct().withColumn("has_lines", F.lit(True))
    landed = verdicts.join(with_lines, "file_name", "left").withColumn("has_lines", F.coalesce("has_lines", F.lit(False)))
    current = current_files(landed.where("has_lines")).select("file_name", F.lit(True).alias("is_current"))
    verdict = (F.when(~F.col("has_lines"), "empty").when(~F.col("loads"), "rejected")
               .when(F.col("is_current"), "current").otherwise("superseded"))
    landed = landed.join(current, "file_name", "left").select(
        "file_name", "feed", F.col("week_idx").cast("int").alias("week_idx"), verdict.alias("verdict"), "data_lines")

    entries = log.where((F.col("table_name") == table_name) & F.col("source_file").isNotNull())
    tries = entries.distinct().groupBy("source_file").agg(F.count("*").alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failures"))
    success = latest_successful_load(entries, table_name).select("source_file", F.col("rows_loaded").alias("logged_rows"))
    logged = tries.join(success, "source_file", "left").withColumnRenamed("source_file", "file_name")

    agrees = F.when(F.col("verdict").isin("current", "superseded"), F.coalesce(F.col("logged_rows") == F.col("data_lines"), F.lit(False))) \
        .otherwise(F.col("logged_rows").isNull())
    return landed.join(logged, "file_name", "full").withColumn("verdict", F.coalesce("verdict", F.lit("not_landed"))).select(
        "file_name", "feed", "week_idx", "verdict", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("data_lines", "attempts", "failures")),
        "logged_rows", agrees.alias("log_agrees"))
