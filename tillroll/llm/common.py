"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES + "+"), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def shared_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Cuts lineage with files that every executor can reach, so that a lost executor costs
    the rerun of its own tasks only.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_arrow_batches(spark: SparkSession, size: str = "16m") -> None:
    """Send rows to Python tasks in batches of bounded bytes, so that long texts don't add up."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def over_all_tasks(df: DataFrame, *columns: str) -> DataFrame:
    """Deal few rows that stand for many over all tasks; adaptive execution would put them in one."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


#: Rows of a table that may be sent to every task.
MOST_SENT = 200_000


def join_small(df: DataFrame, small: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Join with a written table that is expected to be small, without moving ``df``.

    The table is counted first: beyond ``MOST_SENT`` rows Spark's usual join takes over.
    """
    return df.join(F.broadcast(small) if small.count() <= MOST_SENT else small, on, how)
