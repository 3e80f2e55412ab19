"""Readers for the input tables.

Every input is read with column names lower-cased; Parquet is the default format and
any Spark data source can be passed instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.common import spread

TABLE_NAMES = ("calendar", "sell_prices", "landing_files", "landing_lines", "store_closures", "load_log")

STORE_CLOSURES_SCHEMA = "store_id STRING, date DATE, units INT, reason STRING"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
               schema: str | None = None) -> DataFrame:
    """Read a table in any Spark format and lower-case its column names."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.toDF(*[c.lower() for c in df.columns])


def read_seed(spark: SparkSession, path: str, schema: str = STORE_CLOSURES_SCHEMA) -> DataFrame:
    """Load a small curated CSV list (header line, declared types)."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def load_store_closures(closures: DataFrame) -> DataFrame:
    """The reviewed store-closure list with its declared types, values unchanged."""
    return closures.select(
        F.col("store_id").cast("string").alias("store_id"),
        F.col("date").cast("date").alias("date"),
        F.col("units").cast("int").alias("units"),
        F.col("reason").cast("string").alias("reason"),
    )


@dataclass
class Sources:
    """Lazily opened input tables of one data folder (``<dir>/<name>.parquet``)."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), self.fmt)
        return self._cache[name]

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @property
    def sell_prices(self) -> DataFrame:
        return self.table("sell_prices")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def landing_lines(self) -> DataFrame:
        # The largest input: spread it over the cluster before the per-line parse.
        return spread(self.table("landing_lines"))

    @property
    def store_closures(self) -> DataFrame:
        return load_store_closures(self.table("store_closures"))

    @property
    def load_log(self) -> DataFrame:
        return self.table("load_log")
