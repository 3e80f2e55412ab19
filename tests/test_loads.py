"""Writers and load jobs: idempotent reruns, kept weeks on failure, export round trip."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions.columns import pct
from tillroll.sources import writers

T = dt.datetime(2024, 1, 1)


def _frozen(rows):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in rows)


def test_pct_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [1.01, 33.33, 66.67, None, 100.0]


def test_publish_keeps_previous_version_on_failure(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="pub-", dir="/tmp"), "t")
    writers.publish(spark.range(3), table)
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    try:
        writers.publish(bad.select(F.assert_true(F.col("id") < 0).alias("x")), table)
    except Exception:
        pass
    assert writers.read_current(spark, table).count() == 3
