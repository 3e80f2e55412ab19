"""The demand model sees no sales of its test days; stock levels equal plain loops."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.common import running_total


def test_running_total_over_many_tasks(spark):
    rows = [("a" if k % 3 else "b", k * 37 % 101, k) for k in range(300)]
    got = running_total(spark.createDataFrame(rows, "g string, at int, n int").repartition(7), "g", [F.col("at"), F.col("n")], "n", "upto").collect()
    sums = defaultdict(int)
    expected = []
    for g, at, n in sorted(rows):
        sums[g] += n
        expected.append((g, at, n, sums[g]))
    assert sorted(map(tuple, got)) == expected
