"""Contracts gate the weekly refresh; the service curve judges stock on windows it hasn't seen."""

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import contracts
from tillroll.sources.tables import read_seed

#: A made-up delivery of one week with two series.
LINES = ["id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3,d_4,d_5,d_6,d_7",
         "FOODS_1_001_CA_1_evaluation,FOODS_1_001,FOODS_1,FOODS,CA_1,CA,3,0,1,2,5,1,0",
         "FOODS_1_002_CA_1_evaluation,FOODS_1_002,FOODS_1,FOODS,CA_1,CA,0,1,1,0,2,4,1"]


def delivery(spark, lines):
    calendar = spark.read.parquet(f"{data_dir('sf0.001')}/calendar.parquet")
    calendar = calendar.withColumns({c: F.lit(None).cast("string") for c in ("event_name_1", "event_type_1", "event_name_2", "event_type_2")})
    prices = spark.read.parquet(f"{data_dir('sf0.001')}/sell_prices.parquet").limit(1)
    weeks = calendar.where("d in ('d_1', 'd_7')").select("wm_yr_wk").distinct()
    items = spark.createDataFrame([("CA_1", "FOODS_1_001"), ("CA_1", "FOODS_1_002")], "store string, item string")
    prices = items.crossJoin(weeks.withColumnRenamed("wm_yr_wk", "week")).crossJoin(prices).withColumns(
        {"store_id": F.col("store"), "item_id": F.col("item"), "wm_yr_wk": F.col("week"), "sell_price": F.lit("2.50").cast("decimal(10,2)")}) \
        .select(*prices.columns)
    name = "f1/sales_wk_0.csv.gz"
    return SimpleNamespace(
        spark=spark, calendar=calendar, sell_prices=prices,
        landing_files=spark.createDataFrame([(name, "f1", 0, "2011-02-05 06:00:00")], "file_name string, feed string, week_idx int, at string")
        .select("file_name", "feed", "week_idx", F.col("at").cast("timestamp_ntz").alias("landed_at")),
        landing_lines=spark.createDataFrame([(name, k + 1, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string"),
        store_closures=spark.read.parquet(f"{data_dir('sf0.001')}/store_closures.parquet").limit(0))


def _wide(rows):
    columns = [*contracts.OBT_KEYS, "state_id", "_store_state", *contracts.OBT_REQUIRED]
    return [tuple({"date_key": k, "item_id": "i", "store_id": "s", **row}.get(c, "x") for c in columns) for k, row in enumerate(rows)], columns


def test_a_state_missing_on_either_side_fails(spark):
    states = [("CA", "CA"), ("CA", "TX"), (None, "CA"), ("CA", None), (None, None)]
    rows, columns = _wide([{"state_id": a, "_store_state": b} for a, b in states])
    joined = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'date_key' else 'string'}" for c in columns))
    checks = {r.check_name: r for r in contracts.validate_obt(joined, joined).collect()}
    assert len(checks) == 12 and checks["equal_state"].failures == 4 and not checks["equal_state"].passed
    assert all(r.passed for name, r in checks.items() if name != "equal_state")
    empty = {r.check_name: r for r in contracts.validate_obt(joined.limit(0), joined.limit(0)).collect()}
    assert not empty["equal_count"].passed


def test_single_assertions_return_the_violating_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, None), (None, "c"), (None, "a")], "n int, s string")

    def rows(found):
        return sorted(map(tuple, found.collect()), key=str)

    assert rows(contracts.not_null(df, "n")) == [(None, "a"), (None, "c")]
    assert rows(contracts.unique(df, "n")) == [(2, 2)]
    assert rows(contracts.accepted_values(df, "s", ["a", "b"])) == [(None, "c")]
    assert rows(contracts.accepted_range(df, "n", 2)) == [(1, "a")]
    assert rows(contracts.accepted_range(df, "n", hi=2, inclusive=False)) == [(2, "b"), (2, None)]
    assert rows(contracts.expression_is_true(df, "n < 2", where="s is not null")) == [(2, "b")]


def test_curated_list_is_read_with_its_types(spark, tmp_path):
    path = tmp_path / "closures.csv"
    path.write_text("store_id,date,units,reason\nCA_1,2015-05-01,3,\"storm, flood\"\n")
    rows = read_seed(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("CA_1", dt.date(2015, 5, 1), 3, "storm, flood")]
    path.write_text("store_id,date,units,reason\nCA_1,2015-05-01,many,x\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seed(spark, str(path)).collect()


def test_repeated_keys_are_counted_by_blocks_of_days(spark):
    keys = [(20160607, "a"), (20160608, "a"), (20160608, "a"), (20160608, "b"), (20160609, "a"), (20160609, "a"), (20160609, "a"),
            (None, "a"), (None, "a"), (None, "b"), (20160608, None), (20160608, None), (-1, "a"), (-1, "a"), (-9, "a")]
    df = spark.createDataFrame(keys, "date_key int, item_id string")
    assert contracts.count_repeated(df, "date_key", "item_id").first()["n"] == contracts.duplicate_keys(df, ["date_key", "item_id"]).count() == 5
    assert contracts.count_repeated(df.limit(0), "date_key", "item_id").first()["n"] == 0
