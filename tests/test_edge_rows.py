"""Rows that once gave wrong results: empty deliveries, returns, small shares and long day names."""

import datetime as dt
import tempfile

import pytest

from tests.test_stockouts import SCHEMA, _daily
from tillroll.functions.columns import day_number, full_match, moment
from tillroll.operators import runs

HEADER = "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2"
T = dt.datetime(2024, 1, 1)


def test_returns_that_outweigh_sales_give_a_run(spark):
    rows = _daily(spark, [3] + [0] * 27 + [-3], 20)
    found = runs.stockout_runs(runs.zero_run_days(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(r["run_length"] for r in found) == [20, 27]
    assert not any(r["is_nb"] for r in found if r["local_rate"] is None)


def test_points_in_time_keep_their_reading(spark):
    kept = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(moment(T).cast("string")).first()[0] == "2024-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)


def test_day_names_are_read_whole(spark):
    df = spark.createDataFrame([("d_17",), ("d_0000000000000017",), ("d_17\n",), ("d_x",), (None,)], "d string")
    assert [r[0] for r in df.select(day_number("d")).collect()] == [17, 17, None, None, None]
    assert [r[0] for r in df.select(full_match("d", "d_17")).collect()] == [True, False, False, False, None]
