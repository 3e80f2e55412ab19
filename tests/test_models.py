"""Model invariants on the test tables and plan shape."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import contracts, prices
from tillroll.plans.models import Models


def test_panel_keeps_every_row_with_known_day(spark):
    m = Models(spark, data_dir("sf0.001"))
    known = m.stg_sales.join(m.stg_calendar.select("d"), "d").count()
    assert m.int_sales_daily.count() == known


def test_fact_rules_hold(spark):
    m = Models(spark, data_dir("sf0.001"))
    rules = {r["rule"]: r["violations"] for r in contracts.assert_fact_rules(m.fact_sales).collect()}
    assert rules["stockout_zero_launched"] == 0
    assert rules["revenue_product"] == 0


def test_flags_obey_their_laws(spark):
    m = Models(spark, data_dir("sf0.001"))
    f = m.int_stockout_flags
    assert f.where(~(F.col("is_suspected_stockout_conservative") | F.col("is_suspected_stockout_nb"))).count() == 0
    assert f.where(F.col("is_suspected_stockout_conservative")
                   & ((F.col("run_length") < 14) | (F.col("local_rate") < 1))).count() == 0
    assert f.where(~F.col("date").between(F.col("run_start_date"), F.col("run_end_date"))).count() == 0


def test_price_outlier_is_exact_in_cents(spark):
    df = spark.createDataFrame([("S", "I", w, p) for w, p in
                                [(1, "3.00"), (2, "3.00"), (3, "3.00"), (4, "0.60"), (5, "0.59"), (6, "15.00"),
                                 (7, "15.01"), (8, "3.00"), (9, "3.00")]],
                               "store_id string, item_id string, wm_yr_wk int, sell_price string") \
        .withColumn("sell_price", F.col("sell_price").cast("decimal(10,2)"))
    out = {r["wm_yr_wk"]: r["is_outlier"] for r in prices.price_outliers(df).collect()}
    assert out.get(4) is False or 4 not in out
    assert out[5] is True and out[7] is True
    assert out.get(6) is False or 6 not in out


def test_no_python_udf_in_plans(spark):
    m = Models(spark, data_dir("sf0.001"))
    for df in [m.obt_sales, m.zero_run_days, m.stg_sales]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_keeps_panel_grain_with_repeated_rows(spark):
    import os
    import pytest
    odd = data_dir("odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    m = Models(spark, odd)
    assert m.fact_sales.count() == m.daily.count()
    flags = m.int_stockout_flags
    assert flags.count() == flags.select("item_id", "store_id", "date").distinct().count()
