"""Forecast baselines against direct Python calculations on made-up series."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.config import RetailConfig
from tillroll.operators import forecast

CFG = RetailConfig(cut_starts=(40, 50), horizon=7, mean_windows=(7, 10))


def _days(spark, series):
    rows = []
    for key, values in series.items():
        for i, (v, ok) in enumerate(values, start=1):
            rows.append((key, "S", i, v, ok, None))
    return spark.createDataFrame(rows, "item_id string, store_id string, d_num int, sales long, usable boolean, "
                                       "sell_price decimal(10,2)")


def _croston(values, cut, alpha=0.1):
    z = p = q = None
    pos = 0
    for v, ok in values[:cut - 1]:
        if not ok:
            continue
        pos += 1
        if z is None:
            if v > 0:
                z, p, q = v, pos, 1
            continue
        q += 1
        if v > 0:
            z += alpha * (v - z)
            p += alpha * (q - p)
            q = 0
    return 0.0 if z is None else (1 - alpha / 2) * z / p


def test_croston_closed_form_matches_recursion(spark):
    rng = random.Random(7)
    series = {}
    for s in range(12):
        vals = []
        for _ in range(60):
            v = rng.choice([0, 0, 0, 1, 2, 5]) if s % 4 else 0
            vals.append((v, rng.random() > 0.1))
        series[f"I{s}"] = vals
    days = _days(spark, series)
    cuts = forecast.cut_days(spark, CFG)
    got = forecast.forecast_croston_sba(days, cuts, CFG).where(F.col("d_num") == F.col("cut_start")).collect()
    for r in got:
        assert r["forecast"] == pytest.approx(_croston(series[r["item_id"]], r["cut_start"]), rel=1e-9, abs=1e-12)


def test_mean_and_naive(spark):
    vals = [(i % 5, i % 9 != 0) for i in range(1, 61)]
    days = _days(spark, {"A": vals})
    cuts = forecast.cut_days(spark, CFG)
    means = {(r["cut_start"], r["method"]): r["forecast"]
             for r in forecast.forecast_mean(days, cuts, CFG).collect()}
    for c in CFG.cut_starts:
        for n in CFG.mean_windows:
            window = [v for i, (v, ok) in enumerate(vals, start=1) if c - n <= i < c and ok]
            assert means[(c, f"mean_{n}")] == pytest.approx(sum(window) / len(window))
        assert means[(c, "zero")] == 0.0
    naive = forecast.forecast_seasonal_naive(days, cuts, CFG).collect()
    for r in naive:
        src = r["cut_start"] - 7 + (r["d_num"] - r["cut_start"]) % 7
        assert r["forecast"] == vals[src - 1][0]
        assert r["actual"] == vals[r["d_num"] - 1][0]


def test_wape_levels(spark):
    rows = spark.createDataFrame([
        ("A", "S", 40, 40, "m", 2.0, 1, True), ("B", "S", 40, 40, "m", 0.0, 3, True),
        ("A", "S", 40, 41, "m", 1.0, 1, True), ("B", "S", 40, 41, "m", 1.0, 0, True),
    ], "item_id string, store_id string, cut_start int, d_num int, method string, forecast double, "
       "actual long, usable boolean")
    cuts = forecast.cut_days(spark, CFG)
    sc = forecast.scored(rows, cuts)
    w = {r["level"]: r["wape"] for r in forecast.backtest_wape(sc, CFG).collect()}
    assert w["series_day"] == pytest.approx((1 + 3 + 0 + 1) / 5)
    assert w["total_day"] == pytest.approx((abs(2 - 4) + abs(2 - 1)) / 5)
    assert w["block_7"] == pytest.approx((abs(3 - 2) + abs(1 - 3)) / 5)
