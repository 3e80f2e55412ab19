"""Stock-out runs on hand-built series: the rules at and around their thresholds."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import runs

ORIGIN = dt.date(2011, 1, 29)
SCHEMA = ("item_id string, store_id string, d_num int, date date, sales long, is_pre_launch boolean, "
          "is_christmas_closed boolean, is_store_closed boolean")


def _daily(spark, history, zeros, item="I", closed_days=()):
    """A made-up series: history values, then a number of zero days, then one selling day."""
    values = list(history) + [0] * zeros + [5]
    rows = []
    for i, v in enumerate(values, start=1):
        rows.append((item, "S", i, ORIGIN + dt.timedelta(days=i - 1), v, False, False, i in closed_days))
    return rows


def _verdict(spark, history, zeros):
    df = spark.createDataFrame(_daily(spark, history, zeros), SCHEMA)
    got = runs.stockout_runs(runs.zero_run_days(df)).collect()
    assert len(got) == 1
    return got[0]


@pytest.mark.parametrize("history,zeros,cons,nb,lam,k", [
    ([2] * 28, 14, True, True, 2.0, None),
    ([2] * 28, 13, False, True, 2.0, None),
    ([2] * 27, 14, False, False, None, None),
    ([1] * 28, 7, False, True, 1.0, None),
    ([2] * 28, 6, False, False, 2.0, None),
    ([1, 9] * 14, 7, False, True, 5.0, 2.272727),
    ([1] * 27 + [101], 14, True, False, 4.571429, 0.061498),
    ([10] * 10 + [1] * 56, 14, True, True, 1.0, 0.694045),
])
def test_worked_examples(spark, history, zeros, cons, nb, lam, k):
    r = _verdict(spark, history, zeros)
    assert r["run_length"] == zeros
    assert r["is_conservative"] is cons
    assert r["is_nb"] is nb
    if lam is None:
        assert r["local_rate"] is None
    else:
        assert r["local_rate"] == pytest.approx(lam, rel=1e-5)
    if k is None:
        assert r["nb_k"] is None
    else:
        assert r["nb_k"] == pytest.approx(k, rel=1e-4)


def test_dropped_day_neither_breaks_nor_counts(spark):
    # 28 days of 2, 7 zeros, a closed day, 7 zeros: one run of 14 over 15 dates.
    rows = _daily(spark, [2] * 28, 15, closed_days=(36,))
    df = spark.createDataFrame(rows, SCHEMA)
    zd = runs.zero_run_days(df)
    got = runs.stockout_runs(zd).collect()
    assert len(got) == 1
    assert got[0]["run_length"] == 14
    assert (got[0]["run_end_date"] - got[0]["run_start_date"]).days == 14
    flags = runs.int_stockout_flags(zd).collect()
    assert len(flags) == 14
    assert ORIGIN + dt.timedelta(days=35) not in {f["date"] for f in flags}


def test_no_runs_before_first_sale(spark):
    rows = [("I", "S", i, ORIGIN + dt.timedelta(days=i - 1), 0 if i < 30 else 1, False, False, False)
            for i in range(1, 40)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert runs.stockout_runs(runs.zero_run_days(df)).count() == 0
    never = [("J", "S", i, ORIGIN + dt.timedelta(days=i - 1), 0, False, False, False) for i in range(1, 40)]
    assert runs.stockout_runs(runs.zero_run_days(spark.createDataFrame(never, SCHEMA))).count() == 0


def test_open_run_at_end_counts(spark):
    rows = [("I", "S", i, ORIGIN + dt.timedelta(days=i - 1), 2 if i <= 28 else 0, False, False, False)
            for i in range(1, 43)]
    got = runs.stockout_runs(runs.zero_run_days(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == 1 and got[0]["run_length"] == 14 and got[0]["is_conservative"]


def test_impact_counts_rules(spark):
    rows = _daily(spark, [2] * 28, 14, item="A") + _daily(spark, [1] * 28, 7, item="B")
    zd = runs.zero_run_days(spark.createDataFrame(rows, SCHEMA))
    impact = {r["rule"]: r for r in runs.stockout_impact(runs.stockout_runs(zd)).collect()}
    assert impact["conservative"]["days"] == 14 and impact["conservative"]["runs"] == 1
    assert impact["negative_binomial"]["days"] == 21 and impact["negative_binomial"]["series"] == 2
    assert impact["both"]["runs"] == 1
    assert impact["conservative"]["lost_units_bound"] == pytest.approx(28.0)


def _looped_runs(daily):
    """All runs of zero sales by one loop over every series, as (series, first day) -> (run, its days)."""
    series = defaultdict(list)
    for r in daily:
        if not (r["is_pre_launch"] or r["is_christmas_closed"] or r["is_store_closed"]):
            series[r["item_id"], r["store_id"]].append((r["d_num"], r["sales"], r["date"]))
    found = {}
    for key, days in series.items():
        days.sort()
        while days and days[0][1] <= 0:
            days.pop(0)
        start = None
        for k, (_, sales, _) in enumerate(days + [(None, None, None)]):
            if sales == 0:
                start = k if start is None else start
            elif start is not None:
                before = [units for _, units, _ in days[:start]]
                recent = before[-56:]
                rate = sum(recent) / len(recent) if len(recent) >= 28 else None
                mean = sum(before) / len(before)
                variance = sum(x * x for x in before) / len(before) - mean * mean
                shape = mean * mean / (variance - mean) if mean != 0 and variance > 1.0001 * mean else None
                length, certain = k - start, False
                if rate is not None and length >= 7:
                    inner = None if shape is None else 1 + rate / shape
                    told = -rate if shape is None else -shape * math.log(inner) if inner > 0 else None
                    certain = told is not None and length * told < math.log(0.001)
                found[key + (days[start][2],)] = (
                    days[k - 1][2], length, rate, shape, rate is not None and rate >= 1 and length >= 14, certain,
                    {date for _, _, date in days[start:k]})
                start = None
    return found


def _near(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, rel=1e-6))


def _check_runs(expected, got):
    assert {(r["item_id"], r["store_id"], r["run_start_date"]) for r in got} == set(expected)
    for r in got:
        end, length, rate, shape, conservative, certain, _ = expected[r["item_id"], r["store_id"], r["run_start_date"]]
        assert (r["run_end_date"], r["run_length"], r["is_conservative"], r["is_nb"]) == (end, length, conservative, certain)
        assert _near(r["local_rate"], rate) and _near(r["nb_k"], shape)


def test_queries_equal_a_loop_over_whole_tables(spark):
    d = data_dir("sf0.001")
    expected = _looped_runs(jobs.int_sales_daily(spark, d).collect())
    _check_runs(expected, jobs.stockout_runs(spark, d).collect())
    flagged = {(item, store, date) for (item, store, _), run in expected.items() if run[4] or run[5] for date in run[6]}
    assert {(r["item_id"], r["store_id"], r["date"]) for r in jobs.int_stockout_flags(spark, d).collect()} == flagged
    rules = {"conservative": lambda r: r[4], "negative_binomial": lambda r: r[5], "both": lambda r: r[4] and r[5]}
    for row in jobs.stockout_impact(spark, d).collect():
        hit = {key: run for key, run in expected.items() if rules[row["rule"]](run)}
        assert (row["runs"], row["days"], row["series"]) == (len(hit), sum(r[1] for r in hit.values()), len({k[:2] for k in hit}))


def test_more_returns_than_sales(spark):
    rows = _daily(spark, [5] + [-1] * 40, 14)
    got = runs.stockout_runs(runs.zero_run_days(spark.createDataFrame(rows, SCHEMA))).collect()
    _check_runs(_looped_runs([dict(zip(["item_id", "store_id", "d_num", "date", "sales", "is_pre_launch", "is_christmas_closed",
                                        "is_store_closed"], r)) for r in rows]), got)
    assert got[0]["nb_k"] > 0
